"""Find and mask personal data.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, ``://`` and
account cues.  From each anchor a small deterministic parser expands to the
boundaries of the candidate and validates it.  Kinds, in order:

- ``email``: a local part, an at-sign and a domain with at least one dot
- ``ip``: four dotted numbers of at most 255
- ``card``: 12 to 19 digits, single blanks or hyphens between them, that pass the Luhn check
- ``phone``: a plus sign and 9 to 15 digits
- ``account``: after a cue such as "IBAN =" or "Account no.", an IBAN with valid check
  digits; after "routing", nine digits with a valid check digit
- ``address``: a web address that carries a user name before its host

Per kind, candidates do not overlap and the leftmost wins; one that fails its
check is dropped whole.  Spans are in code points, the end is exclusive.  Null
and empty texts have none.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from memoflow.llm.batches import text_groups

KINDS = ("email", "ip", "card", "phone", "account", "address")
SPANS = "array<struct<kind: string, start: int, end: int>>"

DIGITS = frozenset(string.digits)
ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)
LOCAL_PART = ALPHANUMERIC | frozenset("._%+-")
DOMAIN_LABEL = ALPHANUMERIC | {"-"}
PHONE = DIGITS | frozenset(" ().-")
USER_INFO = ALPHANUMERIC | frozenset("._~%!$&'()*+,;=:-")
HOST = DOMAIN_LABEL | {"."}

ACCOUNT_CUES = ("iban", "account", "acct", "a/c", "konto", "routing")
# What may stand between a cue and its number.
SEPARATORS = frozenset(" \t\r\n\u00a0:=#.-")
NUMBER_WORDS = frozenset(("no", "nr", "num", "number", "is"))

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    cues = {form for cue in ACCOUNT_CUES for form in (cue, cue.upper(), cue.capitalize())}
    for anchor in ("@", "+", "://", *sorted(cues), *string.digits):
        automaton.add_word(anchor, "digit" if anchor in DIGITS else anchor.lower())
    automaton.make_automaton()
    return automaton


def _run(text: str, start: int, allowed: frozenset) -> int:
    """End of the run of allowed characters from ``start``."""
    while start < len(text) and text[start] in allowed:
        start += 1
    return start


def _parse_email(text: str, at: int, free_from: int) -> Span | None:
    start = at
    while start > free_from and text[start - 1] in LOCAL_PART:
        start -= 1
    end = first_label = _run(text, at + 1, DOMAIN_LABEL)
    if start == at or end == at + 1:
        return None
    while end < len(text) and text[end] == "." and (label := _run(text, end + 1, DOMAIN_LABEL)) > end + 1:
        end = label
    return ("email", start, end) if end > first_label else None


def _parse_ip(text: str, start: int) -> tuple[Span | None, int]:
    """The address, if valid, and the position from which the next may start."""
    end = first = _run(text, start, DIGITS)
    parts = [text[start:end]]
    while len(parts) < 4:
        part = _run(text, end + 1, DIGITS)
        if text[end : end + 1] != "." or part == end + 1:
            return None, first
        parts.append(text[end + 1 : part])
        end = part
    valid = all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    return (("ip", start, end) if valid else None), end


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _parse_card(text: str, start: int) -> tuple[Span | None, int]:
    """The card number, if valid, and the position from which the next may start."""
    end = start + 1
    while True:
        after = end + (text[end : end + 1] in (" ", "-"))
        if text[after : after + 1] not in DIGITS:
            break
        end = after + 1
    digits = text[start:end].replace(" ", "").replace("-", "")
    return (("card", start, end) if 12 <= len(digits) <= 19 and _luhn(digits) else None), end


def _parse_phone(text: str, plus: int) -> Span | None:
    end = _run(text, plus + 1, PHONE)
    while end > plus + 1 and text[end - 1] not in DIGITS:
        end -= 1
    if end < plus + 4 or text[plus + 1] not in DIGITS:
        return None
    return ("phone", plus, end) if 9 <= sum(c in DIGITS for c in text[plus:end]) <= 15 else None


def _number_start(text: str, after_cue: int) -> int:
    """Where the number announced by a cue begins, after separators and words like "no."."""
    start = _run(text, after_cue, SEPARATORS)
    # Letters before a digit belong to the number: NO and IS are countries too.
    while text[start : (end := _run(text, start, ALPHANUMERIC))].lower() in NUMBER_WORDS:
        start = _run(text, end, SEPARATORS)
    return start


def _parse_routing(text: str, start: int) -> Span | None:
    end = _run(text, start, DIGITS)
    if end - start != 9 or sum(int(d) * weight for d, weight in zip(text[start:end], (3, 7, 1) * 3)) % 10:
        return None
    return ("account", start, end)


def _parse_account(text: str, start: int) -> Span | None:
    end, account = start, ""
    while text[end : end + 1] in ALPHANUMERIC and len(account) < 34:
        account += text[end]
        end += 1 + (text[end + 1 : end + 2] == " " and text[end + 2 : end + 3] in ALPHANUMERIC)
    # Words after the number may have been read too: take the longest valid part.
    while len(account) >= 15:
        if account[:2].isupper() and account[2:4].isdigit() and account.isupper():
            if int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1:
                return ("account", start, end)
        account = account[:-1]
        end -= 1
        while text[end - 1] == " ":
            end -= 1
    return None


def _parse_address(text: str, after_scheme: int) -> Span | None:
    start = after_scheme - 3
    while start > 0 and text[start - 1] in ALPHANUMERIC:
        start -= 1
    at = _run(text, after_scheme, USER_INFO)
    end = _run(text, at + 1, HOST)
    if start == after_scheme - 3 or at == after_scheme or text[at : at + 1] != "@" or end == at + 1:
        return None
    return ("address", start, end)


def find_spans(text: str) -> list[Span]:
    """All spans of a text by start, then by kind."""
    spans = []
    next_email = next_ip = next_card = 0
    for last, anchor in _anchors().iter(text):
        found = None
        if anchor == "digit":
            if last >= next_ip:
                address, next_ip = _parse_ip(text, last)
                spans.append(address)
            if last >= next_card:
                found, next_card = _parse_card(text, last)
        elif anchor == "@":
            if found := _parse_email(text, last, next_email):
                next_email = found[2]
        elif anchor == "+":
            found = _parse_phone(text, last)
        elif anchor == "://":
            found = _parse_address(text, last + 1)
        else:
            parse = _parse_routing if anchor == "routing" else _parse_account
            found = parse(text, _number_start(text, last + 1))
        spans.append(found)
    return sorted((s for s in spans if s), key=lambda s: (s[1], KINDS.index(s[0])))


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text: (id, spans)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for keys, texts in text_groups(batches):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(text)] for text in texts]
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(spans, span_type)], ["id", "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(find, f"id long, spans {SPANS}")


def masked(text: Column) -> Column:
    """The text with personal data replaced by its kind; null stays null."""

    @F.pandas_udf(StringType())
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: mask_spans(text, find_spans(text)), na_action="ignore")

    return mask(text)
