"""Find secrets: passwords, access keys, hexadecimal keys and high-entropy strings.

Kinds, in order:

- ``assign``: a name such as password or token, a colon or equals sign, and a value of 8 or more characters
- ``access``: an access key id of 16 or more characters
- ``hex``: 32 or more lower-case hexadecimal digits
- ``entropy``: a string of 20 or more characters that looks random

A window slides over every candidate of the last kind.  Its Shannon entropy is
updated from the counts of the character that enters and the one that leaves,
and the highest value is held against the limit of the string's character
class.  Strings on the allow list (placeholders, counting sequences) are
suppressed.  Entropy can't tell long words from random letters, so words of 20 or
more letters are often reported too.

Spans are in code points, the end is exclusive.  Null and empty texts have
none.  All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

ASSIGNMENT = r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
# (pattern of the class, limit in bits).  The first class that fits a string
# counts.  Of random strings of 20 characters, about 1 in 1,000 stays below the
# limit of its class, of longer ones fewer.
CLASS_LIMITS = (
    (r"^[0-9]+$", 2.25),
    (r"^[0-9a-fA-F]+$", 2.75),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])", 3.5),
    (r"[0-9]", 3.2),
    # Without digits: letters of both cases well mixed, or many of one case in a row.
    # Other such strings are names and paths.
    (r"^(?=(?:[^A-Z]*[A-Z]){4})(?=(?:[^a-z]*[a-z]){4})", 3.4),
    (r"[a-z]{20}|[A-Z]{20}", 3.0),
)
# Parts of strings that are no secrets, in lower case.
ALLOW_LIST = ("example", "placeholder", "changeme", "your_", "xxxx", "0123456789", "123456789", "abcdefgh")


def _weight(count: Column) -> Column:
    """n log2 n, the part of a character's count in the entropy."""
    return F.when(count > 0, count * F.log2(count)).otherwise(F.lit(0.0))


def highest_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` neighbouring characters."""
    chars = F.split(candidate, "")

    def slide(state: Column, i: Column) -> Column:
        # The window holds the characters i - window .. i - 1 (from 1) before character i enters.
        held = F.slice(state["chars"], F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        entering = F.element_at(state["chars"], i)
        leaving = F.when(i > window, F.element_at(held, 1))
        inside = F.size(F.filter(held, lambda c: c == entering)) - F.when(leaving == entering, 1).otherwise(0)
        out = F.size(F.filter(held, lambda c: c == leaving))
        total = state["total"] + F.when(i > window, _weight(out - 1) - _weight(out)).otherwise(F.lit(0.0))
        total = total + _weight(inside + 1) - _weight(inside)
        lowest = F.when(i >= window, F.least(state["lowest"], total)).otherwise(state["lowest"])
        return F.struct(state["chars"].alias("chars"), total.alias("total"), lowest.alias("lowest"))

    start = F.struct(chars.alias("chars"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("lowest"))
    steps = F.sequence(F.lit(1), F.char_length(candidate))
    return F.aggregate(steps, start, slide, lambda s: F.log2(F.lit(float(window))) - s["lowest"] / window)


def _looks_random(candidate: Column) -> Column:
    limit = F.lit(float("inf"))
    for pattern, bits in reversed(CLASS_LIMITS):
        limit = F.when(candidate.rlike(pattern), F.lit(bits)).otherwise(limit)
    allowed = F.lower(candidate).rlike("|".join(ALLOW_LIST))
    return ~allowed & (limit < float("inf")) & (highest_entropy(candidate) > limit)


def _located(text: Column, pattern: str, kind: str, checked_group: int, check) -> Column:
    """Spans of all matches whose ``checked_group`` passes ``check``.

    The text between matches gives their positions.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(checked_group)).alias("checked"),
    )

    def add(state: Column, part: Column) -> Column:
        start = state["position"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        keep = part["match"].isNotNull() & check(part["checked"])
        spans = F.when(keep, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("position"), spans.alias("spans"))

    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    start = F.struct(F.lit(0).alias("position"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda s: s["spans"])).otherwise(none)


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every text: (id, spans), by start and then by kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(
        _located(text, ASSIGNMENT, "assign", 2, lambda value: F.char_length(value) >= 8),
        _located(text, ACCESS_KEY, "access", 0, lambda value: F.lit(True)),
        _located(text, HEX_KEY, "hex", 0, lambda value: F.lit(True)),
        _located(text, CANDIDATE, "entropy", 0, _looks_random),
    )
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    keyed = F.transform(found, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"), s.alias("span")))
    return docs.select(F.col(id_col).alias("id"), F.transform(F.sort_array(keyed), lambda s: s["span"]).alias("spans"))
