"""Personal data and secrets against plain patterns.  All names, numbers and keys are made up."""

from __future__ import annotations

import random
import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from memoflow.llm import personal_data, secret_scan

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    return {"email": True, "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


PARTS = st.sampled_from([*"1209+. -()@a", "b.", "é", "4111111111111111", "192.168", "+1 (743) 555-3824", "x@y.z", "٣"])


@settings(max_examples=1500, deadline=None)
@given(st.lists(PARTS, max_size=16).map("".join))
def test_personal_data_matches_patterns(text):
    expected = {(k, m.start(), m.end()) for k, p in PERSONAL.items() for m in re.finditer(p, text) if valid(k, m.group())}
    assert {s for s in personal_data.find_spans(text) if s[0] in PERSONAL} == expected


def test_accounts_addresses_and_masking():
    text = "IBAN: DE89 3704 0044 0532 0130 00 or https://jo:pw@host.example/x"
    assert personal_data.mask_spans(text, personal_data.find_spans(text)) == "IBAN: [ACCOUNT] or [ADDRESS]/x"
    assert personal_data.find_spans("IBAN: DE88 3704 0044 0532 0130 00") == []


def test_accounts_after_all_cues():
    number = "DE89 3704 0044 0532 0130 00"
    for cue in ("IBAN = ", "Iban\n", "iban: ", "Account no. ", "ACCOUNT NUMBER IS ", "acct #", "a/c no: IBAN ", "Konto-Nr. "):
        text = f"pay to {cue}{number} now"
        assert personal_data.find_spans(text) == [("account", 7 + len(cue), 7 + len(cue) + len(number))], cue
    assert personal_data.find_spans("IBAN no. NO9386011117947") == [("account", 9, 24)]
    assert personal_data.find_spans("Routing number: 021000021.") == [("account", 16, 25)]
    for text in ("routing number: 021000022", "accounting 2024", "account", "IBAN no", "no. " * 9 + "account" + " no" * 99):
        assert personal_data.find_spans(text) == []


def test_personal_data_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "mail a@b.example"), (3, "mail a@b.example")], "doc_id long, text string")
    rows = sorted((r["id"], len(r["spans"])) for r in personal_data.personal_data(docs).collect())
    assert rows == [(1, 0), (2, 0), (3, 1), (3, 1)]
    masked = docs.select(personal_data.masked(docs["text"]).alias("text")).distinct()
    assert {r["text"] for r in masked.collect()} == {None, "", "mail [EMAIL]"}


def test_secrets_match_patterns(spark):
    texts = [
        None,
        "",
        "é token = \"24be64439e3e49cf46b2d7c90f3602a3\" AKIAABCDEFGH1234",
        "PassWord:short token=secret:abcdefghij",
        "😀 api_key='K7gNU3sdo+OL0wNhqoVWhr3g6s1xYv72ol' AKIASHORT " + "deadbeef" * 6,
        "secret = a " * 40 + "secret = abcdefgh12",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r["id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.secrets(docs).collect()}
    for i, text in enumerate(texts):
        expected = {
            (kind, m.start(), m.end())
            for kind, (pattern, group, length) in SECRETS.items()
            for m in re.finditer(pattern, text or "")
            if len(m.group(group)) >= length
        }
        assert {s for s in found[i] if s[0] != "entropy"} == expected
        assert found[i] == sorted(found[i], key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))
    assert any(s[0] == "entropy" for s in found[4])


def test_random_keys_of_every_alphabet_are_found(spark):
    rng = random.Random(9)
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    alphabets = [digits, digits + "abcdef", lower + digits, upper + digits, lower, upper, lower + upper, lower + upper + digits + "+/"]
    # Keys made up for the test.
    keys = [(a, "see " + "".join(rng.choices(a, k=length)) + " there") for a in alphabets for length in range(20, 41) for _ in range(10)]
    plain = ["/usr/local/share/applications", "name_of_a_long_function", "0" * 30, "ab" * 15, "=" * 40]
    docs = spark.createDataFrame(list(enumerate([key for _, key in keys] + plain)), "doc_id long, text string")
    found = {r["id"] for r in secret_scan.secrets(docs).collect() if any(s["kind"] == "entropy" for s in r["spans"])}
    for alphabet in alphabets:
        own = {i for i, (a, _) in enumerate(keys) if a == alphabet}
        assert len(own & found) >= 0.98 * len(own), alphabet
    assert not {i for i in found if i >= len(keys)}
