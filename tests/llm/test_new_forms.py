"""Word BPE, whitening and fill-in-the-middle against a library, numpy and plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from memoflow.llm import fill_middle, whitening, word_bpe

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
LIBRARY = Tokenizer.from_str(VOCABULARY.decode())
BPE = word_bpe.WordBpe(VOCABULARY.decode())
TEXTS = [None, "", " ", "It's  we'll\n\n go 12 km!", "a" * 3000, "漢字 É 😀 ²", "\ttab\r\n  end  ", "<|endoftext|>x", "a\x1cb ΑΣ", "é ́x"]
PARTS = st.lists(st.sampled_from(["'", "s", "re", "ll", " ", "\n", "1", "é", "漢", "the", "ING", "!", "́", "<|endoftext|>", "aa"]), max_size=20).map("".join)


@settings(max_examples=400, deadline=None)
@given(PARTS | st.text(max_size=20))
def test_word_tokens_match_library(text):
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    assert BPE.encode(text).tolist() == expected
    assert BPE.decode(expected) == LIBRARY.decode(expected, skip_special_tokens=False)


def test_full_cache_changes_nothing(monkeypatch):
    monkeypatch.setattr(word_bpe, "CACHED_RUNS", 3)
    fresh = word_bpe.WordBpe(VOCABULARY.decode())
    text = "one two three four one five two"
    assert fresh.encode(text) == fresh.encode(text) == BPE.encode(text)


def test_word_digests(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, TEXTS[3]])], "doc_id long, text string, ids string")
    rows = {r["id"]: r for r in word_bpe.digests(docs, VOCABULARY).collect()}
    decoded = {r["id"]: r for r in word_bpe.encode_and_decode(docs, VOCABULARY).collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert decoded[i]["ids"] == ids and rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256(LIBRARY.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert word_bpe.digests(docs.limit(0), VOCABULARY).count() == 0


def test_components_match_eigenvectors():
    rng = np.random.default_rng(3)
    for size, rank in ((1, 1), (2, 2), (7, 7), (12, 5), (33, 33)):
        half = rng.standard_normal((size, rank)) * 10.0 ** rng.uniform(-3, 3, rank)
        matrix = half @ half.T
        values, directions = whitening.components(matrix)
        expected = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
        assert len(values) <= rank and np.allclose(values, expected, rtol=1e-8, atol=1e-12 * expected[0])
        assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-9)
    assert len(whitening.components(np.zeros((3, 3)))[0]) == 0


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((60, 10)) @ rng.standard_normal((10, 10)) + 3
    odd = [None, [], [None] * 10, [float("nan")] * 10, [float("inf")] * 10, [1.0, 2.0], vectors[0].tolist()]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*vectors.tolist(), *odd])], "vec_id long, embedding array<double>, n int")
    found = whitening.whitened(rows).collect()
    kept = [*range(60), 66]
    grid = np.floor(np.vstack([vectors, vectors[:1]]) * 1024).astype(np.int64)
    covariance = np.cov(grid.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    expected = (grid - grid.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = {(r["id"], r["component"]): r for r in found}
    assert set(got) == {(i, k) for i in kept for k in range(1, 9)}
    for k in range(8):
        column = np.array([got[i, k + 1]["whitened"] for i in kept])
        assert np.allclose(column * np.sign(column @ expected[:, k]), expected[:, k], atol=1e-8)
        assert abs(got[0, k + 1]["explained"] - values[::-1][k] / values.sum()) < 1e-10
    deviations = ((grid * 61 - grid.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert [got[i, 1]["deviation"] for i in kept] == deviations
    assert found[0]["n"] == 61 and found[0]["identity_error"] < 1e-9
    assert whitening.whitened(rows.where("vec_id = 1")).count() == whitening.whitened(rows.limit(0)).count() == 0


SPACES = r"[\x20\x09-\x0D]"


def plain_example(key: int, text: str) -> tuple:
    """The same example by a regular expression."""
    tokens = re.findall(rf"{SPACES}*[^\x20\x09-\x0D]+|{SPACES}+", text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_python(spark):
    rng = random.Random(9)
    symbols = [" ", "\n", "\t", "\v", "\x1c", "\x08", "\x0e", "!", "a", "bc", "é", "漢", "😀", "\xa0", "<", "S>", "  "]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(40))) for _ in range(600)]
    texts += ["x" * 5000, "a b <P> c", " ", "a", "word " * 3000]
    docs = spark.createDataFrame([(i, t, "f") for i, t in enumerate(texts)] + [(9000, None, None)], "doc_id long, text string, form string")
    found = fill_middle.fill_in_middle(docs)
    rows = {r["id"]: r for r in found.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()}
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}
    for key, text in [*enumerate(texts), (9000, "")]:
        assert tuple(rows[key])[1:6] == plain_example(key, text)
        assert rows[key]["back"] == text
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
