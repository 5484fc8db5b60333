"""Tokenisers against the libraries whose vocabularies they read."""

from __future__ import annotations

import os
from pathlib import Path

import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from memoflow.llm import byte_bpe, piece_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "it's  we'll\n\n go 12 km!", "a" * 3000, "漢字 é 😀 ²", "\ttab\r\n  end  ", "'s's ''s", "<s> <|endoftext|> ▁▁x"]
PARTS = st.lists(st.sampled_from(["'", "s", "re", "ll", " ", "\n", "1", "é", "漢", "the", "ing", "!", "▁", "　"]), max_size=20).map("".join)


def vocabulary(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


RANKS = vocabulary("byte_bpe_multi_50k.tiktoken")
MERGES = byte_bpe.parse_ranks(RANKS)
LIBRARY = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=MERGES, special_tokens={})
PIECES = vocabulary("piece_bpe_32k.model")


@settings(max_examples=300, deadline=None)
@given(st.lists(PARTS | st.text(max_size=15), min_size=1, max_size=4))
def test_pieces_and_merges_match_library(texts):
    for text, pieces in zip(texts, byte_bpe.split_pieces(texts)):
        assert "".join(pieces) == text
        assert [i for p in pieces for i in byte_bpe.merge_piece(p.encode(), MERGES)] == LIBRARY.encode_ordinary(text)


def test_encode_and_decode_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, TEXTS[3]])], "doc_id long, text string, ids string")
    encoded = byte_bpe.encode(docs, RANKS)
    rows = {r["id"]: r for r in encoded.collect()}
    decoded = {r["id"]: bytes(r["data"]) for r in byte_bpe.decode(encoded, RANKS).collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        assert rows[i]["ids"] == LIBRARY.encode_ordinary(text or "")
        assert decoded[i] == (text or "").encode()
        assert len(rows[i]["offsets"]) == len(rows[i]["ids"])
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0


def test_token_counts_match_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    counts = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in piece_counts.token_counts(docs, PIECES).collect()}
    assert counts == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert piece_counts.token_counts(docs.limit(0), PIECES).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(PARTS, min_size=1, max_size=4))
def test_transducer_matches_library(texts):
    processor, counts = piece_counts.load_model(PIECES)
    assert counts.count(processor.normalize(texts)) == [len(ids) for ids in processor.encode(texts)]
