"""Embedded transcript decoding: unit cases and a brute-force check on real files."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from memoflow.operators.enrich import file_envelopes, file_transcripts
from tests.conftest import data_dir

MARK = b"tsrp"


def env(obj) -> bytes:
    return json.dumps(obj).encode()


def _brute_force(content: bytes):
    """Independent decoder: byte-by-byte brace scan, then json."""
    i = content.find(b"tsrp{")
    if i < 0:
        return "no_marker", None, None
    start = i + 4
    depth, end = 0, -1
    for j in range(start, len(content)):
        c = content[j : j + 1]
        if c == b"{":
            depth += 1
        elif c == b"}":
            depth -= 1
            if depth == 0:
                end = j + 1
                break
    if end < 0:
        return "unterminated", None, None
    envelope = content[start:end].decode("utf-8", "replace")
    try:
        doc = json.loads(envelope, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "invalid", envelope, None
    a = doc.get("attributedString")
    if a is None:
        return "ok", envelope, ""
    if not isinstance(a, dict):
        return "invalid", envelope, None
    runs = a.get("runs")
    if runs is None:
        return "ok", envelope, ""
    if not isinstance(runs, list):
        return "invalid", envelope, None
    return "ok", envelope, "".join(r for k, r in enumerate(runs) if k % 2 == 0 and isinstance(r, str))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transcripts_match_brute_force(spark, scale):
    path = os.path.join(data_dir(scale), "media_files.parquet")
    media = spark.read.parquet(path)
    got = {r["path"]: (r["status"], r["transcript"]) for r in file_transcripts(media).collect()}
    got_env = {r["path"]: r["envelope"] for r in file_envelopes(media).collect()}
    table = pq.read_table(path, columns=["path", "content"]).to_pylist()
    assert len(got) == len(table)
    for row in table:
        status, envelope, text = _brute_force(row["content"])
        assert got[row["path"]] == (status, text), row["path"]
        if status in ("ok", "invalid"):
            assert got_env[row["path"]] == envelope
        else:
            assert row["path"] not in got_env


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_transcript_matches_brute_force(spark, scale):
    from memoflow.operators.enrich import merge_transcript

    d = data_dir(scale)
    shards = spark.read.parquet(os.path.join(d, "shard_rows.parquet"))
    media = spark.read.parquet(os.path.join(d, "media_files.parquet"))
    got = sorted(
        (r["shard"], r["recording_id"], r["transcription"], r["replaced"]) for r in merge_transcript(shards, media).collect()
    )
    texts = {}
    for row in pq.read_table(os.path.join(d, "media_files.parquet"), columns=["path", "content"]).to_pylist():
        status, _, text = _brute_force(row["content"])
        if status == "ok" and text:
            texts[row["path"]] = text
    want = []
    for row in pq.read_table(os.path.join(d, "shard_rows.parquet"), columns=["shard", "recording_id", "audio_path", "transcription"]).to_pylist():
        if row["shard"].endswith("_tmp"):
            continue
        t = texts.get(row["audio_path"])
        want.append((row["shard"], row["recording_id"], t if t is not None else row["transcription"], t is not None))
    assert got == sorted(want)
