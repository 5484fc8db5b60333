"""Stores of plain files: damaged files stop nothing, runs repeat safely, both file forms read alike."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from memoflow.plans import jobs
from memoflow.sinks.shard_store import ShardStore
from tests.test_damage import media_for
from tests.test_jobs import catalog, no_published

METADATA = {name: pa.array([None, None], pa.string()) for name in ("title", "created_at", "transcription", "place_name", "device", "folder")}
NUMBERS = {name: pa.array([None, None], pa.float64()) for name in ("duration_seconds", "latitude", "longitude")}


def write_rows(path: str, ids: list, audio: list, **more) -> None:
    """Two rows with made-up payloads, as plain binary."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    payloads = {"audio": pa.array(audio, pa.binary()), "audio_original": pa.array([b"o"] * 2, pa.binary())}
    pq.write_table(pa.table({"recording_id": pa.array(ids, pa.int64()), **payloads, **more, **METADATA, **NUMBERS}), path)


def store(root: str) -> tuple[str, str]:
    """One shard per outcome, and published files of which one is broken."""
    shards, published = f"{root}/shards", f"{root}/published"
    paths = {"audio_path": pa.array(["a", "b"])}
    write_rows(f"{shards}/shard_0001/part-0.parquet", [1, 2], [b"a", b"b"], **paths)
    write_rows(f"{shards}/shard_0002/part-0.parquet", [3, 4], [b"a", None], **paths)
    write_rows(f"{shards}/shard_0003/part-0.parquet", [5, 6], [b"a", b"b"], **paths)
    write_rows(f"{shards}/shard_0004/part-0.parquet", [7, 8], [b"a", b"b"], **paths)
    write_rows(f"{shards}/shard_0005_tmp/part-0.parquet", [9, 10], [b"a", b"b"], **paths)
    Path(f"{shards}/shard_0004/part-1.parquet").touch()
    write_rows(f"{published}/data/shard_0003.parquet", [5, None], [b"x", None])
    Path(f"{published}/data/shard_0009.parquet").write_bytes(b"not a table")
    return shards, published


def test_broken_shard_does_not_show_its_old_rows(spark, scratch):
    first = ShardStore(spark, f"{scratch}/base")
    jobs.detect_new_recordings(catalog(spark, range(1, 7)), first, no_published(spark), shard_rows=3)
    shards = ShardStore(spark, f"{scratch}/shards", base=first.read())
    jobs.process_pending_payloads(shards, media_for(spark, range(1, 7)))
    broken = next(Path(f"{shards.root}/shard=shard_0001").glob("*.parquet"))
    broken.with_name(f".{broken.name}.crc").unlink(missing_ok=True)
    broken.write_bytes(b"not a table")
    assert {r["shard"] for r in shards.read().collect()} == {"shard_0002"}
