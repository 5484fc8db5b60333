"""Payload runs in which the task that writes a shard opens its media files."""

from __future__ import annotations

import glob
import os
from memoflow.plans import jobs
from memoflow.sinks.shard_store import ShardStore
from tests.test_jobs import catalog, no_published, transcript_file

RECORDINGS = "data/memos/Recordings/2023"


def media_folder(scratch, files):
    os.makedirs(f"{scratch}/media/{RECORDINGS}", exist_ok=True)
    for key, content in files.items():
        with open(f"{scratch}/media/{RECORDINGS}/{key}.m4a", "wb") as file:
            file.write(content)
    return f"{scratch}/media"


def store_with(spark, scratch, keys, shard_rows=3):
    store = ShardStore(spark, f"{scratch}/shards")
    jobs.detect_new_recordings(catalog(spark, keys), store, no_published(spark), shard_rows=shard_rows)
    return store


def contents(store, shard):
    return [open(path, "rb").read() for path in sorted(glob.glob(f"{store.root}/shard={shard}/*.parquet"))]


def test_rows_are_filled_from_their_files(spark, scratch):
    store = store_with(spark, scratch, range(1, 10))
    # Shard 1: filled, empty and no file; shard 2: only an empty file; shard 3: nothing.
    folder = media_folder(scratch, {1: transcript_file("hello"), 2: b"", 4: b""})
    before = contents(store, "shard_0002")
    result = jobs.process_pending_payloads(store, folder)
    status = {r["recording_id"]: r["status"] for r in result.status.collect()}
    assert status == {1: "processed", 2: "failed", 4: "failed", **dict.fromkeys([3, 5, 6, 7, 8, 9], "missing")}
    assert (result.processed, result.touched_shards) == (1, 1)
    assert contents(store, "shard_0002") == before
    rows = {r["recording_id"]: r for r in store.read().collect()}
    assert len(rows) == 9 and [key for key, row in rows.items() if row["audio"] is not None] == [1]
    assert bytes(rows[1]["audio"]) == b"fLaC" + bytes(rows[1]["audio_original"]) == b"fLaC" + transcript_file("hello")
    assert rows[1]["transcription"] == "hello"

    again = jobs.process_pending_payloads(store, media_folder(scratch, {1: b"changed", 2: b"now complete"}))
    assert {r["recording_id"]: r["status"] for r in again.status.where("recording_id < 3").collect()} == {1: "already", 2: "processed"}
    rows = {r["recording_id"]: r for r in store.read().collect()}
    assert bytes(rows[1]["audio_original"]) == transcript_file("hello") and bytes(rows[2]["audio_original"]) == b"now complete"
    idle = jobs.process_pending_payloads(store, folder)
    assert (idle.processed, idle.touched_shards) == (0, 0)


def test_folder_and_rows_give_the_same_shards(spark, scratch):
    from tests.test_jobs import media

    files = {1: b"a", 2: transcript_file("b"), 5: b"", 7: b"c"}
    results = []
    for name in ("folder", "rows"):
        store = store_with(spark, f"{scratch}/{name}", range(1, 9))
        given = media_folder(scratch, files) if name == "folder" else media(spark, [(f"/{RECORDINGS}/{k}.m4a", c) for k, c in files.items()])
        status = jobs.process_pending_payloads(store, given).status
        results.append((sorted(map(tuple, status.collect())), sorted(store.read().collect(), key=lambda r: r["recording_id"])))
    assert results[0] == results[1]
