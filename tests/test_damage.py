"""Damaged files, released shards and older published files never cost a row."""

from __future__ import annotations

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from memoflow.plans import detection, jobs
from memoflow.schema import PUBLISHED_ROW_SCHEMA, SHARD_COLUMNS
from memoflow.sinks import commits
from memoflow.sinks.shard_store import ShardStore
from tests.test_jobs import catalog, media, no_published


def damage(root: str, shard: str) -> bytes:
    """Overwrite pages in the middle of a shard's file; the footer stays sound."""
    path = glob.glob(f"{root}/shard={shard}/*.parquet")[0]
    checksum = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    start = pq.ParquetFile(path).metadata.row_group(0).column(1).data_page_offset
    with open(path, "r+b") as file:
        file.seek(start)
        file.write(b"\xff" * 24)
    return open(path, "rb").read()


def media_for(spark, keys):
    return media(spark, [(f"/data/memos/Recordings/2023/{k}.m4a", b"made-up bytes") for k in keys])


def test_damaged_shard_is_left_alone_and_reported(spark, scratch):
    store = ShardStore(spark, f"{scratch}/shards")
    jobs.detect_new_recordings(catalog(spark, range(1, 7)), store, no_published(spark), shard_rows=3)
    jobs.process_pending_payloads(store, media_for(spark, [1, 4]))
    before = damage(store.root, "shard_0001")
    result = jobs.process_pending_payloads(store, media_for(spark, range(1, 7)))
    assert [r["shard"] for r in result.damaged.collect()] == ["shard_0001"]
    assert open(glob.glob(f"{store.root}/shard=shard_0001/*.parquet")[0], "rb").read() == before
    assert result.processed == 2


def published_rows(spark, keys):
    names = spark.createDataFrame([(f"data/shard_{k:04d}.parquet", k) for k in keys], "file string, recording_id long")
    return names.select("file", "recording_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in PUBLISHED_ROW_SCHEMA if f.name != "recording_id"])


def stop_before(monkeypatch, name):
    """Fail the moves of a commit at the first file whose final path contains ``name``."""
    move_files = commits._move_files

    def stop(root):
        def move(batches):
            for pdf in batches:
                if pdf["final"].str.contains(name).any():
                    raise RuntimeError("stopped for the test")
                yield from move_files(root)([pdf])

        return move

    monkeypatch.setattr(commits, "_move_files", stop)


def test_interrupted_rewrite_is_completed_by_the_next_reader(spark, scratch, monkeypatch):
    store = ShardStore(spark, f"{scratch}/shards")
    jobs.detect_new_recordings(catalog(spark, range(1, 10)), store, no_published(spark), shard_rows=3)
    stop_before(monkeypatch, "shard_0002")
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.process_pending_payloads(store, media_for(spark, range(1, 10)))
    monkeypatch.undo()
    rows = ShardStore(spark, store.root).read().collect()
    assert sorted(r["recording_id"] for r in rows) == list(range(1, 10))
    assert all(r["audio"] is not None for r in rows)


def test_rewrite_stopped_before_its_record_changes_nothing(spark, scratch, monkeypatch):
    store = ShardStore(spark, f"{scratch}/shards")
    jobs.detect_new_recordings(catalog(spark, range(1, 7)), store, no_published(spark), shard_rows=3)
    monkeypatch.setattr("memoflow.sinks.shard_store.record_commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.process_pending_payloads(store, media_for(spark, range(1, 7)))
    monkeypatch.undo()
    rows = store.read().collect()
    assert len(rows) == 6 and all(r["audio"] is None for r in rows)


def test_writing_tasks_grow_with_the_payload(spark):
    slots = spark.sparkContext.defaultParallelism
    assert commits.writing_tasks(spark, 0) == slots
    assert commits.writing_tasks(spark, 1000 * slots * commits.TASK_BYTES) == 1000 * slots


def test_ids_of_absent_and_damaged_files(spark, scratch, caplog):
    assert detection.published_ids(spark, scratch).count() == 0
    os.makedirs(f"{scratch}/shard_rows.parquet")
    pq.write_table(pa.table({"shard": ["shard_0001"], "recording_id": [5]}), f"{scratch}/shard_rows.parquet/a.parquet")
    with open(f"{scratch}/shard_rows.parquet/b.parquet", "wb") as file:
        file.write(b"made-up text instead of a table")
    assert [r["recording_id"] for r in detection.local_shard_ids(spark, scratch).collect()] == [5]
    assert "skipped 1 unreadable files" in caplog.text


def test_catalog_is_opened_after_the_known_ids_are_fixed(spark, scratch):
    store = ShardStore(spark, f"{scratch}/shards")
    jobs.detect_new_recordings(catalog(spark, [1, 2]), store, no_published(spark))

    def open_catalog():
        # Appended while detection runs: known ids were read before, so these rows come again.
        jobs.detect_new_recordings(catalog(spark, [3]), store, None)
        return catalog(spark, [1, 2, 3])

    assert jobs.detect_new_recordings(open_catalog, store, None).row_count == 1


def test_interrupted_append_is_completed_by_the_next_reader(spark, scratch, monkeypatch):
    store = ShardStore(spark, f"{scratch}/shards")
    stop_before(monkeypatch, "shard_0002")
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.detect_new_recordings(catalog(spark, range(1, 10)), store, no_published(spark), shard_rows=3)
    monkeypatch.undo()
    # Names that a folder can't have as they are, and no name at all.
    names = ["a b%/=é", None]
    store.append(store.read().limit(1).select(F.explode(F.lit(names)).alias("shard"), *SHARD_COLUMNS[1:]))
    rows = ShardStore(spark, store.root).all_rows().collect()
    assert sorted(r["recording_id"] for r in rows if (r["shard"] or "").startswith("shard_")) == list(range(1, 10))
    assert {r["shard"] for r in rows} == {"shard_0001", "shard_0002", "shard_0003", *names}


def test_known_recordings_and_names_of_a_store(spark, scratch):
    store = ShardStore(spark, f"{scratch}/shards")
    jobs.detect_new_recordings(catalog(spark, range(1, 9)), store, no_published(spark), shard_rows=2)
    store.append(store.read().where("shard = 'shard_0004'").withColumn("shard", F.lit("shard_0004_tmp")))
    store.retire(store.read().where("shard = 'shard_0003'"))
    with open(glob.glob(f"{store.root}/shard=shard_0002/*.parquet")[0], "wb") as file:
        file.write(b"made-up text instead of a table")
    ids, names = store.known()
    assert sorted(map(tuple, ids.collect())) == [("shard_0001", 1), ("shard_0001", 2), ("shard_0004", 7), ("shard_0004", 8)]
    assert {r["shard"] for r in names.collect()} == {"shard_0001", "shard_0002", "shard_0003", "shard_0004", "shard_0004_tmp"}


def test_survey_tells_payloads_and_damage(spark, scratch):
    store = ShardStore(spark, f"{scratch}/shards")
    jobs.detect_new_recordings(catalog(spark, range(1, 10)), store, no_published(spark), shard_rows=3)
    jobs.process_pending_payloads(store, media_for(spark, [1, 4, 5, 6]))
    damage(store.root, "shard_0002")
    filled = {(r["shard"], r["recording_id"]): r["audio"] is not None for r in store.survey(pending=True).rows.collect()}
    assert filled == {("shard_000%d" % (1 + (k - 1) // 3), k): k in (1, 4, 5, 6) for k in range(1, 10)}
    survey = store.survey(pending=False)
    assert {r["shard"] for r in survey.damaged.collect()} == {"shard_0002"}
    assert sorted(r["recording_id"] for r in store.rows_of(survey, survey.rows).collect()) == [1, 2, 3, 7, 8, 9]


def test_whole_rows_are_those_of_readers(spark, scratch):
    store = ShardStore(spark, f"{scratch}/shards")
    jobs.detect_new_recordings(catalog(spark, range(1, 7)), store, no_published(spark), shard_rows=2)
    jobs.process_pending_payloads(store, media_for(spark, [1, 2, 3]))
    store.retire(store.read().where("shard = 'shard_0001'"))
    rows = store.contents().orderBy("recording_id").collect()
    assert [r["recording_id"] for r in rows] == [3, 4, 5, 6]
    assert rows == store.read().orderBy("recording_id").collect()
