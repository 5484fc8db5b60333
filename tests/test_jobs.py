"""Detect, process and publish jobs on small tables the tests build."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from memoflow.operators.publish import publish_due
from memoflow.plans import jobs
from memoflow.schema import SHARD_COLUMNS
from memoflow.sinks.shard_store import ShardStore

CAT = "Z_PK long, ZDATE double, ZPATH string, ZCUSTOMLABEL string, ZDURATION double"


def catalog(spark, ids):
    return spark.createDataFrame([(i, i * 1000.0, f"2023/{i}.m4a", f"Memo {i}", 1.5) for i in ids], CAT)


def no_published(spark):
    return spark.createDataFrame([], "file string, recording_id long")


def test_detect_basic_and_idempotent(spark, scratch):
    store = ShardStore(spark, f"{scratch}/shards")
    first = jobs.detect_new_recordings(catalog(spark, [1, 2]), store, no_published(spark))
    rows = first.written.collect()
    assert first.row_count == 2 and {r["shard"] for r in rows} == {"shard_0001"}
    assert all(r["audio"] is None and r["audio_original"] is None for r in rows)
    second = jobs.detect_new_recordings(catalog(spark, [1, 2]), store, no_published(spark))
    assert second.row_count == 0
    assert store.read().count() == 2


def test_detect_multi_shard_sizes(spark, scratch):
    store = ShardStore(spark, f"{scratch}/shards")
    jobs.detect_new_recordings(catalog(spark, range(1, 26)), store, no_published(spark))
    sizes = {r["shard"]: r["count"] for r in store.read().groupBy("shard").count().collect()}
    assert sizes == {"shard_0001": 10, "shard_0002": 10, "shard_0003": 5}


def test_detect_continues_numbering_and_skips_published(spark, scratch):
    store = ShardStore(spark, f"{scratch}/shards")
    jobs.detect_new_recordings(catalog(spark, [1]), store, no_published(spark))
    published = spark.createDataFrame([("data/shard_0007.parquet", 2), ("data/shard_0007.parquet", None)], "file string, recording_id long")
    res = jobs.detect_new_recordings(catalog(spark, [1, 2, 3]), store, published)
    assert [(r["shard"], r["recording_id"]) for r in res.written.collect()] == [("shard_0008", 3)]
    offline = jobs.detect_new_recordings(catalog(spark, [1, 2, 3]), store, None)
    assert offline.mode == jobs.MODE_LOCAL_ONLY
    assert [(r["shard"], r["recording_id"]) for r in offline.written.collect()] == [("shard_0009", 2)]


def test_staging_copies_are_not_known(spark, scratch):
    store = ShardStore(spark, f"{scratch}/shards")
    staged = catalog(spark, [5]).select(
        F.lit("shard_0001_tmp").alias("shard"), F.col("Z_PK").alias("recording_id"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("audio", "binary"), ("audio_original", "binary")]],
        *[F.lit(None).cast("string").alias(c) for c in ("audio_path", "title", "created_at")],
        F.lit(None).cast("double").alias("duration_seconds"), F.lit(None).cast("string").alias("transcription"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        *[F.lit(None).cast("string").alias(c) for c in ("place_name", "device", "folder")],
    )
    store.append(staged.select(*SHARD_COLUMNS))
    res = jobs.detect_new_recordings(catalog(spark, [5]), store, no_published(spark))
    assert res.row_count == 1


def media(spark, files):
    rows = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def transcript_file(text: str) -> bytes:
    # Made-up media bytes for the test: a header, a transcript atom, a tail.
    env = json.dumps({"attributedString": {"runs": [text, 0]}}).encode()
    return b"\x00\x00\x00\x1cftypM4A " + b"tsrp" + env + b"\x00tail"


def test_publish_due_cases(spark):
    now = 1_700_000_000
    state = spark.createDataFrame(
        [("a", None), ("b", str(now)), ("c", "1"), ("d", " 1699999999\n"), ("e", "1.5"), ("f", ""), ("g", "+1")],
        "target string, content string",
    )
    got = {r["target"]: (r["last_upload"], r["due"]) for r in publish_due(state, now, 3600).collect()}
    assert got == {
        "a": (None, True), "b": (now, False), "c": (1, True), "d": (1699999999, False),
        "e": (None, True), "f": (None, True), "g": (1, True),
    }
    forced = {r["target"]: r["due"] for r in publish_due(state, now, 0, force=True).collect()}
    assert all(forced.values())


def test_store_adopts_base_table_and_shadows_rewritten_shards(spark, scratch):
    seed = ShardStore(spark, f"{scratch}/seed")
    jobs.detect_new_recordings(catalog(spark, range(1, 16)), seed, no_published(spark))
    base = spark.read.parquet(f"{scratch}/seed")  # a plain table with a shard column
    store = ShardStore(spark, f"{scratch}/adopted", base=base)
    assert store.read().count() == 15
    d = "/data/memos/Recordings/2023/"
    res = jobs.process_pending_payloads(store, media(spark, [(d + "12.m4a", b"z")]))
    assert res.touched_shards == 1
    rows = {r["recording_id"]: r for r in store.read().collect()}
    assert len(rows) == 15 and bytes(rows[12]["audio"]) == b"fLaCz"
    assert base.where("audio IS NOT NULL").count() == 0  # the base is never modified
    again = jobs.detect_new_recordings(catalog(spark, range(1, 18)), store, no_published(spark))
    assert [r["shard"] for r in again.written.collect()] == ["shard_0003", "shard_0003"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ready_by_antijoin_equals_ready(spark, scale):
    from memoflow.operators.state import ready_shards, ready_shards_by_antijoin
    from tests.conftest import data_dir

    shards = spark.read.parquet(os.path.join(data_dir(scale), "shard_rows.parquet"))
    a = sorted(r["shard"] for r in ready_shards(shards).collect())
    assert a == sorted(r["shard"] for r in ready_shards_by_antijoin(shards).collect())


def test_untouched_shards_stay_byte_identical(spark, scratch):
    import hashlib

    store = ShardStore(spark, f"{scratch}/shards")
    jobs.detect_new_recordings(catalog(spark, range(1, 21)), store, no_published(spark))

    def digest(shard):
        folder = f"{scratch}/shards/shard={shard}"
        return {n: hashlib.sha256(open(os.path.join(folder, n), "rb").read()).hexdigest() for n in sorted(os.listdir(folder))}

    before = digest("shard_0002")
    d = "/data/memos/Recordings/2023/"
    res = jobs.process_pending_payloads(store, media(spark, [(d + "3.m4a", b"x")]))
    assert res.touched_shards == 1
    assert digest("shard_0002") == before


def test_detect_with_mixed_case_and_extra_catalog_columns(spark, scratch):
    cat = spark.createDataFrame(
        [(1, 10.0, "a.m4a", "x", 99), (2, None, None, None, 98)],
        "z_pk long, zDate double, Zpath string, zcustomlabel string, ZEXTRA int",
    )
    store = ShardStore(spark, f"{scratch}/shards")
    res = jobs.detect_new_recordings(cat, store, no_published(spark))
    rows = {r["recording_id"]: r for r in res.written.collect()}
    assert rows[1]["audio_path"] == "/data/memos/Recordings/a.m4a" and rows[1]["title"] == "x"
    assert rows[2]["audio_path"] is None and rows[2]["created_at"] is None
    assert rows[1]["created_at"] == "2001-01-01T00:00:10Z"
    bad = cat.drop("Zpath")
    with pytest.raises(ValueError, match="ZPATH"):
        jobs.detect_new_recordings(bad, store, no_published(spark))
