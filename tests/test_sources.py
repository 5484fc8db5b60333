"""Listing pages, the SQLite catalog source and legacy-file repair."""

from __future__ import annotations

import json
import os
import sqlite3

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from memoflow.sources.sqlite_catalog import read_sqlite_catalog


def make_db(path, rows, columns="Z_PK INTEGER PRIMARY KEY, ZDATE REAL, ZPATH TEXT, ZCUSTOMLABEL TEXT"):
    con = sqlite3.connect(path)
    con.execute(f"CREATE TABLE ZCLOUDRECORDING ({columns})")
    marks = ",".join("?" * len(rows[0]))
    con.executemany(f"INSERT INTO ZCLOUDRECORDING VALUES ({marks})", rows)
    con.commit()
    con.close()


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_sqlite_catalog_ranges(spark, scratch, partitions):
    db = os.path.join(scratch, "cat.db")
    rows = [(i, i * 1.5 if i % 4 else None, f"p{i}" if i % 5 else None, "é" * (i % 3)) for i in range(1, 30)] + [(1000, 2.0, "far", None)]
    make_db(db, rows)
    before = os.path.getmtime(db), os.path.getsize(db)
    df = read_sqlite_catalog(spark, db, partitions=partitions)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "string", "string"]
    assert sorted(tuple(r) for r in df.collect()) == sorted(rows)
    assert (os.path.getmtime(db), os.path.getsize(db)) == before


def test_sqlite_catalog_missing_columns(spark, scratch):
    db = os.path.join(scratch, "bad.db")
    make_db(db, [(1, "x")], columns="Z_PK INTEGER PRIMARY KEY, ZPATH TEXT")
    with pytest.raises(Exception) as err:
        read_sqlite_catalog(spark, db).collect()
    assert "ZDATE" in str(err.value)


def test_upgrade_leaves_other_types_with_a_warning(spark):
    from memoflow.operators.publish import legacy_upgrade

    df = spark.createDataFrame([("f", 1, "text", bytearray(b"o"))], "file string, recording_id long, audio string, audio_original binary")
    seen = []
    out = legacy_upgrade(df, warn=seen.append)
    assert out.schema["audio"].dataType.simpleString() == "string"
    assert out.schema["audio_original"].dataType.simpleString() == "struct<bytes:binary,path:string>"
    assert len(seen) == 1 and "audio" in seen[0]


def test_log_quarantine_is_written(spark, scratch):
    from memoflow.plans.logs import parse_daemon_log_to

    q = os.path.join(scratch, "quarantine")
    records = parse_daemon_log_to(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), q)
    bad = spark.read.parquet(q)
    total = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "log_lines.parquet")).count()
    assert records.count() + bad.count() == total and bad.count() > 0
    assert bad.columns == ["file", "line_no", "line"]


_TYPES = st.sampled_from([None, "", "file", "File", "directory", "dir"])
_NAMES = st.sampled_from(["", "shard_0001.parquet", "data/shard_0002.parquet", "x/y/shard_0003.parquet",
                          "README.md", "data/a.parquet.lock", "data/nested", "ü space.parquet"])


def _brute_listing(pages):
    out = set()
    for body in pages:
        for e in body:
            t = e.get("type")
            if t not in (None, "", "file"):
                continue
            p = e.get("path") or e.get("rfilename") or None
            if not p or not p.endswith(".parquet"):
                continue
            out.add((p.rsplit("/", 1)[-1], p if "/" in p else "data/" + p))
    return out
