"""Catalog schema checks, adaptive projection and time-zone-free dates."""

from __future__ import annotations

import pytest

from memoflow.sources.catalog import MissingCatalogColumnsError, catalog_dates, describe_catalog, project_catalog


def test_missing_required_columns_are_named(spark):
    df = spark.createDataFrame([(1, "a")], "z_pk long, zpath string")
    with pytest.raises(MissingCatalogColumnsError) as err:
        project_catalog(df)
    assert err.value.missing == ["ZDATE"]
    with pytest.raises(MissingCatalogColumnsError):
        describe_catalog(spark, df)


def test_sparse_catalog_any_case(spark):
    df = spark.createDataFrame([(1, 0.0, "a.m4a"), (2, None, None)], "z_pk long, zDate double, ZPath string")
    rows = {r["recording_id"]: r for r in project_catalog(df).collect()}
    assert rows[1]["audio_path"] == "/data/memos/Recordings/a.m4a"
    assert rows[1]["created_at"] == "2001-01-01T00:00:00Z"
    assert rows[2]["audio_path"] is None and rows[2]["created_at"] is None
    assert rows[1]["title"] is None and rows[1]["duration_seconds"] is None


def test_title_precedence_and_empty_path(spark):
    df = spark.createDataFrame(
        [(1, 1.5, "", "label", None), (2, 1.5, "x", " label ", ""), (3, 1.5, "y", None, "enc")],
        "Z_PK long, ZDATE double, ZPATH string, ZCUSTOMLABEL string, ZENCRYPTEDTITLE string",
    )
    rows = {r["recording_id"]: r for r in project_catalog(df).collect()}
    assert rows[1]["title"] == "label" and rows[1]["audio_path"] == "/data/memos/Recordings/"
    assert rows[2]["title"] == ""  # an empty encrypted title is a value
    assert rows[3]["title"] == "enc"


def test_dates_floor_and_ignore_session_time_zone(spark):
    df = spark.createDataFrame(
        [(1, 0.999, "a"), (2, 700000000.5, "b"), (3, -0.5, "c")], "Z_PK long, ZDATE double, ZPATH string"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r["recording_id"]: r["created_at"] for r in catalog_dates(df).collect()}
        ts = df.selectExpr("Z_PK", "timestamp_seconds(ZDATE) AS ZDATE", "ZPATH")
        got_ts = {r["recording_id"]: r["created_at"] for r in catalog_dates(ts).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {1: "2001-01-01T00:00:00Z", 2: "2023-03-08T20:26:40Z", 3: "2000-12-31T23:59:59Z"}
    assert got_ts == got


def test_describe_catalog_roles(spark):
    df = spark.createDataFrame([(1, 1.0, "p", "x")], "Z_PK long, zdate double, ZPATH string, extra string")
    got = {r["column_name"]: (r["data_type"], r["role"]) for r in describe_catalog(spark, df).collect()}
    assert got == {
        "Z_PK": ("bigint", "required"),
        "ZDATE": ("double", "required"),
        "ZPATH": ("string", "required"),
        "EXTRA": ("string", "ignored"),
    }
