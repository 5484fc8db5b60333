"""Detection reports: known sets, new rows, shard numbering."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memoflow.operators import detect, known, sharding
from memoflow.sinks import fs
from memoflow.sources.catalog import check_required_columns, project_catalog
from memoflow.sources.files import parquet_file_health, unreadable_count
from memoflow.sources.tables import Tables

_log = logging.getLogger(__name__)


def _sound_rows(t: Tables, name: str, schema: str) -> DataFrame:
    """Rows of a table's readable files; the others are skipped and their number is logged.

    A missing table has no rows.
    """
    path = t.path(name)
    if not fs.exists(t.spark, path):
        return t.spark.createDataFrame([], schema)
    skipped = unreadable_count(parquet_file_health(t.spark, path)).first()["unreadable_files"]
    if skipped:
        _log.warning("%s: skipped %d unreadable files", path, skipped)
    return t.spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(path)


def published_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null recording ids of the published dataset (both forms)."""
    t = Tables(spark, tables_dir)
    return known.published_ids(*[_sound_rows(t, name, "recording_id bigint") for name in ("published_rows", "legacy_rows")])


def local_shard_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct recording ids held by committed local shards."""
    return known.local_shard_ids(_sound_rows(Tables(spark, tables_dir), "shard_rows", "shard string, recording_id bigint"))


def known_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything already detected: published and committed local ids."""
    t = Tables(spark, tables_dir)
    return known.known_ids(t.shard_rows(), t.published_rows(), t.legacy_rows())


def _catalog_ids(t: Tables) -> DataFrame:
    cat = t.recordings()
    cols = check_required_columns(cat)
    return cat.select(F.col(f"`{cols['Z_PK'].name}`").cast("bigint").alias("recording_id"))


def _known(t: Tables) -> DataFrame:
    return known.known_ids(t.shard_rows(), t.published_rows(), t.legacy_rows())


def detect_new_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ids not known locally or remotely."""
    t = Tables(spark, tables_dir)
    return detect.new_rows(_catalog_ids(t), _known(t))


def detect_new_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of catalog rows not known locally or remotely."""
    t = Tables(spark, tables_dir)
    return detect.count_new(_catalog_ids(t), _known(t))


def detect_not_in_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-row counts under SQL ``NOT IN`` and under a null-ignoring anti-join."""
    t = Tables(spark, tables_dir)
    values = known.known_id_values(t.shard_rows(), t.published_rows(), t.legacy_rows())
    return detect.not_in_comparison(_catalog_ids(t), values)


def assign_shards(spark: SparkSession, tables_dir: str, start: int = 1, size: int = 10) -> DataFrame:
    """Every catalog row numbered into consecutive shards of ``size`` in key order."""
    ids = _catalog_ids(Tables(spark, tables_dir))
    return sharding.assign_shards(ids, start=start, size=size).select("recording_id", "shard_no", "shard")


def next_shard_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next free shard number over local shard names and published file names."""
    t = Tables(spark, tables_dir)
    return detect.next_shard_number(t.shard_rows(), t.published_rows(), t.legacy_rows())


def _next_detect_shard(t: Tables, offline: bool = False) -> int:
    """First shard number a detect run uses (a single aggregate value)."""
    pubs = () if offline else (t.published_rows(), t.legacy_rows())
    return detect.next_shard_number(t.shard_rows(), *pubs, committed_only=True).first()["next_no"]


def _new_recordings(t: Tables, offline: bool = False) -> DataFrame:
    """Projected catalog rows that a detect run would write."""
    pubs = () if offline else (t.published_rows(), t.legacy_rows())
    known_set = known.known_ids(t.shard_rows(), *pubs)
    return detect.new_rows(project_catalog(t.recordings()), known_set)


def shard_sizes(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Rows per shard that a detect run would write."""
    t = Tables(spark, tables_dir)
    start = _next_detect_shard(t)
    rows = _new_recordings(t).select("recording_id")
    return (
        sharding.assign_shards(rows, start=start, size=size)
        .groupBy("shard")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )


# DuckDB SQL stating what the detection reports return (used by the tests).
COMMITTED_SQL = "NOT ends_with(shard, '_tmp')"

KNOWN_IDS_SQL = f"""
SELECT DISTINCT recording_id FROM (
  SELECT recording_id FROM published_rows
  UNION ALL SELECT recording_id FROM legacy_rows
  UNION ALL SELECT recording_id FROM shard_rows WHERE {COMMITTED_SQL})
WHERE recording_id IS NOT NULL
"""

PUBLISHED_IDS_SQL = """
SELECT DISTINCT recording_id FROM (
  SELECT recording_id FROM published_rows UNION ALL SELECT recording_id FROM legacy_rows)
WHERE recording_id IS NOT NULL
"""

LOCAL_SHARD_IDS_SQL = f"SELECT DISTINCT recording_id FROM shard_rows WHERE {COMMITTED_SQL}"

DETECT_NEW_IDS_SQL = f"""
SELECT Z_PK AS recording_id FROM recordings
WHERE Z_PK NOT IN ({KNOWN_IDS_SQL})
"""

DETECT_NEW_COUNT_SQL = f"SELECT count(*) AS new_rows FROM ({DETECT_NEW_IDS_SQL})"

DETECT_NOT_IN_NULL_SQL = f"""
WITH kv AS (
  SELECT recording_id FROM published_rows
  UNION ALL SELECT recording_id FROM legacy_rows
  UNION ALL SELECT recording_id FROM shard_rows WHERE {COMMITTED_SQL})
SELECT 'not_in' AS mode, count(*) AS new_rows FROM recordings WHERE Z_PK NOT IN (SELECT recording_id FROM kv)
UNION ALL
SELECT 'left_anti', count(*) FROM recordings WHERE Z_PK NOT IN (SELECT recording_id FROM kv WHERE recording_id IS NOT NULL)
"""

ASSIGN_SHARDS_SQL = """
SELECT recording_id, shard_no, printf('shard_%04d', shard_no) AS shard FROM (
  SELECT Z_PK AS recording_id, 1 + (row_number() OVER (ORDER BY Z_PK) - 1) // 10 AS shard_no FROM recordings)
"""

SHARD_NUMBERS_SQL = r"""
SELECT CAST(regexp_extract(name, '^shard_([0-9]+)\.parquet$', 1) AS BIGINT) AS n FROM (
  SELECT shard || '.parquet' AS name FROM shard_rows {where}
  UNION ALL SELECT regexp_extract(file, '[^/]*$') FROM published_rows
  UNION ALL SELECT regexp_extract(file, '[^/]*$') FROM legacy_rows)
WHERE regexp_matches(name, '^shard_[0-9]+\.parquet$')
"""

NEXT_SHARD_NUMBER_SQL = f"SELECT coalesce(max(n), 0) + 1 AS next_no FROM ({SHARD_NUMBERS_SQL.format(where='')})"

SHARD_SIZES_SQL = f"""
WITH s AS (SELECT coalesce(max(n), 0) + 1 AS start FROM ({SHARD_NUMBERS_SQL.format(where='WHERE ' + COMMITTED_SQL)})),
new AS (SELECT Z_PK FROM recordings WHERE Z_PK NOT IN ({KNOWN_IDS_SQL}))
SELECT printf('shard_%04d', shard_no) AS shard, count(*) AS row_count FROM (
  SELECT (SELECT start FROM s) + (row_number() OVER (ORDER BY Z_PK) - 1) // 10 AS shard_no FROM new)
GROUP BY shard_no
"""
