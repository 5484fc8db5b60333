"""Reports on local shards and the published dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memoflow.operators import state
from memoflow.sources.catalog import check_required_columns, project_catalog
from memoflow.sources.tables import Tables


def shard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed shard: rows pending and processed."""
    return state.shard_counts(Tables(spark, tables_dir).shard_rows())


def ready_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed shards whose every row has a payload."""
    return state.ready_shards(Tables(spark, tables_dir).shard_rows())


def ready_by_antijoin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ready shards computed as committed names minus names holding a null payload."""
    return state.ready_shards_by_antijoin(Tables(spark, tables_dir).shard_rows())


def status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-line status: total and ready shards, pending and processed rows."""
    return state.status_report(Tables(spark, tables_dir).shard_rows())


def staging_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging shard copies left by interrupted writes."""
    return state.staging_shards(Tables(spark, tables_dir).shard_rows())


def duplicate_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings stored more than once across committed shards and published files."""
    t = Tables(spark, tables_dir)
    return state.duplicate_recordings(t.shard_rows(), t.published_rows(), t.legacy_rows())


def _catalog(t: Tables, with_device: bool = False) -> DataFrame:
    cat = t.recordings()
    cols = check_required_columns(cat)
    out = [F.col(f"`{cols['Z_PK'].name}`").cast("bigint").alias("recording_id")]
    if with_device:
        dev = F.col(f"`{cols['ZDEVICE'].name}`") if "ZDEVICE" in cols else F.lit(None)
        out.append(dev.cast("string").alias("device"))
    return cat.select(*out)


def recording_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of every recording: new, pending, processed or published."""
    t = Tables(spark, tables_dir)
    return state.recording_lifecycle(_catalog(t), t.shard_rows(), t.published_rows(), t.legacy_rows())


def lifecycle_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog device: recordings new, pending, processed and published."""
    t = Tables(spark, tables_dir)
    return state.lifecycle_by_device(_catalog(t, with_device=True), t.shard_rows(), t.published_rows(), t.legacy_rows())


def published_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published file: rows, id range, null and repeated ids, legacy form."""
    t = Tables(spark, tables_dir)
    return state.published_manifest(t.published_rows(), t.legacy_rows())


def detect_modified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected recordings whose catalog metadata changed since."""
    t = Tables(spark, tables_dir)
    return state.detect_modified(project_catalog(t.recordings()), t.shard_rows(), t.published_rows(), t.legacy_rows())


# DuckDB SQL stating what the shard and dataset reports return (used by the tests).
_COMMITTED = "NOT ends_with(shard, '_tmp')"

SHARD_COUNTS_SQL = f"""
SELECT shard, count(*) FILTER (WHERE audio IS NULL) AS pending, count(audio) AS processed
FROM shard_rows WHERE {_COMMITTED} GROUP BY shard
"""

READY_SHARDS_SQL = f"SELECT shard FROM shard_rows WHERE {_COMMITTED} GROUP BY shard HAVING count(*) = count(audio)"

READY_BY_ANTIJOIN_SQL = f"""
SELECT DISTINCT shard FROM shard_rows WHERE {_COMMITTED}
  AND shard NOT IN (SELECT shard FROM shard_rows WHERE audio IS NULL)
"""

STATUS_REPORT_SQL = f"""
SELECT count(*) AS total_shards,
       count(*) FILTER (WHERE pending = 0 AND processed > 0) AS ready_shards,
       CAST(coalesce(sum(pending), 0) AS BIGINT) AS pending_rows,
       CAST(coalesce(sum(processed), 0) AS BIGINT) AS processed_rows
FROM ({SHARD_COUNTS_SQL})
"""

STAGING_SHARDS_SQL = """
SELECT shard, left(shard, length(shard) - 4) AS base_shard, count(*) AS row_count,
       left(shard, length(shard) - 4) IN (SELECT shard FROM shard_rows) AS base_committed
FROM shard_rows WHERE ends_with(shard, '_tmp') GROUP BY shard
"""

DUPLICATE_RECORDINGS_SQL = f"""
WITH c AS (
  SELECT recording_id, shard AS ls, NULL AS pf FROM shard_rows WHERE {_COMMITTED}
  UNION ALL SELECT recording_id, NULL, file FROM published_rows
  UNION ALL SELECT recording_id, NULL, file FROM legacy_rows)
SELECT recording_id, count(DISTINCT ls) AS local_shards, count(DISTINCT pf) AS published_files, count(*) AS copies
FROM c WHERE recording_id IS NOT NULL GROUP BY recording_id HAVING count(*) > 1
"""

_LIFECYCLE_CTE = f"""
pub AS (SELECT DISTINCT recording_id FROM (SELECT recording_id FROM published_rows UNION ALL SELECT recording_id FROM legacy_rows) WHERE recording_id IS NOT NULL),
loc AS (SELECT recording_id, bool_or(audio IS NOT NULL) AS proc FROM shard_rows WHERE {_COMMITTED} GROUP BY recording_id)
"""

_STATE_SQL = "CASE WHEN p.recording_id IS NOT NULL THEN 'published' WHEN l.proc THEN 'processed' WHEN l.recording_id IS NOT NULL THEN 'pending' ELSE 'new' END"

RECORDING_LIFECYCLE_SQL = f"""
WITH {_LIFECYCLE_CTE},
ids AS (SELECT Z_PK AS recording_id FROM recordings UNION SELECT recording_id FROM loc UNION SELECT recording_id FROM pub)
SELECT i.recording_id, {_STATE_SQL} AS state, i.recording_id IN (SELECT Z_PK FROM recordings) AS in_catalog
FROM ids i LEFT JOIN pub p ON i.recording_id = p.recording_id LEFT JOIN loc l ON i.recording_id = l.recording_id
"""

LIFECYCLE_BY_DEVICE_SQL = f"""
WITH {_LIFECYCLE_CTE},
st AS (SELECT r.ZDEVICE AS device, {_STATE_SQL} AS state
       FROM recordings r LEFT JOIN pub p ON r.Z_PK = p.recording_id LEFT JOIN loc l ON r.Z_PK = l.recording_id)
SELECT device,
       count(*) FILTER (WHERE state = 'new') AS n_new,
       count(*) FILTER (WHERE state = 'pending') AS n_pending,
       count(*) FILTER (WHERE state = 'processed') AS n_processed,
       count(*) FILTER (WHERE state = 'published') AS n_published
FROM st GROUP BY device
"""

PUBLISHED_MANIFEST_SQL = """
WITH r AS (SELECT file, recording_id, false AS legacy FROM published_rows
           UNION ALL SELECT file, recording_id, true FROM legacy_rows)
SELECT file, count(*) AS row_count, min(recording_id) AS min_id, max(recording_id) AS max_id,
       count(*) - count(recording_id) AS null_ids,
       count(recording_id) - count(DISTINCT recording_id) AS repeated_ids,
       bool_or(legacy) AS legacy
FROM r GROUP BY file
"""

_COMPARED = ["title", "created_at", "duration_seconds", "latitude", "longitude", "place_name", "device", "folder"]

DETECT_MODIFIED_SQL = f"""
WITH cat AS (
  SELECT Z_PK AS recording_id, coalesce(ZENCRYPTEDTITLE, ZCUSTOMLABEL) AS title,
         strftime(make_timestamp(CAST((floor(ZDATE) + 978307200) * 1000000 AS BIGINT)), '%Y-%m-%dT%H:%M:%SZ') AS created_at,
         ZDURATION AS duration_seconds, ZLATITUDE AS latitude, ZLONGITUDE AS longitude,
         ZPLACENAME AS place_name, ZDEVICE AS device, ZFOLDER AS folder FROM recordings),
copies AS (
  SELECT recording_id, {", ".join(_COMPARED)} FROM shard_rows WHERE {_COMMITTED}
  UNION ALL SELECT recording_id, {", ".join(_COMPARED)} FROM published_rows
  UNION ALL SELECT recording_id, {", ".join(_COMPARED)} FROM legacy_rows),
d AS (
  SELECT c.recording_id, unnest([{", ".join(f"CASE WHEN c.{x} IS DISTINCT FROM k.{x} THEN '{x}' END" for x in _COMPARED)}]) AS col
  FROM copies c JOIN cat k ON c.recording_id = k.recording_id)
SELECT recording_id, list_sort(list(DISTINCT col)) AS changed_columns
FROM d WHERE col IS NOT NULL GROUP BY recording_id
"""
