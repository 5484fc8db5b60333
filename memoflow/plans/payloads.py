"""Reports on pending payloads, media files and embedded transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memoflow.functions.payload import PayloadTransform, flac_tag_transform
from memoflow.operators import enrich
from memoflow.operators.known import committed
from memoflow.sources.tables import Tables


def pending_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed rows waiting for a payload that have a media path."""
    return enrich.pending_rows(Tables(spark, tables_dir).shard_rows())


def source_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending row, whether its media file exists (content never read)."""
    t = Tables(spark, tables_dir)
    return enrich.source_presence(t.shard_rows(), t.media_files())


def blocked_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that keep their shard from ever becoming ready, with the reason."""
    t = Tables(spark, tables_dir)
    return enrich.blocked_rows(t.shard_rows(), t.media_files())


def process_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (shard, status) that a payload run would leave; files are judged by length, not read."""
    t = Tables(spark, tables_dir)
    return enrich.process_counters(enrich.expected_status(t.shard_rows(), t.media_files()))


def orphan_media_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media files that no committed shard row points to, with their size."""
    t = Tables(spark, tables_dir)
    return enrich.orphan_media_files(t.shard_rows(), t.media_files())


def near_miss_media_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rows whose media file exists only under a differently cased or padded path."""
    t = Tables(spark, tables_dir)
    return enrich.near_miss_media_paths(t.shard_rows(), t.media_files())


def shard_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed shard: rows, processed, fillable now, and blocked for good."""
    t = Tables(spark, tables_dir)
    return enrich.shard_progress(t.shard_rows(), t.media_files())


def transcript_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embedded transcript JSON envelope of each media file that has one."""
    return enrich.file_envelopes(Tables(spark, tables_dir).media_files())


def embedded_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded embedded transcript and status of every media file."""
    return enrich.file_transcripts(Tables(spark, tables_dir).media_files())


def merge_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed rows with a non-empty embedded transcript overriding the catalog's."""
    t = Tables(spark, tables_dir)
    return enrich.merge_transcript(t.shard_rows(), t.media_files())


def payload_run(spark: SparkSession, tables_dir: str, transform: PayloadTransform = flac_tag_transform) -> DataFrame:
    """Committed rows after one payload run, with their status (nothing written)."""
    t = Tables(spark, tables_dir)
    shards, media = t.shard_rows(), t.media_files()
    results = enrich.payload_results(shards, media, transform)
    merged = enrich.merge_results(committed(shards), results)
    status = enrich.row_status(shards, media, results)
    return merged.join(status, ["shard", "recording_id"])


def rewrite_touched_shards(spark: SparkSession, tables_dir: str, transform: PayloadTransform = flac_tag_transform) -> DataFrame:
    """Full contents, after a payload run, of shards in which a row was processed."""
    run = payload_run(spark, tables_dir, transform)
    touched = run.where("_processed").select("shard").distinct()
    return run.join(touched, "shard", "left_semi").select("shard", "recording_id", "audio", "audio_original")


# DuckDB SQL stating what the payload reports return (used by the tests).  The
# payload transform there is the check transform: 'fLaC' || content, failing
# on empty content.
_COMMITTED = "NOT ends_with(shard, '_tmp')"

PENDING_ROWS_SQL = f"""
SELECT shard, recording_id, audio_path FROM shard_rows
WHERE {_COMMITTED} AND audio IS NULL AND audio_path IS NOT NULL
"""

SOURCE_PRESENCE_SQL = f"""
SELECT s.shard, s.recording_id, s.audio_path IN (SELECT path FROM media_files) AS present
FROM shard_rows s WHERE {_COMMITTED} AND audio IS NULL AND audio_path IS NOT NULL
"""

BLOCKED_ROWS_SQL = f"""
SELECT shard, recording_id, reason FROM (
  SELECT s.shard, s.recording_id,
         CASE WHEN s.audio_path IS NULL THEN 'no_path' WHEN m.path IS NULL THEN 'missing'
              WHEN m.length = 0 THEN 'empty_media' END AS reason
  FROM shard_rows s LEFT JOIN media_files m ON s.audio_path = m.path
  WHERE {_COMMITTED} AND s.audio IS NULL)
WHERE reason IS NOT NULL
"""

_STATUS_CTE = f"""
st AS (
  SELECT s.*, m.content,
         CASE WHEN s.audio IS NOT NULL THEN 'already' WHEN s.audio_path IS NULL THEN 'no_path'
              WHEN m.path IS NULL THEN 'missing' WHEN octet_length(m.content) = 0 THEN 'failed'
              ELSE 'processed' END AS status
  FROM shard_rows s LEFT JOIN media_files m ON s.audio_path = m.path WHERE {_COMMITTED})
"""

PROCESS_COUNTERS_SQL = f"WITH {_STATUS_CTE} SELECT shard, status, count(*) AS row_count FROM st GROUP BY shard, status"

REWRITE_TOUCHED_SHARDS_SQL = f"""
WITH {_STATUS_CTE}
SELECT shard, recording_id,
       CASE WHEN status = 'processed' THEN 'fLaC'::BLOB || content ELSE audio END AS audio,
       CASE WHEN status = 'processed' THEN content ELSE audio_original END AS audio_original
FROM st WHERE shard IN (SELECT shard FROM st WHERE status = 'processed')
"""


ORPHAN_MEDIA_FILES_SQL = f"""
SELECT path, length FROM media_files
WHERE path NOT IN (SELECT audio_path FROM shard_rows WHERE {_COMMITTED} AND audio_path IS NOT NULL)
"""

NEAR_MISS_MEDIA_PATHS_SQL = f"""
WITH folded AS (SELECT lower(trim(path)) AS k, min(path) AS candidate, count(*) AS candidates FROM media_files GROUP BY 1)
SELECT s.shard, s.recording_id, s.audio_path, f.candidate, f.candidates
FROM shard_rows s JOIN folded f ON lower(trim(s.audio_path)) = f.k
WHERE {_COMMITTED} AND s.audio IS NULL AND s.audio_path IS NOT NULL
  AND s.audio_path NOT IN (SELECT path FROM media_files)
"""

SHARD_PROGRESS_SQL = f"""
SELECT s.shard, count(*) AS rows, count(s.audio) AS processed,
       count(*) FILTER (WHERE s.audio IS NULL AND m.length > 0) AS fillable,
       count(*) FILTER (WHERE s.audio IS NULL AND (m.length IS NULL OR m.length = 0)) AS blocked
FROM shard_rows s LEFT JOIN media_files m ON s.audio_path = m.path
WHERE {_COMMITTED}
GROUP BY s.shard
"""
