"""Reports on stored files and on the audit of publish runs.

``store_files`` lists the files of a store with their bytes; ``publish_audit``
holds one record per shard and publish run, and a retry may repeat a record.
The record appended last counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memoflow.sources.files import content_health
from memoflow.sources.tables import Tables


def _latest(audit: DataFrame, *keys: str) -> DataFrame:
    """The record with the largest entry id per key."""
    others = [name for name in audit.columns if name not in keys]
    latest = F.max_by(F.struct(*others), "entry_id").alias("record")
    return audit.groupBy(*keys).agg(latest).select(*keys, "record.*")


def publish_audit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish run, the shards and rows published or found unchanged."""
    records = _latest(Tables(spark, tables_dir).read("publish_audit"), "run_id", "shard")

    def of(action: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("action") == action, value)), F.lit(0)).cast("bigint")

    return records.groupBy("run_id").agg(
        F.max("committed_at").alias("committed_at"),
        of("publish", F.lit(1)).alias("published_shards"),
        of("publish", F.col("row_count")).alias("published_rows"),
        of("unchanged", F.lit(1)).alias("unchanged_shards"),
        of("unchanged", F.col("row_count")).alias("unchanged_rows"),
    )


def lost_published_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards recorded as published that the published dataset lacks or holds with fewer rows."""
    tables = Tables(spark, tables_dir)
    published = tables.published_rows().select("file", "recording_id").unionByName(tables.legacy_rows().select("file", "recording_id"))
    # Repeats collapse before the count, so a hot file is never gathered whole.
    copies = published.groupBy("file", "recording_id").agg(F.count("*").alias("copies"))
    kept = F.when(F.col("recording_id").isNull(), F.col("copies")).otherwise(1)
    stored = copies.groupBy("file").agg(F.sum(kept).alias("stored_rows"))
    records = _latest(tables.read("publish_audit"), "shard").withColumn("file", F.concat(F.lit("data/"), "shard", F.lit(".parquet")))
    checked = records.join(stored, "file", "left").withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)).cast("bigint"))
    problem = F.when(F.col("stored_rows") == 0, "missing").when(F.col("stored_rows") < F.col("row_count"), "fewer")
    checked = checked.select("shard", "run_id", F.col("row_count").cast("bigint").alias("recorded_rows"), "stored_rows", problem.alias("problem"))
    return checked.where(F.col("problem").isNotNull())


def unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parquet files of a store that can't be read completely, with the error."""
    files = Tables(spark, tables_dir).read("store_files").where(F.col("path").endswith(".parquet"))
    failed = content_health(files).where(F.col("error").isNotNull())
    return failed.select("path", F.substring_index("path", "/", 1).alias("dataset"), "length", "error")


def retired_shard_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local shard folders released after publishing, with their size.

    A folder with a file newer than its last publish record is in use again.
    """
    tables = Tables(spark, tables_dir)
    files = tables.read("store_files").select("path", "length", "modificationTime")
    shard = F.regexp_extract("path", r"(?s)^shards/([^/]+)/", 1)
    folders = files.withColumn("shard", shard).where((F.col("shard") != "") & ~F.col("shard").endswith("_tmp"))
    folders = folders.groupBy("shard").agg(
        F.count("*").alias("file_count"), F.sum("length").alias("total_bytes"), F.max("modificationTime").alias("changed_at")
    )
    released = _latest(tables.read("publish_audit"), "shard").where(~F.coalesce("keep", F.lit(True)))
    return folders.join(released, "shard").where(F.col("changed_at") <= F.col("committed_at")).select(
        "shard", "run_id", F.col("committed_at").alias("released_at"), "file_count", "total_bytes"
    )


PUBLISH_AUDIT_HISTORY_SQL = """
WITH counted AS (
  SELECT * FROM publish_audit QUALIFY row_number() OVER (PARTITION BY run_id, shard ORDER BY entry_id DESC) = 1
)
SELECT run_id, max(committed_at) AS committed_at,
       count(*) FILTER (action = 'publish') AS published_shards,
       coalesce(sum(row_count) FILTER (action = 'publish'), 0)::BIGINT AS published_rows,
       count(*) FILTER (action = 'unchanged') AS unchanged_shards,
       coalesce(sum(row_count) FILTER (action = 'unchanged'), 0)::BIGINT AS unchanged_rows
FROM counted GROUP BY run_id
"""

LOST_PUBLISHED_SHARDS_SQL = """
WITH counted AS (
  SELECT * FROM publish_audit QUALIFY row_number() OVER (PARTITION BY shard ORDER BY entry_id DESC) = 1
), stored AS (
  SELECT file, count(DISTINCT recording_id) + count(*) FILTER (recording_id IS NULL) AS stored_rows
  FROM (SELECT file, recording_id FROM published_rows UNION ALL SELECT file, recording_id FROM legacy_rows) GROUP BY file
), checked AS (
  SELECT shard, run_id, row_count AS recorded_rows, coalesce(stored_rows, 0) AS stored_rows
  FROM counted LEFT JOIN stored ON file = 'data/' || shard || '.parquet'
)
SELECT *, CASE WHEN stored_rows = 0 THEN 'missing' ELSE 'fewer' END AS problem
FROM checked WHERE stored_rows = 0 OR stored_rows < recorded_rows
"""

RETIRED_SHARD_FOLDERS_SQL = """
WITH counted AS (
  SELECT * FROM publish_audit QUALIFY row_number() OVER (PARTITION BY shard ORDER BY entry_id DESC) = 1
), folders AS (
  SELECT split_part(path, '/', 2) AS shard, count(*) AS file_count, sum(length)::BIGINT AS total_bytes, max(modificationTime) AS changed_at
  FROM store_files WHERE path LIKE 'shards/%/%' AND split_part(path, '/', 2) NOT LIKE '%\\_tmp' ESCAPE '\\' GROUP BY 1
)
SELECT shard, run_id, committed_at AS released_at, file_count, total_bytes
FROM folders JOIN counted USING (shard) WHERE NOT coalesce(keep, true) AND changed_at <= committed_at
"""
