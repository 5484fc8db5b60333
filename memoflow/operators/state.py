"""Shard state and dataset reports, derived from the data alone.

Counts are written as ``count(*)`` and ``count(audio)`` (never a predicate
over the payload), so on a shard store partitioned by ``shard`` Spark's
Parquet aggregate pushdown answers them from file footers and no payload byte
is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memoflow.functions.names import is_committed
from memoflow.operators.known import committed
from memoflow.schema import STAGING_SUFFIX


def shard_counts(shards: DataFrame) -> DataFrame:
    """Per committed shard: ``pending`` (null audio) and ``processed`` rows."""
    return (
        committed(shards)
        .groupBy("shard")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count("audio").alias("processed"))
        .select(
            "shard",
            (F.col("_rows") - F.col("processed")).cast("bigint").alias("pending"),
            F.col("processed").cast("bigint"),
        )
    )


def ready_shards(shards: DataFrame) -> DataFrame:
    """Committed shards in which no row has a null payload."""
    return shard_counts(shards).where(F.col("pending") == 0).select("shard")


def ready_shards_by_antijoin(shards: DataFrame) -> DataFrame:
    """Ready shards as committed names minus names holding a null payload.

    Same result as :func:`ready_shards` (a shard name exists only with rows);
    the anti-join form suits stores where null-payload rows are found by
    row-group statistics alone.
    """
    rows = committed(shards)
    blocked = rows.where(F.col("audio").isNull()).select("shard").distinct()
    return rows.select("shard").distinct().join(blocked, "shard", "left_anti")


def status_report(shards: DataFrame) -> DataFrame:
    """One row: total and ready shards, pending and processed rows.

    A ready shard here also needs at least one processed row, so an empty
    shard is never reported ready.
    """
    return status_from_counts(shard_counts(shards))


def status_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`status_report` from per-shard (shard, pending, processed) counts."""
    return counts.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shards"),
        F.count_if((F.col("pending") == 0) & (F.col("processed") > 0)).cast("bigint").alias("ready_shards"),
        F.coalesce(F.sum("pending"), F.lit(0)).cast("bigint").alias("pending_rows"),
        F.coalesce(F.sum("processed"), F.lit(0)).cast("bigint").alias("processed_rows"),
    )


def staging_shards(shards: DataFrame) -> DataFrame:
    """Staging copies (names ending in ``_tmp``) and whether their base exists."""
    staging = (
        shards.where(~is_committed(F.col("shard")))
        .groupBy("shard")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .withColumn("base_shard", F.expr(f"left(shard, length(shard) - {len(STAGING_SUFFIX)})"))
    )
    names = shards.select(F.col("shard").alias("base_shard")).distinct().withColumn("_hit", F.lit(True))
    return staging.join(names, "base_shard", "left").select(
        "shard",
        "base_shard",
        "row_count",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("base_committed"),
    )


def _copies(shards: DataFrame, *published: DataFrame) -> DataFrame:
    """(recording_id, local shard or null, published file or null) per stored copy."""
    local = committed(shards).select(
        "recording_id", F.col("shard").alias("local_shard"), F.lit(None).cast("string").alias("pub_file")
    )
    pubs = [p.select("recording_id", F.lit(None).cast("string").alias("local_shard"), F.col("file").alias("pub_file")) for p in published]
    return reduce(DataFrame.unionByName, [local] + pubs).where(F.col("recording_id").isNotNull())


def duplicate_recordings(shards: DataFrame, *published: DataFrame) -> DataFrame:
    """Recordings stored more than once across committed shards and published files."""
    return (
        _copies(shards, *published)
        .groupBy("recording_id")
        .agg(
            F.count_distinct("local_shard").cast("bigint").alias("local_shards"),
            F.count_distinct("pub_file").cast("bigint").alias("published_files"),
            F.count(F.lit(1)).cast("bigint").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )


def _lifecycle_flags(shards: DataFrame, *published: DataFrame) -> DataFrame:
    """Per id seen in shards or published files: published / processed / local flags."""
    local = committed(shards).select(
        "recording_id",
        F.lit(0).alias("pub"),
        F.col("audio").isNotNull().cast("int").alias("proc"),
        F.lit(1).alias("local"),
    )
    pubs = [
        p.select("recording_id", F.lit(1).alias("pub"), F.lit(0).alias("proc"), F.lit(0).alias("local"))
        for p in published
    ]
    return (
        reduce(DataFrame.unionByName, [local] + pubs)
        .where(F.col("recording_id").isNotNull())
        .groupBy("recording_id")
        .agg(F.max("pub").alias("pub"), F.max("proc").alias("proc"), F.max("local").alias("local"))
    )


def _state(flags_pub, flags_proc, flags_local) -> F.Column:
    return (
        F.when(flags_pub == 1, "published")
        .when(flags_proc == 1, "processed")
        .when(flags_local == 1, "pending")
        .otherwise("new")
    )


def recording_lifecycle(catalog_ids: DataFrame, shards: DataFrame, *published: DataFrame) -> DataFrame:
    """State of every id of the catalog, the committed shards and published files.

    ``published`` beats ``processed`` beats ``pending`` beats ``new``;
    ``in_catalog`` tells whether the catalog has the id.
    """
    cat = catalog_ids.select("recording_id").distinct().withColumn("in_catalog", F.lit(True))
    flags = _lifecycle_flags(shards, *published)
    joined = cat.join(flags, "recording_id", "full")
    return joined.select(
        "recording_id",
        _state(F.col("pub"), F.col("proc"), F.col("local")).alias("state"),
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
    )


def lifecycle_by_device(catalog_devices: DataFrame, shards: DataFrame, *published: DataFrame) -> DataFrame:
    """Per catalog device (null is a group): catalog rows in each state."""
    flags = _lifecycle_flags(shards, *published)
    rows = catalog_devices.join(flags, "recording_id", "left").withColumn(
        "state", _state(F.col("pub"), F.col("proc"), F.col("local"))
    )
    return rows.groupBy("device").agg(
        *[
            F.count_if(F.col("state") == s).cast("bigint").alias(f"n_{s}")
            for s in ("new", "pending", "processed", "published")
        ]
    )


def published_manifest(published: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per published file: rows, id range, null and repeated ids, legacy form."""
    rows = published.select("file", "recording_id", F.lit(False).alias("legacy")).unionByName(
        legacy.select("file", "recording_id", F.lit(True).alias("legacy"))
    )
    return rows.groupBy("file").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.min("recording_id").alias("min_id"),
        F.max("recording_id").alias("max_id"),
        (F.count(F.lit(1)) - F.count("recording_id")).cast("bigint").alias("null_ids"),
        (F.count("recording_id") - F.count_distinct("recording_id")).cast("bigint").alias("repeated_ids"),
        F.max("legacy").alias("legacy"),
    )


COMPARED_COLUMNS = (
    "title",
    "created_at",
    "duration_seconds",
    "latitude",
    "longitude",
    "place_name",
    "device",
    "folder",
)


def detect_modified(projected_catalog: DataFrame, shards: DataFrame, *published: DataFrame) -> DataFrame:
    """Detected recordings whose catalog metadata differs from a stored copy.

    Every copy (committed shard row or published row with an id) is compared
    with the catalog projection, null-safe; ``changed_columns`` is the sorted
    set of differing column names over all copies of the recording.
    """
    cols = ["recording_id", *COMPARED_COLUMNS]
    copies = reduce(
        DataFrame.unionByName,
        [committed(shards).select(*cols)] + [p.select(*cols) for p in published],
    ).where(F.col("recording_id").isNotNull())
    cat = projected_catalog.select(
        "recording_id", *[F.col(c).alias(f"_cat_{c}") for c in COMPARED_COLUMNS]
    )
    diffs = copies.join(cat, "recording_id").select(
        "recording_id",
        F.explode(
            F.filter(
                F.array(
                    *[
                        F.when(~F.col(c).eqNullSafe(F.col(f"_cat_{c}")), F.lit(c))
                        for c in COMPARED_COLUMNS
                    ]
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("column"),
    )
    # At most eight names per recording: the set is bounded whatever the number of copies.
    return diffs.groupBy("recording_id").agg(F.array_sort(F.collect_set("column")).alias("changed_columns"))
