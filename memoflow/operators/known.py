"""Known sets: recording ids already detected locally or published.

A recording counts as detected when its id sits in a committed local shard
or in a published file.  Only the id column is ever selected, so Parquet
column pruning keeps payload bytes out of these scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memoflow.functions.names import is_committed


def committed(shards: DataFrame) -> DataFrame:
    """Rows of committed shards (staging copies ending in ``_tmp`` dropped)."""
    return shards.where(is_committed(F.col("shard")))


def _ids(df: DataFrame) -> DataFrame:
    return df.select(F.col("recording_id").cast("bigint").alias("recording_id"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def published_id_values(*published: DataFrame) -> DataFrame:
    """Every ``recording_id`` value of the published tables, nulls included."""
    return _union([_ids(p) for p in published])


def published_ids(*published: DataFrame) -> DataFrame:
    """Distinct non-null recording ids of the published tables."""
    return published_id_values(*published).where(F.col("recording_id").isNotNull()).distinct()


def local_shard_ids(shards: DataFrame) -> DataFrame:
    """Distinct recording ids of committed shards."""
    return _ids(committed(shards)).where(F.col("recording_id").isNotNull()).distinct()


def known_id_values(shards: DataFrame | None, *published: DataFrame) -> DataFrame:
    """All known id values, nulls and repeats included."""
    frames = [_ids(p) for p in published]
    if shards is not None:
        frames.append(_ids(committed(shards)))
    return _union(frames)


def known_ids(shards: DataFrame | None, *published: DataFrame) -> DataFrame:
    """Distinct non-null ids of committed shards and published tables.

    ``distinct`` aggregates map-side first, so a recording copied many times
    shrinks to one row per task before the shuffle on the id.
    """
    return known_id_values(shards, *published).where(F.col("recording_id").isNotNull()).distinct()
