"""Selecting, shaping and checking what gets published.

Published files hold one shard each, ``data/<shard>.parquet``, with both
payload columns as ``struct<bytes, path>``.  Content comparisons hash each
payload map-side (SHA-256) and compare multisets of hashes, so no payload
is shuffled to compare shards.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memoflow.functions.names import published_file_name
from memoflow.operators.known import committed, published_ids
from memoflow.operators.state import ready_shards
from memoflow.schema import AUDIO_STRUCT, METADATA_COLUMNS, PUBLISHED_DATA_DIR

_log = logging.getLogger(__name__)

# Shard names are sent to every task up to this many (some 20 bytes each).
BROADCAST_NAMES = 1_000_000


def audio_struct(bytes_col: Column, path: Column) -> Column:
    """A non-null ``struct<bytes, path>`` even when ``bytes`` is null."""
    return F.struct(bytes_col.cast("binary").alias("bytes"), path.cast("string").alias("path"))


def export_projection(rows: DataFrame) -> DataFrame:
    """Shard rows in published form: payloads wrapped with generated names."""
    rid = F.col("recording_id").cast("string")
    return rows.select(
        "shard",
        "recording_id",
        audio_struct(F.col("audio"), F.concat(F.lit("recording_"), rid, F.lit(".flac"))).alias("audio"),
        audio_struct(F.col("audio_original"), F.concat(F.lit("recording_"), rid, F.lit(".m4a"))).alias("audio_original"),
        *METADATA_COLUMNS,
    )


def legacy_upgrade(df: DataFrame, warn=None) -> DataFrame:
    """Both payload columns as ``struct<bytes, path>``.

    Plain binary becomes a struct with an empty path; a struct passes
    unchanged; any other type is left alone with a warning.
    """
    warn = warn or _log.warning
    out = df
    for name in ("audio", "audio_original"):
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.BinaryType):
            out = out.withColumn(name, audio_struct(F.col(name), F.lit("")))
        elif isinstance(dtype, T.StructType):
            out = out.withColumn(name, F.col(name).cast(AUDIO_STRUCT))
        else:
            warn(f"column {name} has type {dtype.simpleString()}; left unchanged")
    return out


def ready_rows(shards: DataFrame) -> DataFrame:
    """All rows of ready shards."""
    return committed(shards).join(ready_shards(shards), "shard", "left_semi")


def missing_remote_by_name(shards: DataFrame, remote_names: DataFrame) -> DataFrame:
    """Ready shards whose ``<shard>.parquet`` is not among the remote names."""
    names = remote_names.select(F.col("name").alias("_file"))
    ready = ready_shards(shards).withColumn("_file", F.concat(F.col("shard"), F.lit(".parquet")))
    return ready.join(names, "_file", "left_anti").select("shard")


def missing_remote_by_key(shards: DataFrame, *published: DataFrame) -> DataFrame:
    """Rows of ready shards whose recording is not published yet."""
    rows = ready_rows(shards).select("shard", "recording_id")
    return rows.join(published_ids(*published), "recording_id", "left_anti").select("shard", "recording_id")


def retained_shards(shards: DataFrame, published_by_run: DataFrame) -> DataFrame:
    """Committed shards that stay local after a publish run with deletion on."""
    names = committed(shards).select("shard").distinct()
    return names.join(published_by_run.select("shard"), "shard", "left_anti")


def _hash(col: Column) -> Column:
    return F.coalesce(F.sha2(col, 256), F.lit("-"))


def _shard_of_file(file: Column) -> Column:
    prefix = PUBLISHED_DATA_DIR + "/"
    name = F.regexp_extract(file, r"^" + prefix + r"(.+)\.parquet$", 1)
    return F.when(name != "", name)


def _multiset_equal(local: DataFrame, remote: DataFrame, keys: list[str]) -> DataFrame:
    """Per shard on either side: has_local, has_remote, and whether the
    multisets of ``keys`` match.

    Both sides are tagged and unioned; counts per (shard, keys) and then
    the per-shard verdict are two aggregations, each pre-aggregated
    map-side, so a shard with very many rows or repeated copies never
    gathers its raw rows in one task.  Grouping treats null keys as equal,
    as the comparison requires.
    """
    tagged = local.select("shard", *keys, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        remote.select("shard", *keys, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_key = tagged.groupBy("shard", *keys).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    return per_key.groupBy("shard").agg(
        (F.sum("_l") > 0).alias("has_local"),
        (F.sum("_r") > 0).alias("has_remote"),
        F.bool_and(F.col("_l") == F.col("_r")).alias("unchanged"),
    )


def _of_shards(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of the named shards, dropped before their payloads are hashed.

    Too many names to send to every task leave the rows as they are: a join by
    shuffle would move the payloads.
    """
    if names.limit(BROADCAST_NAMES + 1).count() > BROADCAST_NAMES:
        return rows
    return rows.join(F.broadcast(names), "shard", "left_semi")


def _published_names(*published: DataFrame) -> DataFrame:
    """Distinct shards that published files are named after."""
    files = reduce(DataFrame.unionByName, [p.select("file").distinct() for p in published])
    return files.select(_shard_of_file(F.col("file")).alias("shard")).where(F.col("shard").isNotNull()).distinct()


def counterpart_rows(names: DataFrame, *published: DataFrame) -> DataFrame:
    """Hashed published rows of the named shards, by the shard their file is named after."""
    frames = []
    for p in published:
        p = _of_shards(p.withColumn("shard", _shard_of_file(F.col("file"))), names)
        a = p.schema["audio"].dataType
        a_bytes = F.col("audio.bytes") if isinstance(a, T.StructType) else F.col("audio")
        o = p.schema["audio_original"].dataType
        o_bytes = F.col("audio_original.bytes") if isinstance(o, T.StructType) else F.col("audio_original")
        frames.append(
            p.select(
                "shard",
                "recording_id",
                _hash(a_bytes).alias("h_audio"),
                _hash(o_bytes).alias("h_original"),
            ).where(F.col("shard").isNotNull())
        )
    return reduce(DataFrame.unionByName, frames)


def _local_hashes(shards: DataFrame) -> DataFrame:
    return shards.select(
        "shard", "recording_id", _hash(F.col("audio")).alias("h_audio"), _hash(F.col("audio_original")).alias("h_original")
    )


def unchanged_shards(shards: DataFrame, *published: DataFrame) -> DataFrame:
    """Per committed shard with a published file: same (id, audio) multiset?"""
    names = committed(shards).select("shard").distinct().join(_published_names(*published), "shard", "left_semi")
    local = _local_hashes(_of_shards(committed(shards), names))
    remote = counterpart_rows(names, *published)
    keys = ["recording_id", "h_audio"]
    res = _multiset_equal(local.select("shard", *keys), remote.select("shard", *keys), keys)
    return res.where(F.col("has_local") & F.col("has_remote")).select("shard", "unchanged")


def publish_plan_forced(
    shards: DataFrame,
    published: DataFrame,
    rows_of: Callable[[DataFrame], DataFrame] | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Per ready shard: row_count and action ('unchanged' or 'publish').

    Unchanged means the published file of the same name holds the same
    multiset of (recording_id, audio bytes, original bytes).  Where ``shards`` has no
    payloads, ``rows_of`` returns the whole rows of named shards.  ``files`` names the
    published files (file), where that is cheaper than to find them in the rows.
    """
    ready = ready_rows(shards)
    keys = ["recording_id", "h_audio", "h_original"]
    names = ready_shards(shards).select("shard").join(_published_names(published if files is None else files), "shard", "left_semi")
    local = _local_hashes(rows_of(names) if rows_of else _of_shards(ready, names)).select("shard", *keys)
    remote = counterpart_rows(names, published).select("shard", *keys)
    res = _multiset_equal(local, remote, keys).where(F.col("has_local"))
    counts = ready.groupBy("shard").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return counts.join(res, "shard", "left").select(
        "shard",
        "row_count",
        F.when(F.col("has_remote") & F.col("unchanged"), "unchanged").otherwise("publish").alias("action"),
    )


def published_form(rows: DataFrame) -> DataFrame:
    """Rows of shards in published form with their target ``file``."""
    return export_projection(rows).withColumn("file", published_file_name(F.col("shard")))


def publish_due(
    state: DataFrame,
    now_unix: int,
    interval_s: int = 604800,
    force: bool = False,
) -> DataFrame:
    """Per target: last publish (Unix seconds) and whether a publish is due.

    The state text is trimmed of white space and must be a base-10 integer
    with an optional sign; anything else (or no state) makes the target due.
    An interval of 0 or less means one week.
    """
    interval = interval_s if interval_s > 0 else 604800
    text = F.regexp_replace(F.col("content"), r"(?U)^\s+|\s+$", "")
    last = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    st = state.select("target", last.alias("last_upload"))
    due = F.lit(True) if force else F.coalesce(F.try_subtract(F.lit(now_unix), F.col("last_upload")) >= F.lit(interval), F.lit(True))
    return st.select("target", "last_upload", due.alias("due"))
