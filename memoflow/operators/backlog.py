"""Which rows of the local shards to publish after detection ran without the published dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memoflow.functions.names import format_shard_name, published_file_name
from memoflow.operators.detect import next_shard_number
from memoflow.operators.known import committed
from memoflow.operators.sharding import rank_by_range


def kept_rows(shards: DataFrame, published: DataFrame) -> DataFrame:
    """Committed rows (shard, recording_id, filled, kept): one copy of each unpublished recording is kept.

    Of several copies one with a payload is kept before one without, then the one in the
    first shard by name.
    """
    rows = committed(shards).select("shard", "recording_id", F.col("audio").isNotNull().alias("filled"))
    ids = published.select("recording_id").where("recording_id is not null").distinct()
    best = rows.join(ids, "recording_id", "left_anti").groupBy("recording_id").agg(F.min(F.struct(~F.col("filled"), "shard")).alias("best"))
    best = best.select("recording_id", F.col("best.shard").alias("shard"), F.lit(True).alias("kept"))
    return rows.join(best, ["recording_id", "shard"], "left").select("shard", "recording_id", "filled", F.coalesce("kept", F.lit(False)).alias("kept"))


def backlog_plan(rows: DataFrame, published: DataFrame) -> DataFrame:
    """What becomes of each shard, given its ``kept_rows``: shard, dropped, kept, outcome, file.

    A shard whose name a published file has gets a new number beyond all in use.
    """
    kept = F.col("kept")
    plan = rows.groupBy("shard").agg(F.count_if(~kept).alias("dropped"), F.count_if(kept).alias("kept"), F.count_if(kept & ~F.col("filled")).alias("open"))
    outcome = F.when(F.col("kept") == 0, "emptied").when(F.col("open") > 0, "pending").otherwise("published")
    plan = plan.select("shard", "dropped", "kept", outcome.alias("outcome"), published_file_name(F.col("shard")).alias("file")).checkpoint(eager=True)
    files = published.select("file").distinct()
    taken = plan.where("outcome = 'published'").join(files, "file", "left_semi").select("shard")
    start = next_shard_number(rows, published).first()["next_no"]
    renamed = rank_by_range(taken, "shard").select("shard", published_file_name(format_shard_name(F.col("_rank") + start)).alias("new_file"))
    file = F.when(F.col("outcome") == "published", F.coalesce("new_file", "file")).alias("file")
    return plan.join(renamed, "shard", "left").select("shard", "dropped", "kept", "outcome", file)
