"""Reports over parsed daemon log records.

A daemon pass logs ``starting daemon pass``, then ``<phase> phase completed``
or ``<phase> phase failed`` for detect, process and upload, then ``daemon
pass completed`` (or ``... completed with errors`` carrying the first error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PHASES = ("detect", "process", "upload")
LEVEL_RANK = {"debug": 0, "info": 1, "warn": 2, "error": 3}
PASS_START = "starting daemon pass"
PASS_END = "daemon pass completed"


def log_tail(records: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` latest records, ties broken by file then line_no, descending.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each task keeps
    its best ``n`` and only those are merged.
    """
    return records.orderBy(F.desc("time"), F.desc("file"), F.desc("line_no")).limit(n)


def level_rank(level: F.Column) -> F.Column:
    """Severity rank; unknown or missing levels count as info."""
    lv = F.lower(level)
    rank = F.lit(LEVEL_RANK["info"])
    for name, value in LEVEL_RANK.items():
        rank = F.when(lv == name, F.lit(value)).otherwise(rank)
    return rank


def level_filter(records: DataFrame, threshold: str = "warn") -> DataFrame:
    """Records at or above ``threshold`` (debug < info < warn < error)."""
    th = LEVEL_RANK.get(threshold.lower(), LEVEL_RANK["info"])
    return records.where(level_rank(F.col("level")) >= th)


def phase_records(records: DataFrame) -> DataFrame:
    """Records ``<phase> phase completed|failed`` of a known phase."""
    ph = F.col("phase")
    msg = F.col("msg")
    return records.where(
        ph.isin(*PHASES)
        & ((msg == F.concat(ph, F.lit(" phase completed"))) | (msg == F.concat(ph, F.lit(" phase failed"))))
    )


def phase_summary(records: DataFrame) -> DataFrame:
    """Per phase: runs, failures, max and mean duration, last run time."""
    return phase_records(records).groupBy("phase").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(F.col("msg").endswith("failed")).cast("bigint").alias("failures"),
        F.max("duration_ms").cast("bigint").alias("max_ms"),
        F.avg("duration_ms").cast("double").alias("mean_ms"),
        F.max("time").alias("last_run"),
    )


def phase_duration_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per phase: exact count and approximate p50/p90/p99 of durations.

    ``percentile_approx`` merges fixed-size sketches map-side, so a phase
    holding most of the history never gathers its durations in one place.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        phase_records(records)
        .where(F.col("duration_ms").isNotNull())
        .groupBy("phase")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select(
            "phase",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50_ms"),
            F.col("_q")[1].cast("bigint").alias("p90_ms"),
            F.col("_q")[2].cast("bigint").alias("p99_ms"),
        )
    )


def error_counts(records: DataFrame) -> DataFrame:
    """Per (phase, error) of failed phases: occurrences, first and last time."""
    failures = records.where(
        (F.col("level") == "error") & F.col("msg").endswith(" phase failed") & F.col("error").isNotNull()
    )
    return failures.groupBy("phase", "error").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )


def with_host(records: DataFrame) -> DataFrame:
    """Records with ``host`` = file text before the first '/'."""
    return records.withColumn("host", F.substring_index(F.col("file"), "/", 1))


def assign_passes(records: DataFrame) -> DataFrame:
    """Records with ``started_at``: the latest pass start at or before them.

    An as-of join done in two levels so that no host's whole history sits in
    one task: within each (host, hour) a window carries the last start
    forward; records before the hour's first start take the last start of
    earlier hours from a table with one row per (host, hour).  A host that
    writes a third of all lines still spreads over its hours.  Records
    before a host's first pass get null.
    """
    rec = with_host(records).withColumn("_day", F.date_trunc("hour", F.col("time")))
    is_start = F.col("msg") == PASS_START
    w = (
        Window.partitionBy("host", "_day")
        .orderBy(F.col("time"), F.when(is_start, 0).otherwise(1))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within = rec.withColumn("_in_day", F.max(F.when(is_start, F.col("time"))).over(w))
    # One row per (host, hour): the hour's last start; the carry-over window
    # then runs over hours, not records.
    days = within.groupBy("host", "_day").agg(F.max("_in_day").alias("_day_last"))
    prior = days.select(
        "host",
        "_day",
        F.max("_day_last")
        .over(Window.partitionBy("host").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior"),
    )
    out = within.join(prior, ["host", "_day"], "left")
    return out.withColumn("started_at", F.coalesce(F.col("_in_day"), F.col("_prior"))).drop(
        "_in_day", "_prior", "_day"
    )


def pass_outcomes(records: DataFrame) -> DataFrame:
    """One row per daemon pass: host, start, end, failed phases, first error."""
    rec = assign_passes(records).where(F.col("started_at").isNotNull())
    closing = F.col("msg").startswith(PASS_END)
    return rec.groupBy("host", "started_at").agg(
        F.min(F.when(closing, F.col("time"))).alias("ended_at"),
        F.count_if(F.col("msg").endswith(" phase failed")).cast("bigint").alias("failed_phases"),
        F.min_by(F.col("error"), F.when(closing, F.col("time"))).alias("first_error"),
        F.min_by(F.col("msg"), F.when(closing, F.col("time"))).alias("closing_msg"),
    )


def last_run(records: DataFrame) -> DataFrame:
    """Per host: start of its latest pass and its outcome (ok, errors, unfinished)."""
    passes = pass_outcomes(records)
    latest = passes.groupBy("host").agg(F.max_by(F.struct("started_at", "closing_msg"), "started_at").alias("_p"))
    msg = F.col("_p.closing_msg")
    outcome = F.when(msg.isNull(), "unfinished").when(msg == PASS_END, "ok").otherwise("errors")
    return latest.select("host", F.col("_p.started_at").alias("started_at"), outcome.alias("outcome"))
