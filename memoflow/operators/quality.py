"""Data-quality reports over the raw catalog.

The catalog is not cleaned at the source: paths may be null or empty, dates
and durations missing, labels padded, folder names spelled in several ways.
These reports count such rows so they can be fixed upstream; every count is
a single aggregate pass (map-side partial aggregation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Catalog row issues and the condition that flags each, over projected rows.
ISSUES = (
    ("no_path", "audio_path IS NULL"),
    ("empty_path", "audio_path = '{dir}/'"),
    ("no_date", "created_at IS NULL"),
    ("no_duration", "duration_seconds IS NULL"),
    ("zero_duration", "duration_seconds = 0"),
    ("no_title", "title IS NULL"),
    ("empty_title", "title = ''"),
    ("padded_title", "title <> trim(title)"),
    ("zero_fix", "latitude = 0 AND longitude = 0"),
    ("no_device", "device IS NULL"),
    ("padded_folder", "folder <> rtrim(folder)"),
)


def catalog_quality(projected: DataFrame, recordings_dir: str) -> DataFrame:
    """One row per issue: issue name and the number of catalog rows with it."""
    d = recordings_dir.rstrip("/")
    counts = projected.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *[F.count_if(F.expr(cond.format(dir=d))).cast("bigint").alias(name) for name, cond in ISSUES],
    )
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("issue"), F.col(name).alias("row_count")) for name, _ in ISSUES]))
    )


def folder_variants(projected: DataFrame) -> DataFrame:
    """Folders whose name is spelled more than one way (case, surrounding blanks).

    One row per normalized name (lower-cased, trimmed): the number of
    spellings, the spellings themselves (sorted) and the catalog rows.
    Spellings are gathered per (normalized, raw) pair first, so the list per
    folder holds distinct spellings only, never rows.
    """
    norm = F.lower(F.trim(F.col("folder")))
    pairs = (
        projected.where(F.col("folder").isNotNull())
        .groupBy(norm.alias("folder_key"), F.col("folder"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy("folder_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("spellings"),
            F.array_sort(F.collect_list("folder")).alias("variants"),
            F.sum("_n").cast("bigint").alias("row_count"),
        )
        .where(F.col("spellings") > 1)
    )


def audio_format_problems(rows: DataFrame, sample_rate: int = 16000, channels: int = 1) -> DataFrame:
    """Rows (file, recording_id, audio) whose bytes aren't FLAC of the given format, with the problem.

    ``problem`` is ``missing`` without bytes, ``not_flac`` without a readable header, else
    ``format``; only then are sample_rate, channels and stream_seconds given.  Nothing but
    the header is looked at: the marker, then the first block, which must be a stream
    description of 34 bytes.  Its bytes 11 to 18 hold the rate (20 bits), the channels less
    one (3), the sample size (5) and the number of samples (36).
    """
    header = F.when(F.octet_length("audio") >= 42, F.hex(F.substring("audio", 1, 26)))
    fields = rows.select("file", "recording_id", F.col("audio").isNull().alias("missing"), header.alias("header"))
    flac = F.coalesce(F.col("header").rlike("^664C6143[08]0000022"), F.lit(False))

    def number(first: int, digits: int) -> Column:
        return F.conv(F.substring("header", first, digits), 16, 10).cast("bigint")

    rate, count, samples = number(37, 5), F.shiftright(number(42, 1), 1) + 1, number(44, 9)
    problem = F.when(F.col("missing"), "missing").when(~flac, "not_flac").when((rate != sample_rate) | (count != channels), "format")
    found = fields.withColumn("problem", problem).where(F.col("problem").isNotNull())
    readable = F.col("problem") == "format"
    seconds = F.when(readable & (rate > 0) & (samples > 0), F.try_divide(samples.cast("double"), rate.cast("double")))
    return found.select(
        "file",
        "recording_id",
        "problem",
        F.when(readable, rate).alias("sample_rate"),
        F.when(readable, count).alias("channels"),
        seconds.alias("stream_seconds"),
    )
