"""Filling shard rows with payloads, originals and embedded transcripts.

Work is selected from the data: a committed shard row is pending while its
``audio`` is null and it has an ``audio_path``.  Media files are matched by
exact path.  From a media folder, the task that writes a shard opens its files
(:func:`filled_rows`).  For media given as rows, blobs stay off the wire until needed:

1. pending rows (ids and paths only) are matched against the media *listing*
   (``path``, ``length``; file content is pruned away), giving ``missing``;
2. only matched rows fetch ``content``, which crosses into Python once, in
   Arrow batches, for the payload transform and transcript decoding;
3. results join back to shard rows on ``(shard, recording_id)``.

Row status: ``already`` (audio not null), ``no_path``, ``missing`` (no file
with exactly that path), ``failed`` (the transform raised), ``processed``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memoflow.functions.payload import PayloadTransform, enrich_content, flac_tag_transform
from memoflow.functions.transcript import STATUS_OK, embedded_transcript, transcript_envelope
from memoflow.operators.known import committed
from memoflow.sources.files import BATCH_BYTES
from memoflow.sources.media import fill_row

ROW_KEY = ["shard", "recording_id"]


def pending_rows(shards: DataFrame) -> DataFrame:
    """Committed rows still waiting for a payload and having a media path."""
    return (
        committed(shards)
        .where(F.col("audio").isNull() & F.col("audio_path").isNotNull())
        .select("shard", "recording_id", "audio_path")
    )


def source_presence(shards: DataFrame, media: DataFrame) -> DataFrame:
    """Per pending row: whether a media file has exactly its path.

    Only the media ``path`` column is selected, so no file content is read.
    """
    paths = media.select(F.col("path").alias("audio_path")).distinct().withColumn("present", F.lit(True))
    return pending_rows(shards).join(paths, "audio_path", "left").select(
        "shard", "recording_id", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def blocked_rows(shards: DataFrame, media: DataFrame) -> DataFrame:
    """Null-payload rows that can never be filled: ``no_path``, ``missing``, ``empty_media``."""
    listing = media.select(F.col("path").alias("audio_path"), F.col("length").alias("_len"), F.lit(True).alias("_hit"))
    rows = (
        committed(shards)
        .where(F.col("audio").isNull())
        .select("shard", "recording_id", "audio_path")
        .join(listing, "audio_path", "left")
    )
    reason = (
        F.when(F.col("audio_path").isNull(), "no_path")
        .when(F.col("_hit").isNull(), "missing")
        .when(F.col("_len") == 0, "empty_media")
    )
    return rows.select("shard", "recording_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def payload_results(shards: DataFrame, media: DataFrame, transform: PayloadTransform = flac_tag_transform) -> DataFrame:
    """Outcome of the payload transform for each pending row with a media file.

    Columns: shard, recording_id, new_audio, new_original, new_transcript, error.
    Pending row ids join the media table on path; ``content`` is read only
    for the rows that matched.
    """
    work = pending_rows(shards).join(
        media.select(F.col("path").alias("audio_path"), "content"), "audio_path", "inner"
    )
    enriched = work.select(*ROW_KEY, F.col("content"), enrich_content(F.col("content"), transform).alias("_e"))
    return enriched.select(
        *ROW_KEY,
        F.col("_e.audio").alias("new_audio"),
        F.when(F.col("_e.audio").isNotNull(), F.col("content")).alias("new_original"),
        F.col("_e.transcript").alias("new_transcript"),
        F.col("_e.error").alias("error"),
    )


def row_status(shards: DataFrame, media: DataFrame, results: DataFrame) -> DataFrame:
    """``status`` for each committed row given the payload results."""
    paths = media.select(F.col("path").alias("audio_path"), F.lit(True).alias("_file")).distinct()
    rows = committed(shards).select(
        *ROW_KEY, "audio_path", F.col("audio").isNotNull().alias("_has_audio")
    )
    outcome = results.select(*ROW_KEY, F.col("new_audio").isNotNull().alias("_ok"))
    joined = rows.join(paths, "audio_path", "left").join(outcome, ROW_KEY, "left")
    status = (
        F.when(F.col("_has_audio"), "already")
        .when(F.col("audio_path").isNull(), "no_path")
        .when(F.col("_file").isNull(), "missing")
        .when(~F.coalesce(F.col("_ok"), F.lit(False)), "failed")
        .otherwise("processed")
    )
    return joined.select(*ROW_KEY, status.alias("status"))


def filled_rows(rows: DataFrame, folder: str, transform: PayloadTransform = flac_tag_transform) -> DataFrame:
    """Shard rows with pending ones filled from the media files that they name below ``folder``.

    Each task opens the files of its own rows, one at a time.  Small rows are handed on
    together, since passing on a batch costs more than filling a row.
    """

    def fill(batches):
        filled, size = [], 0
        for batch in batches:
            for place in range(len(batch)):
                filled.append(fill_row(batch.slice(place, 1), folder, transform)[0])
                size += filled[-1].nbytes
                if size >= BATCH_BYTES:
                    yield from pa.Table.from_batches(filled).combine_chunks().to_batches()
                    filled, size = [], 0
        if filled:
            yield from pa.Table.from_batches(filled).combine_chunks().to_batches()

    return rows.mapInArrow(fill, rows.schema)


def filled_status(shards: DataFrame, files: DataFrame, unfilled: DataFrame) -> DataFrame:
    """``status`` of each committed row, given the media files (path) found before a run and the rows still pending after it."""
    paths = files.select(F.col("path").alias("audio_path"), F.lit(True).alias("_file"))
    failed = unfilled.select("shard", "audio_path").distinct().withColumn("_failed", F.lit(True))
    rows = committed(shards).select(*ROW_KEY, "audio_path", F.col("audio").isNotNull().alias("_has_audio"))
    status = (
        F.when(F.col("_has_audio"), "already")
        .when(F.col("audio_path").isNull(), "no_path")
        .when(F.col("_file").isNull(), "missing")
        .when(F.col("_failed"), "failed")
        .otherwise("processed")
    )
    return rows.join(paths, "audio_path", "left").join(failed, ["shard", "audio_path"], "left").select(*ROW_KEY, status.alias("status"))


def expected_status(shards: DataFrame, media: DataFrame) -> DataFrame:
    """``status`` that each committed row will have after a payload run.

    Empty media files fail and all others count as processed, so neither file
    contents nor the transform are needed.
    """
    files = media.groupBy(F.col("path").alias("audio_path")).agg(F.max("length").alias("_length"))
    rows = committed(shards).select(*ROW_KEY, "audio_path", F.col("audio").isNotNull().alias("_has_audio"))
    status = (
        F.when(F.col("_has_audio"), "already")
        .when(F.col("audio_path").isNull(), "no_path")
        .when(F.col("_length").isNull(), "missing")
        .when(F.col("_length") == 0, "failed")
        .otherwise("processed")
    )
    return rows.join(files, "audio_path", "left").select(*ROW_KEY, status.alias("status"))


def merge_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Shard rows with processed payloads, originals and transcripts applied.

    A processed row gets ``audio`` = transform output and ``audio_original``
    = the file bytes; its ``transcription`` is replaced only by a non-empty
    embedded transcript.  Every other row keeps its values.
    """
    ok = results.where(F.col("new_audio").isNotNull()).select(
        *ROW_KEY, "new_audio", "new_original", "new_transcript", F.lit(True).alias("_processed")
    )
    merged = rows.join(ok, ROW_KEY, "left")
    processed = F.coalesce(F.col("_processed"), F.lit(False))
    out = merged.withColumn("audio", F.when(processed, F.col("new_audio")).otherwise(F.col("audio")))
    out = out.withColumn("audio_original", F.when(processed, F.col("new_original")).otherwise(F.col("audio_original")))
    out = out.withColumn(
        "transcription",
        F.when(processed & (F.col("new_transcript") != ""), F.col("new_transcript")).otherwise(F.col("transcription")),
    )
    return out.withColumn("_processed", processed).drop("new_audio", "new_original", "new_transcript")


def process_counters(status: DataFrame) -> DataFrame:
    """Rows per (shard, status) of a payload run."""
    return status.groupBy("shard", "status").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def file_transcripts(media: DataFrame) -> DataFrame:
    """Per media file: path, status and decoded transcript (null unless ok)."""
    t = media.select("path", embedded_transcript(F.col("content")).alias("_t"))
    return t.select(
        "path",
        F.col("_t.status").alias("status"),
        F.when(F.col("_t.status") == STATUS_OK, F.col("_t.transcript")).alias("transcript"),
    )


def file_envelopes(media: DataFrame) -> DataFrame:
    """Per media file with a balanced envelope: path and envelope text."""
    t = media.select("path", transcript_envelope(F.col("content")).alias("_t"))
    return t.where(F.col("_t.status") == STATUS_OK).select("path", F.col("_t.envelope").alias("envelope"))


def merge_transcript(shards: DataFrame, media: DataFrame) -> DataFrame:
    """Committed rows with the catalog transcription overridden by a non-empty embedded one."""
    rows = committed(shards).select(*ROW_KEY, "audio_path", "transcription")
    # Decoded where the files are read: only texts, never file contents, meet the rows.
    good = file_transcripts(media).where((F.col("status") == STATUS_OK) & (F.col("transcript") != "")).select(
        F.col("path").alias("audio_path"), F.col("transcript").alias("_t")
    )
    rows = rows.join(good, "audio_path", "left")
    replaced = F.col("_t").isNotNull()
    return rows.select(
        *ROW_KEY,
        F.when(replaced, F.col("_t")).otherwise(F.col("transcription")).alias("transcription"),
        replaced.alias("replaced"),
    )


def orphan_media_files(shards: DataFrame, media: DataFrame) -> DataFrame:
    """Media files no committed shard row points to (path, length); content is never read."""
    used = committed(shards).select(F.col("audio_path").alias("path")).where(F.col("path").isNotNull()).distinct()
    return media.select("path", "length").join(used, "path", "left_anti")


def _fold(path):
    return F.lower(F.trim(path))


def near_miss_media_paths(shards: DataFrame, media: DataFrame) -> DataFrame:
    """Pending rows with no exact media file but one equal after case folding and trimming blanks.

    Media paths are first grouped by their folded form (map-side), so each
    pending row meets one candidate row per folded path: shard,
    recording_id, audio_path, candidate (the smallest matching path) and
    candidates (how many files fold to it).
    """
    files = media.select("path")
    exact = files.select(F.col("path").alias("audio_path"), F.lit(True).alias("_exact"))
    folded = files.groupBy(_fold(F.col("path")).alias("_key")).agg(
        F.min("path").alias("candidate"), F.count(F.lit(1)).cast("bigint").alias("candidates")
    )
    pending = pending_rows(shards).join(exact, "audio_path", "left").where(F.col("_exact").isNull())
    return pending.join(folded, _fold(F.col("audio_path")) == F.col("_key")).select(
        "shard", "recording_id", "audio_path", "candidate", "candidates"
    )


def shard_progress(shards: DataFrame, media: DataFrame) -> DataFrame:
    """Per committed shard: rows, processed, fillable now and blocked rows.

    ``fillable`` rows have no payload yet and a non-empty media file at their
    path; ``blocked`` rows have no path, no file, or an empty file, so the
    shard can never become ready until they are fixed.  One join with the
    media listing (no content) and one aggregation.
    """
    listing = media.select(F.col("path").alias("audio_path"), F.col("length").alias("_len"))
    rows = committed(shards).select("shard", "audio_path", F.col("audio").isNotNull().alias("_done"))
    joined = rows.join(listing, "audio_path", "left")
    pending = ~F.col("_done")
    fillable = pending & F.col("_len").isNotNull() & (F.col("_len") > 0)
    return joined.groupBy("shard").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("_done")).cast("bigint").alias("processed"),
        F.count_if(fillable).cast("bigint").alias("fillable"),
        F.count_if(pending & ~fillable).cast("bigint").alias("blocked"),
    )
