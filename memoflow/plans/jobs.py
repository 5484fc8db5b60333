"""The curation jobs: detect, process, publish, repair, and one daemon pass.

Each job reads its work list from the data, writes with Spark's commit
protocol (or one commit record for many files), and is safe to re-run after a
stop at any point: detection subtracts what is stored, processing selects
rows whose payload is still null, publishing compares with the listing or
the published content.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import traceback
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memoflow.functions.names import published_file_name
from memoflow.functions.payload import PayloadTransform, flac_tag_transform
from memoflow.operators import detect, enrich, known, publish, sharding
from memoflow.schema import (
    AUDIO_COLUMNS,
    DEFAULT_RECORDINGS_DIR,
    DEFAULT_SHARD_ROWS,
    PUBLISHED_ROW_COLUMNS,
    SHARD_COLUMNS,
)
from memoflow.sinks.published import PublishedDataset
from memoflow.sinks.shard_store import ShardStore, Survey
from memoflow.sources.catalog import check_required_columns, project_catalog
from memoflow.sources.listing import remote_names
from memoflow.sources.media import named_files

MODE_FULL = "local+remote"
MODE_LOCAL_ONLY = "local-only"


@dataclass
class DetectResult:
    """Outcome of a detect run."""

    mode: str
    first_shard: int
    row_count: int
    written: DataFrame


def plan_new_shards(
    catalog: DataFrame | Callable[[], DataFrame],
    local: DataFrame,
    published: DataFrame | None,
    shard_rows: int = DEFAULT_SHARD_ROWS,
    recordings_dir: str = DEFAULT_RECORDINGS_DIR,
    published_files: DataFrame | None = None,
    used_names: DataFrame | None = None,
) -> tuple[DataFrame, int, int]:
    """New catalog rows numbered into shards: (rows, first shard number, row count).

    ``local`` is the committed shard rows, ``published`` the published
    dataset (``None`` when it cannot be read).  The known ids are written to
    the checkpoint folder before ``catalog`` is read; pass a function to have
    the catalog opened only then.  The new rows are checkpointed once, so
    counting, ranking and writing see one snapshot.  Stores only grow (published
    shards are retired, not deleted), so a recording published meanwhile is
    at worst detected again, never lost.  ``published_files`` (one row per
    published ``file``, e.g. ``PublishedDataset.files()``) lets numbering
    use the file listing instead of every published row.  ``used_names`` holds
    every shard name the local store ever used, released shards included, so
    that no new row goes into a shard that readers no longer return.
    """
    pubs = [published] if published is not None else []
    known_set = known.known_ids(local, *pubs).checkpoint(eager=True)
    catalog = catalog() if callable(catalog) else catalog
    check_required_columns(catalog)
    names = [published_files] if (published is not None and published_files is not None) else pubs
    start = detect.next_shard_number(local if used_names is None else used_names, *names, committed_only=True).first()["next_no"]
    new = (
        detect.new_rows(project_catalog(catalog, recordings_dir), known_set)
        .dropDuplicates(["recording_id"])
        .checkpoint(eager=True)
    )
    n = new.count()
    assigned = sharding.assign_shards(new, start=start, size=shard_rows, n_rows=n) if n else new.withColumn(
        "shard", F.lit(None).cast("string")
    )
    rows = assigned.withColumn("audio", F.lit(None).cast("binary")).withColumn(
        "audio_original", F.lit(None).cast("binary")
    )
    return rows.select(*SHARD_COLUMNS), start, n


def detect_new_recordings(
    catalog: DataFrame | Callable[[], DataFrame],
    store: ShardStore,
    published: DataFrame | None,
    shard_rows: int = DEFAULT_SHARD_ROWS,
    recordings_dir: str = DEFAULT_RECORDINGS_DIR,
    published_files: DataFrame | None = None,
) -> DetectResult:
    """Append catalog recordings not yet known as metadata-only shards.

    ``published`` is the published dataset (file, recording_id, ...); pass
    ``None`` when it cannot be read, and only committed local shards count
    as known (mode ``local-only``).  Rows are numbered in key order into
    shards of ``shard_rows`` continuing after the largest local or published
    shard number (see :func:`plan_new_shards`); all of them appear
    in one commit.  ``written`` is the frame that was appended: it derives
    from the checkpointed new rows by a deterministic numbering, so it equals
    the stored rows without listing and reading the new folders again.
    """
    local, names = store.known()
    rows, start, n = plan_new_shards(catalog, local, published, shard_rows, recordings_dir, published_files, names)
    mode = MODE_FULL if published is not None else MODE_LOCAL_ONLY
    if n:
        store.append(rows, shards=-(-n // shard_rows))
    return DetectResult(mode, start, n, rows)


@dataclass
class ProcessResult:
    """Outcome of a payload run: per-row status and per-shard counters."""

    status: DataFrame
    counters: DataFrame
    processed: int
    touched_shards: int
    damaged: DataFrame


def process_pending_payloads(
    store: ShardStore,
    media: DataFrame | str,
    transform: PayloadTransform = flac_tag_transform,
    only_shards: DataFrame | None = None,
) -> ProcessResult:
    """Fill pending rows from media files; rewrite only shards that changed.

    ``media`` is the folder below which the rows' paths lie (``/`` for absolute local
    paths).  The task that writes a shard then opens its files, so media bytes move once,
    from the file into the shard.  Media that arrive as rows, as from a stream, are given
    as a frame with the ``binaryFile`` columns (path, length, content) instead, and are
    joined with the rows.

    The transform runs once per matched row, and all touched shards are replaced in one
    commit.  A failing row keeps its null payload; re-running completes the rest and leaves
    filled rows alone.  ``only_shards`` (a frame of shard names) limits the run to those
    shards.  A shard with a damaged file is left as it is and listed in ``damaged``.
    """
    survey = store.survey(pending=True, only=only_shards)
    fill = _fill_from_folder if isinstance(media, str) else _fill_from_rows
    status = fill(store, survey, media, transform)
    processed, touched = status.where("status = 'processed'").agg(F.count("*"), F.count_distinct("shard")).first()
    return ProcessResult(status, enrich.process_counters(status), processed, touched, survey.damaged)


def _fill_from_folder(store: ShardStore, survey: Survey, folder: str, transform: PayloadTransform) -> DataFrame:
    """Fill rows in the tasks that write their shards; the status of every row."""
    shards = survey.rows
    pending = enrich.pending_rows(shards)
    files = named_files(pending.select(F.col("audio_path").alias("path")), folder).checkpoint(eager=True)
    found = pending.join(files.withColumnRenamed("path", "audio_path"), "audio_path")
    touched = found.groupBy("shard").agg(F.sum("length").alias("bytes")).checkpoint(eager=True)
    count, media_bytes = touched.agg(F.count("*"), F.sum("bytes")).first()
    if not count:
        return enrich.filled_status(shards, files, pending.limit(0)).checkpoint(eager=True)
    rows = store.by_shard(store.rows_of(survey, touched), count, 2 * media_bytes)
    job_id, staged = store.stage(enrich.filled_rows(rows, folder, transform))
    unfilled = staged.select("shard", F.explode("unfilled").alias("audio_path"))
    status = enrich.filled_status(shards, files, unfilled).checkpoint(eager=True)
    # A shard in which every file failed has not changed.
    store.commit(job_id, staged, status.where("status = 'processed'"))
    return status


def _fill_from_rows(store: ShardStore, survey: Survey, media: DataFrame, transform: PayloadTransform) -> DataFrame:
    """Fill rows by a join with media contents; the status of every row."""
    shards = survey.rows
    results = enrich.payload_results(shards, media, transform).checkpoint(eager=True)
    status = enrich.row_status(shards, media, results).checkpoint(eager=True)
    added = F.octet_length("new_audio").cast("long") + F.octet_length("new_original")
    touched = results.where(F.col("new_audio").isNotNull()).groupBy("shard").agg(F.sum(added).alias("added"))
    count, payload_bytes = touched.agg(F.count("*"), F.sum("added")).first()
    if count:
        rewrite = enrich.merge_results(store.rows_of(survey, touched), results)
        store.replace(rewrite.select(*SHARD_COLUMNS), shards=count, payload_bytes=payload_bytes)
    return status


@dataclass
class PublishResult:
    """Outcome of a publish run."""

    offline: bool
    published_shards: DataFrame | None = None
    plan: DataFrame | None = None
    row_count: int = 0
    damaged: DataFrame | None = None


def _audit_path(target: PublishedDataset) -> str:
    return f"{target.root}/_audit"


def write_audit(target: PublishedDataset, counts: DataFrame, action: str) -> None:
    """Append a record per shard (shard, row_count) to the audit of publish runs."""
    now = dt.datetime.now(dt.timezone.utc)
    counts.select(
        F.lit(now).cast("timestamp").alias("published_at"),
        "shard",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit(action).alias("action"),
    ).write.mode("append").parquet(_audit_path(target))


def read_audit(spark: SparkSession, target: PublishedDataset) -> DataFrame:
    """Publish audit records: published_at, shard, row_count, action."""
    return spark.read.parquet(_audit_path(target))


def publish_ready_shards(
    store: ShardStore,
    target: PublishedDataset,
    listing_pages: DataFrame | None,
    keep: bool = False,
    force: bool = False,
) -> PublishResult:
    """Publish ready shards in published form, in one commit.

    Normal mode publishes ready shards whose file name the remote listing
    lacks (without a listing, the target's own files are listed).  ``force``
    publishes every ready shard except those whose published file already
    holds identical rows.  After the commit, an audit record is appended and,
    unless ``keep``, the published shards are retired from the local store.
    An unreachable target publishes nothing and keeps every shard.  A shard
    with a damaged file is neither published nor released, but listed in
    ``damaged``.
    """
    spark = store.spark
    if not target.reachable():
        return PublishResult(offline=True)
    survey = store.survey(pending=False)
    shards = survey.rows
    if force:
        ready = publish.ready_shards(shards).select(published_file_name(F.col("shard")).alias("file"))
        files = target.files().join(ready, "file", "left_semi").checkpoint(eager=True)
        published = target.contents("recording_id", *AUDIO_COLUMNS, files=files)
        plan = publish.publish_plan_forced(shards, published, lambda names: store.rows_of(survey, names), files).checkpoint(eager=True)
        selected = plan.where(F.col("action") == "publish").select("shard")
        released = plan.select("shard")
    else:
        if listing_pages is not None:
            selected = publish.missing_remote_by_name(shards, remote_names(listing_pages))
        else:
            selected = publish.missing_remote_by_name(shards, target.names())
        selected = selected.checkpoint(eager=True)
        plan = None
        released = selected
    rows = publish.published_form(store.rows_of(survey, selected))
    rows = rows.select("file", *PUBLISHED_ROW_COLUMNS).checkpoint(eager=True)
    counts = rows.groupBy(F.regexp_extract("file", r"([^/]+)\.parquet$", 1).alias("shard")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    n_rows = rows.count()
    if n_rows:
        target.write_files(rows)
        write_audit(target, counts, "publish")
    if force and plan is not None:
        unchanged = plan.where(F.col("action") == "unchanged").select("shard", "row_count")
        if not unchanged.isEmpty():
            write_audit(target, unchanged, "unchanged")
    if not keep:
        store.retire(released)
    # The checkpointed rows are exactly what the files hold; returning them
    # avoids scanning the whole published dataset to find this run's files.
    return PublishResult(False, rows, plan, n_rows, survey.damaged)


def repair_published(
    files: DataFrame,
    target: PublishedDataset,
    warn=None,
) -> DataFrame:
    """Rewrite published files with struct payloads and audio feature metadata.

    ``files`` holds rows of published files with their ``file`` name, in
    either payload form; plain binary becomes ``struct<bytes, path>`` with an
    empty path.  Each file is rewritten under its original name.  Returns
    the rewritten rows read back.
    """
    fixed = publish.legacy_upgrade(files, warn=warn)
    target.write_files(fixed.select("file", *[c for c in fixed.columns if c != "file"]))
    return target.contents(files=fixed)


@dataclass
class PassOutcome:
    phase: str
    ok: bool
    row_count: int
    error: str | None
    duration_ms: int


@dataclass
class PassReport:
    outcomes: list = field(default_factory=list)

    @property
    def first_error(self) -> str | None:
        for o in self.outcomes:
            if not o.ok:
                return o.error
        return None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(o.phase, o.ok, o.row_count, o.error) for o in self.outcomes],
            "phase string, ok boolean, row_count bigint, error string",
        )


def _log_records(spark: SparkSession, log_dir: str | None, records: list[dict]) -> None:
    if not log_dir or not records:
        return
    lines = [(json.dumps(r),) for r in records]
    spark.createDataFrame(lines, "value string").coalesce(1).write.mode("append").text(log_dir)


def _now_rfc3339() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds").replace("+00:00", "Z")


def run_pass(
    catalog: DataFrame | Callable[[], DataFrame],
    store: ShardStore,
    target: PublishedDataset,
    media: DataFrame | str,
    listing_pages: DataFrame | None,
    transform: PayloadTransform = flac_tag_transform,
    keep: bool = False,
    log_dir: str | None = None,
    shard_rows: int = DEFAULT_SHARD_ROWS,
    recordings_dir: str = DEFAULT_RECORDINGS_DIR,
    force: bool = False,
) -> PassReport:
    """One daemon pass: detect, process, publish; a failing phase does not stop the others.

    The pass log (JSON lines in the daemon log format) is appended to
    ``log_dir`` when given: pass start, one record per phase with its
    duration, and the pass end with the first error.  Each record is written
    when it happens, so a pass that dies leaves its log.  If the published
    dataset can't be read, detection goes by the local shards alone.
    """
    spark = store.spark
    report = PassReport()
    _log_records(spark, log_dir, [{"time": _now_rfc3339(), "level": "INFO", "msg": "starting daemon pass"}])

    def phase(name, fn):
        t0 = time.monotonic()
        try:
            n = fn()
            ok, err = True, None
        except Exception as exc:
            n, ok, err = 0, False, f"{type(exc).__name__}: {exc}".strip()
            traceback.print_exc()
        ms = int((time.monotonic() - t0) * 1000)
        report.outcomes.append(PassOutcome(name, ok, n, err, ms))
        rec = {"time": _now_rfc3339(), "level": "INFO" if ok else "ERROR",
               "msg": f"{name} phase {'completed' if ok else 'failed'}", "phase": name, "duration_ms": ms}
        if err:
            rec["error"] = err
        _log_records(spark, log_dir, [rec])

    def do_detect():
        published, files = None, None
        if target.reachable():
            try:
                published, files = target.ids().checkpoint(eager=True), target.files()
            except Exception:
                traceback.print_exc()
        return detect_new_recordings(catalog, store, published, shard_rows, recordings_dir, files).row_count

    def do_process():
        return process_pending_payloads(store, media, transform).processed

    def do_publish():
        return publish_ready_shards(store, target, listing_pages, keep=keep, force=force).row_count

    phase("detect", do_detect)
    phase("process", do_process)
    phase("upload", do_publish)
    end = {"time": _now_rfc3339(), "level": "INFO", "msg": "daemon pass completed"}
    if report.first_error:
        end.update(level="ERROR", msg="daemon pass completed with errors", error=report.first_error)
    _log_records(spark, log_dir, [end])
    return report
