"""The local shard store: a Parquet dataset partitioned by shard name.

Layout: ``<root>/shard=<name>/part-*.parquet``.  A shard is one partition
directory, readable on its own.  Shards are small and many, so tasks write their
files themselves, into a staging folder, and one commit record makes all of them
visible (see ``memoflow.sinks.commits``).  Rewritten shards replace the old ones
in the same way; the files that they replace are moved to ``<root>/_replaced``
and kept there.  An unreadable shard file is skipped
only when known ids are collected (``ignoreCorruptFiles``) and listed by
:meth:`ShardStore.unreadable`.  Jobs that rewrite or publish rows begin with
:meth:`ShardStore.survey`, which opens every shard file once: damaged shards are left
out whole, and a later error in any other shard stops the job, so no row is ever lost on
the way.  Staging
copies (names ending in ``_tmp``) are never read as committed data.

A store can adopt an existing shard table in place: rows of ``base`` (any
DataFrame with the shard columns, for example a flat Parquet table with a
``shard`` column) are part of the store until a shard of the same name is
written under the root, which then shadows the base copy.  The base is only
read, never modified.

Shards published and released from the local store are *retired*: their
names are appended to ``<root>/_retired`` (hidden from readers of the root
because of the leading underscore) and the store stops returning them.  The
store never deletes directories it did not create in the same run; physical
removal of retired directories is left to storage lifecycle tooling.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
import sys
import uuid
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memoflow.functions.names import is_committed
from memoflow.schema import SHARD_COLUMNS, SHARD_SCHEMA
from memoflow.sinks import fs
from memoflow.sinks.commits import STAGING_DIR, discard_staging, file_system, finish_commits, record_commit, writing_tasks
from memoflow.sources.files import row_tables

RETIRED_SCHEMA = T.StructType(
    [T.StructField("shard", T.StringType()), T.StructField("retired_at", T.TimestampType())]
)
SURVEY_SCHEMA = "shard string, path string, recording_id long, audio_path string, filled boolean, error string"
STAGED_SCHEMA = "shard string, staged string, final string, unfilled array<string>"
# Shards that one task writes, unless their payloads ask for fewer.
TASK_SHARDS = 10_000
# Rows without payloads, and bytes of whole rows, that tasks hand on together.
BATCH_ROWS = 50_000
BATCH_BYTES = 8 << 20


def shard_folder(shard: str | None) -> str:
    """Name of a shard's folder, escaped as Spark escapes partition values."""
    escaped = re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda found: f"%{ord(found[0]):02X}", shard or "")
    return f"shard={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def _write_shards(root: str, job_id: str, rows_per_row_group: int | None):
    """A function that writes rows, grouped by shard, as one staged file per shard, and returns a row per file."""

    def write(batches):
        filesystem, top = file_system(root)
        folder = f"{STAGING_DIR}/{job_id}/{uuid.uuid4().hex}"
        filesystem.create_dir(f"{top}/{folder}", recursive=True)
        writer, shard, count, unfilled, done = None, None, 0, [], []

        def close():
            writer.close()
            staged = f"{folder}/{count}.parquet"
            done.append((shard, staged, f"{shard_folder(shard)}/part-{uuid.uuid4().hex}.parquet", unfilled))

        for batch in batches:
            names = batch.column("shard").to_pylist()
            rows = pa.Table.from_batches([batch]).drop_columns(["shard"])
            starts = [place for place in range(len(names)) if place == 0 or names[place] != names[place - 1]]
            for start, end in zip(starts, [*starts[1:], len(names)]):
                if writer is None or names[start] != shard:
                    if writer is not None:
                        close()
                    shard, count, unfilled = names[start], count + 1, []
                    writer = pq.ParquetWriter(
                        f"{top}/{folder}/{count}.parquet", rows.schema, filesystem=filesystem, use_dictionary=False, write_page_checksum=True
                    )
                part = rows.slice(start, end - start)
                writer.write_table(part, row_group_size=rows_per_row_group)
                if part.column("audio").null_count:
                    pairs = zip(part.column("audio").is_null().to_pylist(), part.column("audio_path").to_pylist())
                    unfilled += [path for empty, path in pairs if empty and path is not None]
            if done:
                yield _staged_batch(done)
                done.clear()
        if writer is not None:
            close()
            yield _staged_batch(done)

    return write


def _staged_batch(files: list[tuple]) -> pa.RecordBatch:
    shards, staged, final, unfilled = zip(*files)
    columns = [pa.array(values, pa.string()) for values in (shards, staged, final)]
    return pa.record_batch([*columns, pa.array(unfilled, pa.list_(pa.string()))], ["shard", "staged", "final", "unfilled"])


def _outline(file: pq.ParquetFile) -> tuple[list, list, list]:
    """Recording ids and audio paths of a shard file, and whether each row has a payload; statistics tell that of whole row groups."""
    leaves, filled = file.schema.names, []
    for group in range(file.num_row_groups):
        rows = file.metadata.row_group(group)
        known = rows.column(leaves.index("audio")).statistics if "audio" in leaves else None
        if "audio" not in leaves:
            filled += [False] * rows.num_rows
        elif known is not None and known.has_null_count and known.null_count in (0, rows.num_rows):
            filled += [known.null_count == 0] * rows.num_rows
        else:
            filled += file.read_row_group(group, columns=["audio"]).column("audio").is_valid().to_pylist()
    names = [name for name in ("recording_id", "audio_path") if name in leaves]
    table = file.read(columns=names, use_threads=False)
    ids, paths = (table.column(name).to_pylist() if name in names else [None] * len(filled) for name in ("recording_id", "audio_path"))
    return ids, paths, filled


def _survey(pending: bool | None, whole: bool):
    """A function that opens the files of shards (shard, paths) and returns their rows without payloads, or an error for a file.

    If ``whole``, all pages are read of shards that have pending rows, or of those that have none, or of all (None).
    """

    def survey_shard(shard: str | None, paths: list[str]) -> list[tuple]:
        files, outlines, errors = {}, {}, []
        with contextlib.ExitStack() as opened:
            for path in paths:
                filesystem, name = file_system(path)
                try:
                    files[path] = opened.enter_context(pq.ParquetFile(name, filesystem=filesystem, page_checksum_verification=True))
                    outlines[path] = _outline(files[path])
                except Exception as exc:
                    errors.append((shard, path, None, None, None, f"{type(exc).__name__}: {exc}"))
            waiting = not all(all(filled) for _, _, filled in outlines.values())
            for path in outlines if whole and pending in (None, waiting) else ():
                try:
                    for _ in row_tables(files[path]):
                        pass
                except Exception as exc:
                    errors.append((shard, path, None, None, None, f"{type(exc).__name__}: {exc}"))
        return errors or [(shard, path, *row, None) for path, outline in outlines.items() for row in zip(*outline)]

    def survey(batches):
        for batch in batches:
            rows = []
            for shard, paths in zip(batch.column("shard").to_pylist(), batch.column("paths").to_pylist()):
                rows += survey_shard(shard, paths)
                if len(rows) >= BATCH_ROWS:
                    yield _survey_batch(rows)
                    rows = []
            if rows:
                yield _survey_batch(rows)

    return survey


def _survey_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"shard": pa.string(), "path": pa.string(), "recording_id": pa.int64(), "audio_path": pa.string(), "filled": pa.bool_(), "error": pa.string()}
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())], list(kinds))


def _read_rows(batches):
    """Whole rows of shard files (shard, path); small files are handed on together."""
    kinds = {T.LongType(): pa.int64(), T.BinaryType(): pa.binary(), T.StringType(): pa.string(), T.DoubleType(): pa.float64()}
    schema = pa.schema([(field.name, kinds[field.dataType]) for field in SHARD_SCHEMA])
    tables, size = [], 0
    for batch in batches:
        for shard, path in zip(batch.column("shard").to_pylist(), batch.column("path").to_pylist()):
            filesystem, name = file_system(path)
            with pq.ParquetFile(name, filesystem=filesystem, page_checksum_verification=True) as file:
                columns = [name for name in schema.names[1:] if name in file.schema_arrow.names]
                small = sum(file.metadata.row_group(g).total_byte_size for g in range(file.num_row_groups)) < BATCH_BYTES
                groups = (file.read_row_group(group, columns=columns, use_threads=False) for group in range(file.num_row_groups))
                for table in [file.read(columns=columns, use_threads=False)] if small else groups:
                    own = {"shard": pa.array([shard] * len(table), pa.string())} | {name: table.column(name) for name in columns}
                    arrays = [own[f.name].cast(f.type) if f.name in own else pa.nulls(len(table), f.type) for f in schema]
                    tables.append(pa.table(arrays, schema=schema))
                    size += table.nbytes
                    if size >= BATCH_BYTES:
                        yield from pa.concat_tables(tables).combine_chunks().to_batches()
                        tables, size = [], 0
    if tables:
        yield from pa.concat_tables(tables).combine_chunks().to_batches()


@dataclass
class Survey:
    """Committed shards as a job finds them: ``rows`` without payloads, ``files`` (shard, path), and ``damaged`` (shard, path, error).

    ``rows`` has shard, recording_id, audio_path and ``audio``, which is empty where a row
    has a payload and null where it has none.  Damaged shards are left out whole.
    """

    rows: DataFrame
    files: DataFrame
    damaged: DataFrame


def _with_replaced(root: str, job_id: str):
    """A function that adds, to moves of new shard files (staged, final), those of the files that they replace."""

    def add(batches):
        filesystem, top = file_system(root)
        for pdf in batches:
            moves = list(zip(pdf["staged"], pdf["final"]))
            for folder in {final.rsplit("/", 1)[0] for final in pdf["final"]}:
                old = filesystem.get_file_info(pafs.FileSelector(f"{top}/{folder}", allow_not_found=True))
                names = [f"{folder}/{info.base_name}" for info in old if info.extension == "parquet"]
                moves += [(name, f"_replaced/{job_id}/{name}") for name in names]
            yield pd.DataFrame(moves, columns=["staged", "final"])

    return add


class ShardStore:
    """Read, append, replace and retire shards under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rows_per_row_group: int | None = 1,
        base: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_row_group = rows_per_row_group
        self.base = base.select(*SHARD_COLUMNS) if base is not None else None

    @property
    def retired_path(self) -> str:
        return f"{self.root}/_retired"

    def by_shard(self, rows: DataFrame, shards: int | None = None, payload_bytes: int | None = None) -> DataFrame:
        """Rows hash-partitioned by shard, sorted by key.

        The partition count is explicit so adaptive coalescing does not fold
        many small shards into one writing task.  It grows with the payload
        written; ``shards`` (the number of shards written, when known) keeps
        small writes from starting idle tasks.
        """
        n = writing_tasks(self.spark, payload_bytes)
        if shards is not None:
            n = max(1, min(n, shards), -(-shards // TASK_SHARDS))
        return rows.select(*SHARD_COLUMNS).repartition(n, "shard").sortWithinPartitions("shard", "recording_id")

    def finish_commits(self) -> None:
        """Complete a rewrite that was committed by a run stopped since."""
        finish_commits(self.spark, fs.qualified(self.spark, self.root))

    def files(self) -> DataFrame:
        """Every shard file under the root, staging copies and retired shards included: shard, path, length."""
        from memoflow.sources.files import parquet_files

        self.finish_commits()
        shard = F.url_decode(F.regexp_extract("path", r"/shard=([^/]+)/[^/]+$", 1))
        return parquet_files(self.spark, self.root).select(shard.alias("shard"), "path", "length")

    def known(self) -> tuple[DataFrame, DataFrame]:
        """Recordings of committed, non-retired shards (shard, recording_id), and every shard name ever used (shard).

        The store is listed once, and tasks read that one column from many small files
        each; unreadable files are skipped.
        """
        from memoflow.sources.files import read_ids

        files = self.files().checkpoint(eager=True)
        ids, names = read_ids(files, "shard"), files.select("shard")
        if self.base is not None:
            base = self.base.select("shard", "recording_id")
            ids = ids.unionByName(base.join(names.distinct(), "shard", "left_anti"))
            names = names.unionByName(base.select("shard"))
        return self._current(ids), names

    def written_rows(self, skip_unreadable: bool = True) -> DataFrame | None:
        """Rows of shards written under the root (None when there are none)."""
        self.finish_commits()
        if not fs.exists(self.spark, self.root):
            return None
        reader = self.spark.read.schema(SHARD_SCHEMA).option("basePath", self.root)
        with fs.few_listing_tasks(self.spark):
            rows = reader.option("ignoreCorruptFiles", str(skip_unreadable).lower()).parquet(self.root)
            return rows.select(*SHARD_COLUMNS)

    def unreadable(self) -> DataFrame:
        """Shard files that readers skip as unreadable: path, length, error."""
        from memoflow.sources.files import parquet_file_health

        self.finish_commits()
        return parquet_file_health(self.spark, self.root).where(F.col("error").isNotNull())

    def survey(self, pending: bool | None = None, only: DataFrame | None = None, whole: bool = True) -> Survey:
        """Committed, non-retired shards (all, or those named in ``only``), each file opened once.

        A file that can't be opened makes its shard damaged.  All pages are read, too, of the
        shards that a job is about to rewrite or publish: those with rows that have no
        payload (``pending``), those without such rows (False), or all.  Reports need no such
        check (``whole`` is False).
        """
        files = self.files().checkpoint(eager=True)
        own = self._current(files if only is None else files.join(only.select("shard").distinct(), "shard", "left_semi"))
        shards = own.groupBy("shard").agg(F.collect_list("path").alias("paths")).repartition(self.spark.sparkContext.defaultParallelism)
        found = shards.mapInArrow(_survey(pending, whole), SURVEY_SCHEMA)
        if self.base is not None:
            base = self._current(self.base.join(files.select("shard").distinct(), "shard", "left_anti"))
            if only is not None:
                base = base.join(only.select("shard").distinct(), "shard", "left_semi")
            found = found.unionByName(
                base.select("shard", "recording_id", "audio_path", F.col("audio").isNotNull().alias("filled")), allowMissingColumns=True
            )
        found = found.checkpoint(eager=True)
        damaged = found.where("error is not null").select("shard", "path", "error")
        rows = found.where("error is null").select("shard", "recording_id", "audio_path", F.expr("if(filled, X'', null)").alias("audio"))
        return Survey(rows, own.select("shard", "path"), damaged)

    def rows_of(self, survey: Survey, shards: DataFrame) -> DataFrame:
        """Whole rows of the named ones of surveyed shards; an error in one of their files is raised."""
        names = shards.select("shard").distinct()
        rows = survey.files.join(names, "shard", "left_semi").repartition(self.spark.sparkContext.defaultParallelism).mapInArrow(_read_rows, SHARD_SCHEMA)
        if self.base is None:
            return rows
        return rows.unionByName(self.base.join(survey.files.select("shard").distinct(), "shard", "left_anti").join(names, "shard", "left_semi"))

    def contents(self) -> DataFrame:
        """Whole rows of committed, non-retired shards, as :meth:`read` returns them; a damaged file raises.

        Tasks list the store and read many small files each, so no list of files passes
        through Spark's driver.  Use :meth:`read` where few columns or shards are needed.
        """
        files = self.files().checkpoint(eager=True)
        rows = self._current(files).select("shard", "path").repartition(self.spark.sparkContext.defaultParallelism).mapInArrow(_read_rows, SHARD_SCHEMA)
        if self.base is None:
            return rows
        return rows.unionByName(self._current(self.base.join(files.select("shard").distinct(), "shard", "left_anti")))

    def all_rows(self, skip_unreadable: bool = True) -> DataFrame:
        """Every stored row, staging copies and retired shards included."""
        written = self.written_rows(skip_unreadable)
        if self.base is None:
            return written if written is not None else self.spark.createDataFrame([], SHARD_SCHEMA)
        if written is None:
            return self.base
        # By their folders: a shard whose file broke must not show its old rows again.
        shadowed = self.files().select("shard").distinct()
        return written.unionByName(self.base.join(shadowed, "shard", "left_anti"))

    def retired(self) -> DataFrame:
        """Names of retired shards with the time they were retired."""
        if not fs.exists(self.spark, self.retired_path):
            return self.spark.createDataFrame([], RETIRED_SCHEMA)
        return self.spark.read.schema(RETIRED_SCHEMA).parquet(self.retired_path)

    def read(self, skip_unreadable: bool = True) -> DataFrame:
        """Rows of committed, non-retired shards.

        The staging filter is on the partition column, so it prunes
        directories instead of reading them.
        """
        return self._current(self.all_rows(skip_unreadable))

    def _current(self, rows: DataFrame) -> DataFrame:
        """Rows without those of staging copies and retired shards."""
        rows = rows.where(is_committed(F.col("shard")))
        if fs.exists(self.spark, self.retired_path):
            rows = rows.join(self.retired().select("shard").distinct(), "shard", "left_anti")
        return rows

    def shard_counts(self) -> DataFrame:
        """Per committed, non-retired shard: pending and processed rows.

        The aggregate sits directly on the scan (retired shards are removed
        from the per-shard result afterwards), so with aggregate pushdown
        the counts come from Parquet footers and no payload byte is read.
        """
        from memoflow.operators.state import shard_counts

        counts = shard_counts(self.all_rows())
        if fs.exists(self.spark, self.retired_path):
            counts = counts.join(self.retired().select("shard").distinct(), "shard", "left_anti")
        return counts

    def status(self) -> DataFrame:
        """One-line status of the store (see ``operators.state.status_report``)."""
        from memoflow.operators.state import status_from_counts

        return status_from_counts(self.shard_counts())

    def append(self, rows: DataFrame, shards: int | None = None) -> None:
        """Add new shards, all of them in one commit.

        Rows are hash-partitioned by shard first, so every shard is written
        by one task as one file and shards are written in parallel.  New
        shards hold no payload yet, so each is one row group; shards rewritten
        with payloads get small row groups (see :meth:`stage`).
        """
        self.finish_commits()
        job_id, staged = self._stage(self.by_shard(rows, shards), None)
        self._commit(job_id, staged.select("staged", "final"))

    def replace(self, rows: DataFrame, shards: int | None = None, payload_bytes: int | None = None) -> None:
        """Replace exactly the shards present in ``rows``, all of them or none.

        ``rows`` may be read from this store.  Shards absent from ``rows`` are left
        byte-identical.  See :meth:`stage` and :meth:`commit`.
        """
        self.commit(*self.stage(self.by_shard(rows, shards, payload_bytes)))

    def stage(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Write new versions of shards into a staging folder: its name, and a row per file.

        The rows of one shard must sit in one partition, grouped together.  Replaced
        shards carry payloads and are written with small row groups (one row each by
        default), so a reader can fetch one payload at a time and an ``audio IS NULL``
        filter skips every filled row by statistics.  ``unfilled`` holds the audio paths
        of the shard's rows that have no payload.
        """
        self.finish_commits()
        return self._stage(rows, self.rows_per_row_group)

    def _stage(self, rows: DataFrame, rows_per_row_group: int | None) -> tuple[str, DataFrame]:
        job_id = uuid.uuid4().hex
        write = _write_shards(fs.qualified(self.spark, self.root), job_id, rows_per_row_group)
        return job_id, rows.select(*SHARD_COLUMNS).mapInArrow(write, STAGED_SCHEMA).checkpoint(eager=True)

    def commit(self, job_id: str, staged: DataFrame, shards: DataFrame | None = None) -> None:
        """Let staged shards (all, or those named in ``shards``) replace the old ones, and discard the rest.

        The old files stay in place until one commit record names the new and the old
        files.  Only the folders of these shards are listed.
        """
        if shards is not None:
            staged = staged.join(shards.select("shard").distinct(), "shard", "left_semi")
        moves = staged.select("staged", "final").mapInPandas(
            _with_replaced(fs.qualified(self.spark, self.root), job_id), "staged string, final string"
        )
        self._commit(job_id, moves.checkpoint(eager=True))

    def _commit(self, job_id: str, moves: DataFrame) -> None:
        """Make files (staged, final) visible together; only their names pass through Spark's driver, as in any Spark commit."""
        root = fs.qualified(self.spark, self.root)
        record_commit(root, job_id, moves.toLocalIterator())
        self.finish_commits()
        discard_staging(root, job_id)

    def retire(self, shard_names: DataFrame, at: dt.datetime | None = None) -> None:
        """Mark shards as released from the local store."""
        at = at or dt.datetime.now(dt.timezone.utc)
        shard_names.select("shard").distinct().withColumn("retired_at", F.lit(at).cast("timestamp")).write.mode(
            "append"
        ).parquet(self.retired_path)


def new_store_path(base: str) -> str:
    """A fresh store location under ``base``."""
    return f"{base.rstrip('/')}/shards-{uuid.uuid4().hex[:12]}"


# Ship this module's functions to executors by value, so Python workers need
# neither this package installed nor a matching sys.path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
