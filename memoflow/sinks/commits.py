"""Publish many files at once through one commit record.

Object stores and file systems move one file at a time, so a job that is
stopped between two moves would leave half of its result visible.  Here a job
first writes its files into a hidden staging folder and then puts one record
into ``<root>/_commits``, which names every file to move.  The record is the
commit: before it appears nothing has changed, and once it is there every
reader and writer of the dataset completes the moves before doing anything
else (:func:`finish_commits`).  Moves can be repeated safely, so it does not
matter who does them or how often a task is retried.
"""

from __future__ import annotations

import json
import logging
import math
import sys
from collections.abc import Iterable

from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)

COMMITS_DIR = "_commits"
STAGING_DIR = "_staging"
# Payload bytes that one writing task sorts and writes.
TASK_BYTES = 256 << 20


def file_system(root: str) -> tuple[pafs.FileSystem, str]:
    """pyarrow file system and path for a Spark-style path or URI."""
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    if root.startswith(("s3a://", "s3n://")):
        # Hadoop's S3 connector schemes name the same buckets pyarrow reaches as s3://.
        return pafs.FileSystem.from_uri("s3://" + root.split("://", 1)[1])
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def record_commit(root: str, job_id: str, moves: Iterable[tuple[str, str]]) -> None:
    """Commit a job: ``moves`` holds (staged, final) paths relative to ``root``.  No file is moved yet."""
    filesystem, path = file_system(root)
    folder = f"{path}/{COMMITS_DIR}"
    filesystem.create_dir(folder, recursive=True)
    with filesystem.open_output_stream(f"{folder}/{job_id}.new") as record:
        for staged, final in moves:
            record.write(json.dumps({"staged": staged, "final": final}).encode() + b"\n")
    filesystem.move(f"{folder}/{job_id}.new", f"{folder}/{job_id}.json")


def _move_files(root: str):
    """A function that moves files (batches of staged, final) below ``root`` into place."""

    def move(batches):
        filesystem, path = file_system(root)
        for pdf in batches:
            for staged, final in zip(pdf["staged"], pdf["final"]):
                filesystem.create_dir(f"{path}/{final}".rsplit("/", 1)[0], recursive=True)
                try:
                    filesystem.move(f"{path}/{staged}", f"{path}/{final}")
                except FileNotFoundError:  # moved before, by an earlier attempt or another reader
                    if filesystem.get_file_info(f"{path}/{final}").type != pafs.FileType.File:
                        raise
            yield pdf[["final"]]

    return move


def finish_commits(spark: SparkSession, root: str) -> None:
    """Move the files of recorded commits into place, oldest commit first.

    Usually there is nothing to do; after an interrupted run, this completes it.
    """
    filesystem, path = file_system(root)
    records = filesystem.get_file_info(pafs.FileSelector(f"{path}/{COMMITS_DIR}", allow_not_found=True))
    for record in sorted((r for r in records if r.extension == "json"), key=lambda r: r.mtime_ns or 0):
        moves = spark.read.schema("staged string, final string").json(f"{root}/{COMMITS_DIR}/{record.base_name}")
        moves = moves.repartition(max(1, spark.sparkContext.defaultParallelism))
        moves.mapInPandas(_move_files(root), "final string").agg(F.max("final")).collect()
        try:
            filesystem.move(record.path, f"{record.path}.done")
        except FileNotFoundError:
            _log.info("commit %s was completed by another reader", record.base_name)


def discard_staging(root: str, job_id: str) -> None:
    """Remove the staging folder that this run made for ``job_id``."""
    filesystem, path = file_system(root)
    try:
        filesystem.delete_dir(f"{path}/{STAGING_DIR}/{job_id}")
    except FileNotFoundError:
        pass


def writing_tasks(spark: SparkSession, payload_bytes: int | None) -> int:
    """Number of tasks that write ``payload_bytes``: every task slot, and more when a task would get too much."""
    return max(1, spark.sparkContext.defaultParallelism, math.ceil((payload_bytes or 0) / TASK_BYTES))


def payload_bytes(rows: DataFrame, *payloads: str) -> int:
    """Total size of binary columns."""
    sizes = [F.coalesce(F.octet_length(F.col(name)), F.lit(0)).cast("long") for name in payloads]
    return rows.agg(F.sum(sum(sizes, F.lit(0)))).first()[0] or 0


# Ship this module's functions to executors by value, so Python workers need
# neither this package installed nor a matching sys.path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
