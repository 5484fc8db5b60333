"""Small file-system helpers through Spark's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system; plain paths belong to Spark's default one."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path):
        return path
    p, fs = _path(spark, path)
    return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let readers made inside list many folders with a few tasks, instead of one task per folder."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)
