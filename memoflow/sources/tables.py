"""Named tables of a pipeline folder.

A folder holds one Parquet dataset per table, ``<name>.parquet``:
``recordings`` (the source catalog), ``shard_rows`` (local shards, one row per
recording per shard), ``published_rows`` and ``legacy_rows`` (the published
dataset, struct and plain-binary payload forms), ``media_files`` (media files
as the ``binaryFile`` source returns them), ``listing_pages`` (pages of the
remote listing), ``log_lines`` (daemon log lines), ``upload_state`` (last
publish per target), ``publish_audit`` (audit records of publish runs) and
``store_files`` (the files of both stores, as a binary file listing).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "recordings",
    "shard_rows",
    "published_rows",
    "legacy_rows",
    "media_files",
    "listing_pages",
    "log_lines",
    "upload_state",
    "publish_audit",
    "store_files",
)


@dataclass(frozen=True)
class Tables:
    """Access to the named tables under ``root``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def recordings(self) -> DataFrame:
        return self.read("recordings")

    def shard_rows(self) -> DataFrame:
        return self.read("shard_rows")

    def published_rows(self) -> DataFrame:
        return self.read("published_rows")

    def legacy_rows(self) -> DataFrame:
        return self.read("legacy_rows")

    def media_files(self) -> DataFrame:
        return self.read("media_files")

    def listing_pages(self) -> DataFrame:
        return self.read("listing_pages")

    def log_lines(self) -> DataFrame:
        return self.read("log_lines")

    def upload_state(self) -> DataFrame:
        return self.read("upload_state")
