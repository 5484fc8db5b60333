"""Reading the catalog from its native single-file SQLite store.

``spark.read.format("sqlite_catalog").option("path", db).load()`` reads a
table (default ``ZCLOUDRECORDING``) in parallel key ranges: the driver reads
only ``min(rowid)``, ``max(rowid)`` and the declared column types, and each
task opens the file read-only and scans its own rowid range.  Declared types
map INTEGER to bigint, REAL to double, TEXT to string (other affinities
follow SQLite's rules).  The file must be readable at the same path on every
executor (a shared mount, or shipped with ``SparkContext.addFile``).
"""

from __future__ import annotations

import sys
import sqlite3
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, BinaryType

from memoflow.schema import REQUIRED_CATALOG_COLUMNS
from memoflow.sources.catalog import MissingCatalogColumnsError

FORMAT_NAME = "sqlite_catalog"
DEFAULT_TABLE = "ZCLOUDRECORDING"


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _affinity(declared: str):
    """Spark type for a declared SQLite column type, by SQLite's affinity rules."""
    d = (declared or "").upper()
    if "INT" in d:
        return LongType()
    if "CHAR" in d or "CLOB" in d or "TEXT" in d:
        return StringType()
    if "BLOB" in d or d == "":
        return BinaryType()
    if "REAL" in d or "FLOA" in d or "DOUB" in d:
        return DoubleType()
    return DoubleType()


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def table_schema(path: str, table: str) -> StructType:
    with _connect(path) as con:
        cols = con.execute(f"PRAGMA table_info({_quote(table)})").fetchall()
    if not cols:
        raise ValueError(f"table {table} not found in {path}")
    schema = StructType([StructField(c[1], _affinity(c[2]), True) for c in cols])
    upper = {f.name.upper() for f in schema.fields}
    missing = [c for c in REQUIRED_CATALOG_COLUMNS if c not in upper]
    if missing:
        raise MissingCatalogColumnsError(missing)
    return schema


class RowidRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        self.lo, self.hi = lo, hi


class SqliteCatalogReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.table = options.get("table", DEFAULT_TABLE)
        self.partitions_n = int(options.get("numPartitions", "8"))

    def partitions(self):
        with _connect(self.path) as con:
            lo, hi = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        if lo is None:
            return [RowidRange(1, 0)]
        n = max(1, min(self.partitions_n, hi - lo + 1))
        step = (hi - lo + 1 + n - 1) // n
        return [RowidRange(lo + i * step, min(hi, lo + (i + 1) * step - 1)) for i in range(n)]

    def read(self, partition: RowidRange) -> Iterator[tuple]:
        cols = ", ".join(_quote(f.name) for f in self.schema.fields)
        kinds = [f.dataType for f in self.schema.fields]
        con = _connect(self.path)
        try:
            cur = con.execute(
                f"SELECT {cols} FROM {_quote(self.table)} WHERE rowid BETWEEN ? AND ?",
                (partition.lo, partition.hi),
            )
            for row in cur:
                yield tuple(_convert(v, k) for v, k in zip(row, kinds))
        finally:
            con.close()


def _convert(v, kind):
    if v is None:
        return None
    if isinstance(kind, LongType):
        return int(v)
    if isinstance(kind, DoubleType):
        return float(v)
    if isinstance(kind, StringType):
        return v if isinstance(v, str) else str(v)
    return bytes(v) if not isinstance(v, bytes) else v


class SqliteCatalogDataSource(DataSource):
    """Options: ``path`` (the .db file), ``table``, ``numPartitions``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> StructType:
        return table_schema(self.options["path"], self.options.get("table", DEFAULT_TABLE))

    def reader(self, schema: StructType) -> SqliteCatalogReader:
        return SqliteCatalogReader(schema, self.options)


def read_sqlite_catalog(spark: SparkSession, path: str, table: str = DEFAULT_TABLE, partitions: int = 8) -> DataFrame:
    """The catalog table of a SQLite file, read in ``partitions`` rowid ranges."""
    spark.dataSource.register(SqliteCatalogDataSource)
    return (
        spark.read.format(FORMAT_NAME)
        .option("path", path)
        .option("table", table)
        .option("numPartitions", str(partitions))
        .load()
    )


# Ship this module's data source code to executors by value, so Python
# workers need neither this package installed nor a matching sys.path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
