"""Catalog schema handling and the projection onto the fixed shard schema.

The catalog's columns vary from source to source: names may be in any case,
and only ``Z_PK``, ``ZDATE`` and ``ZPATH`` are required.  Optional columns
that are present are cast to their fixed type; absent ones become typed
nulls, so every catalog projects onto the same shard metadata schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memoflow.functions.epoch import catalog_seconds_to_iso, catalog_timestamp_to_iso
from memoflow.schema import (
    DEFAULT_RECORDINGS_DIR,
    OPTIONAL_CATALOG_COLUMNS,
    PROJECTED_COLUMNS,
    REQUIRED_CATALOG_COLUMNS,
)


class MissingCatalogColumnsError(ValueError):
    """The catalog lacks one or more required columns."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("catalog is missing required columns: " + ", ".join(missing))


def columns_by_upper_name(df: DataFrame) -> dict[str, T.StructField]:
    """Catalog fields keyed by upper-cased name (first one wins on clashes)."""
    out: dict[str, T.StructField] = {}
    for field in df.schema.fields:
        out.setdefault(field.name.upper(), field)
    return out


def check_required_columns(df: DataFrame) -> dict[str, T.StructField]:
    """Raise :class:`MissingCatalogColumnsError` naming absent required columns."""
    cols = columns_by_upper_name(df)
    missing = [c for c in REQUIRED_CATALOG_COLUMNS if c not in cols]
    if missing:
        raise MissingCatalogColumnsError(missing)
    return cols


def describe_catalog(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """One row per catalog column: upper-cased name, Spark type and role.

    Role is ``required``, ``optional`` or ``ignored``.  Fails when a required
    column is missing.  Only the schema is inspected; no row is read.
    """
    check_required_columns(catalog)
    rows = []
    for field in catalog.schema.fields:
        name = field.name.upper()
        if name in REQUIRED_CATALOG_COLUMNS:
            role = "required"
        elif name in OPTIONAL_CATALOG_COLUMNS:
            role = "optional"
        else:
            role = "ignored"
        rows.append((name, field.dataType.simpleString(), role))
    return spark.createDataFrame(rows, "column_name string, data_type string, role string")


def _col(field: T.StructField) -> Column:
    return F.col(f"`{field.name}`")


def created_at_expr(zdate: T.StructField) -> Column:
    """``created_at`` text from ``ZDATE``, numeric or timestamp."""
    if isinstance(zdate.dataType, (T.TimestampType, T.TimestampNTZType)):
        return catalog_timestamp_to_iso(_col(zdate), zdate.dataType)
    return catalog_seconds_to_iso(_col(zdate))


def project_catalog(catalog: DataFrame, recordings_dir: str = DEFAULT_RECORDINGS_DIR) -> DataFrame:
    """Project catalog rows onto the shard metadata schema.

    ``recording_id`` = Z_PK; ``audio_path`` = dir + '/' + ZPATH (null when
    ZPATH is null); ``title`` = ZENCRYPTEDTITLE, else ZCUSTOMLABEL (an empty
    string is a value); ``created_at`` = UTC text of ZDATE; the other
    metadata columns copy their catalog column or are typed nulls.
    """
    cols = check_required_columns(catalog)

    def opt(name: str) -> Column:
        dtype = OPTIONAL_CATALOG_COLUMNS[name]
        if name in cols:
            return _col(cols[name]).cast(dtype)
        return F.lit(None).cast(dtype)

    return catalog.select(
        _col(cols["Z_PK"]).cast("bigint").alias("recording_id"),
        F.concat(F.lit(recordings_dir.rstrip("/") + "/"), _col(cols["ZPATH"]).cast("string")).alias("audio_path"),
        F.coalesce(opt("ZENCRYPTEDTITLE"), opt("ZCUSTOMLABEL")).alias("title"),
        created_at_expr(cols["ZDATE"]).alias("created_at"),
        opt("ZDURATION").alias("duration_seconds"),
        opt("ZTRANSCRIPTION").alias("transcription"),
        opt("ZLATITUDE").alias("latitude"),
        opt("ZLONGITUDE").alias("longitude"),
        opt("ZPLACENAME").alias("place_name"),
        opt("ZDEVICE").alias("device"),
        opt("ZFOLDER").alias("folder"),
    ).select(*PROJECTED_COLUMNS)


def catalog_dates(catalog: DataFrame) -> DataFrame:
    """``recording_id`` and ``created_at`` of each catalog row."""
    cols = check_required_columns(catalog)
    return catalog.select(
        _col(cols["Z_PK"]).cast("bigint").alias("recording_id"),
        created_at_expr(cols["ZDATE"]).alias("created_at"),
    )
