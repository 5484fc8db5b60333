"""Catalog reports: schema, projection, dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memoflow.operators import quality
from memoflow.schema import DEFAULT_RECORDINGS_DIR
from memoflow.sources.catalog import catalog_dates, describe_catalog, project_catalog
from memoflow.sources.tables import Tables


def catalog_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog columns by upper-cased name with type and role; fails without Z_PK/ZDATE/ZPATH."""
    return describe_catalog(spark, Tables(spark, tables_dir).recordings())


def project_catalog_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog row projected onto the fixed shard metadata schema."""
    return project_catalog(Tables(spark, tables_dir).recordings())


def epoch_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog dates (seconds since 2001-01-01) as UTC ISO-8601 text."""
    return catalog_dates(Tables(spark, tables_dir).recordings())



def catalog_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of catalog rows per data-quality issue (missing path, date, title, ...)."""
    return quality.catalog_quality(project_catalog(Tables(spark, tables_dir).recordings()), DEFAULT_RECORDINGS_DIR)


def folder_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog folders spelled more than one way, with their spellings."""
    return quality.folder_variants(project_catalog(Tables(spark, tables_dir).recordings()))


# DuckDB SQL stating what the catalog reports return, over tables registered
# as views under their names.  Used by the test suite as an independent check.
CREATED_AT_SQL = "strftime(make_timestamp(CAST((floor(ZDATE) + 978307200) * 1000000 AS BIGINT)), '%Y-%m-%dT%H:%M:%SZ')"

PROJECT_CATALOG_FULL_SQL = f"""
SELECT Z_PK AS recording_id,
       '/data/memos/Recordings/' || ZPATH AS audio_path,
       coalesce(ZENCRYPTEDTITLE, ZCUSTOMLABEL) AS title,
       {CREATED_AT_SQL} AS created_at,
       ZDURATION AS duration_seconds, ZTRANSCRIPTION AS transcription,
       ZLATITUDE AS latitude, ZLONGITUDE AS longitude,
       ZPLACENAME AS place_name, ZDEVICE AS device, ZFOLDER AS folder
FROM recordings
"""

EPOCH_NUMERIC_SQL = f"SELECT Z_PK AS recording_id, {CREATED_AT_SQL} AS created_at FROM recordings"

_ISSUE_SQL = {
    "no_path": "ZPATH IS NULL",
    "empty_path": "ZPATH = ''",
    "no_date": "ZDATE IS NULL",
    "no_duration": "ZDURATION IS NULL",
    "zero_duration": "ZDURATION = 0",
    "no_title": "coalesce(ZENCRYPTEDTITLE, ZCUSTOMLABEL) IS NULL",
    "empty_title": "coalesce(ZENCRYPTEDTITLE, ZCUSTOMLABEL) = ''",
    "padded_title": "coalesce(ZENCRYPTEDTITLE, ZCUSTOMLABEL) <> trim(coalesce(ZENCRYPTEDTITLE, ZCUSTOMLABEL))",
    "zero_fix": "ZLATITUDE = 0 AND ZLONGITUDE = 0",
    "no_device": "ZDEVICE IS NULL",
    "padded_folder": "ZFOLDER <> rtrim(ZFOLDER)",
}

CATALOG_QUALITY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS issue, count(*) FILTER (WHERE {cond}) AS row_count FROM recordings"
    for name, cond in _ISSUE_SQL.items()
)

FOLDER_VARIANTS_SQL = """
SELECT folder_key, count(*) AS spellings, list_sort(list(ZFOLDER)) AS variants, sum(n) AS row_count
FROM (SELECT lower(trim(ZFOLDER)) AS folder_key, ZFOLDER, count(*) AS n FROM recordings
      WHERE ZFOLDER IS NOT NULL GROUP BY 1, 2)
GROUP BY folder_key HAVING count(*) > 1
"""
