"""Shard names, published file names and path pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from memoflow.schema import PUBLISHED_DATA_DIR, STAGING_SUFFIX


def format_shard_name(number: Column) -> Column:
    """``shard_`` + number zero-padded to at least four digits."""
    return F.format_string("shard_%04d", number.cast("bigint"))


def parse_shard_number(file_name: Column) -> Column:
    """Number of a file named exactly ``shard_<digits>.parquet``, else null.

    A staging name such as ``shard_0007_tmp.parquet`` does not parse.  Digit
    runs too long for a bigint give null rather than an error.
    """
    digits = F.regexp_extract(file_name, r"^shard_([0-9]+)\.parquet$", 1)
    return F.when(digits != "", digits).try_cast("bigint")


def basename(path: Column) -> Column:
    """Text after the last ``/`` (the whole text when there is none)."""
    return F.substring_index(path, "/", -1)


def is_committed(shard: Column) -> Column:
    """A shard name that is not an uncommitted staging copy."""
    return ~shard.endswith(STAGING_SUFFIX)


def published_file_name(shard: Column) -> Column:
    """Path of a shard's file inside the published dataset."""
    return F.concat(F.lit(PUBLISHED_DATA_DIR + "/"), shard, F.lit(".parquet"))
