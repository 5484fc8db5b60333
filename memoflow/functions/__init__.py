"""Column expressions used across the jobs (all JVM-side unless noted)."""

from memoflow.functions.epoch import catalog_seconds_to_iso, catalog_timestamp_to_iso, unix_seconds_to_iso
from memoflow.functions.names import (
    basename,
    format_shard_name,
    is_committed,
    parse_shard_number,
    published_file_name,
)

__all__ = [
    "basename",
    "catalog_seconds_to_iso",
    "catalog_timestamp_to_iso",
    "format_shard_name",
    "is_committed",
    "parse_shard_number",
    "published_file_name",
    "unix_seconds_to_iso",
]

