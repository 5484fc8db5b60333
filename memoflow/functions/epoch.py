"""Rendering of catalog dates as UTC ISO-8601 text.

The catalog stores a recording's date as seconds since 2001-01-01T00:00:00Z
(fractional), or in some exports as a timestamp in that epoch.  Shards keep
the date as text ``yyyy-MM-ddTHH:mm:ssZ`` with the fraction dropped.  The
rendering goes through ``TIMESTAMP_NTZ`` arithmetic, so the result never
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memoflow.schema import CATALOG_EPOCH_OFFSET

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _ntz_unix_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def unix_seconds_to_iso(seconds: Column) -> Column:
    """Whole Unix seconds (bigint) as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    return F.date_format(F.timestamp_add("SECOND", seconds, _ntz_unix_epoch()), ISO_PATTERN)


def catalog_seconds_to_iso(zdate: Column) -> Column:
    """Seconds since 2001-01-01 (double) as UTC text, fraction floored.

    ``floor`` is taken before the epoch shift so the whole-second part is
    exact integer arithmetic; null stays null.
    """
    whole = F.floor(zdate.cast("double")).cast("bigint")
    return unix_seconds_to_iso(whole + F.lit(CATALOG_EPOCH_OFFSET))


def catalog_timestamp_to_iso(ts: Column, dtype: T.DataType) -> Column:
    """A timestamp in the 2001 epoch, shifted by 978307200 s, as UTC text.

    For ``TIMESTAMP`` (an instant) the Unix microseconds are exact; for
    ``TIMESTAMP_NTZ`` the wall clock is taken as UTC.  The fraction is floored.
    """
    if isinstance(dtype, T.TimestampNTZType):
        micros = F.timestamp_diff("MICROSECOND", _ntz_unix_epoch(), ts)
    else:
        micros = F.unix_micros(ts.cast("timestamp"))
    whole = (micros - F.pmod(micros, F.lit(1_000_000))).cast("bigint") / F.lit(1_000_000)
    return unix_seconds_to_iso(whole.cast("bigint") + F.lit(CATALOG_EPOCH_OFFSET))
