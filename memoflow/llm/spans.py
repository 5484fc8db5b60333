"""Columns that summarise spans found in a text.

Spans are arrays of (kind, start, end) sorted by start and then by kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest_of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    """SHA-256 of the text form of the spans of the given kinds."""
    return F.sha2(spans_text(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256)
