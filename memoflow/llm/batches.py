"""Helpers for functions that work on Arrow batches of (id, text) rows."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

# White space after another character; Python's \s also holds four control characters.
CUT_POINT = re.compile(r"(?<=[^\s\x1c-\x1f])[^\S\x1c-\x1f]")


def parts_of_text(text: str, min_chars: int) -> Iterator[str]:
    """Parts of a text, each cut at the first white space after ``min_chars`` characters."""
    start = 0
    while len(text) - start > min_chars and (found := CUT_POINT.search(text, start + min_chars)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def text_groups(batches: Iterator[pa.RecordBatch], max_chars: int = 2_000_000) -> Iterator[tuple[list, list[str]]]:
    """Split batches of (id, text) into lists of whole texts of bounded total length.

    A null text comes out as an empty one.  A text longer than ``max_chars``
    forms a group of its own.
    """
    for batch in batches:
        ids, texts, size = [], [], 0
        # Few rows at a time become Python strings.
        for part in (batch.slice(start, 256) for start in range(0, batch.num_rows, 256)):
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                text = text or ""
                if texts and size + len(text) > max_chars:
                    yield ids, texts
                    ids, texts, size = [], [], 0
                ids.append(key)
                texts.append(text)
                size += len(text)
        if texts:
            yield ids, texts
