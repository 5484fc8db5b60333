"""Many small files: tasks read them without a file list in Spark's driver, and share the work evenly."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from memoflow.operators import enrich
from memoflow.sinks import shard_store
from tests.test_jobs import catalog


class OneTask:
    """Takes the place of a frame and returns what a function makes of its one batch."""

    schema = None

    def __init__(self, batch):
        self.batch = batch

    def mapInArrow(self, function, schema):
        return list(function([self.batch]))


def test_small_filled_rows_are_handed_on_together(tmp_path, monkeypatch):
    for key in range(3):
        (tmp_path / f"{key}.m4a").write_bytes(b"made up %d" % key)
    empty = {name: pa.nulls(4, kind) for name, kind in {"audio": pa.binary(), "audio_original": pa.binary(), "transcription": pa.string()}.items()}
    rows = OneTask(pa.record_batch({"audio_path": [f"/{key}.m4a" for key in range(4)], **empty}))
    filled = enrich.filled_rows(rows, str(tmp_path))
    assert [len(batch) for batch in filled] == [4]
    assert filled[0].column("audio_original").to_pylist() == [b"made up 0", b"made up 1", b"made up 2", None]
    monkeypatch.setattr(enrich, "BATCH_BYTES", 1)
    assert [len(batch) for batch in enrich.filled_rows(rows, str(tmp_path))] == [1] * 4


def test_survey_checks_small_shards_at_once(tmp_path, monkeypatch):
    path = str(tmp_path / "a.parquet")
    pq.write_table(pa.table({"recording_id": [1, 2], "audio": [b"made up", None], "audio_path": ["/a", "/b"]}), path, row_group_size=1)
    groups = []
    monkeypatch.setattr(pq.ParquetFile, "read_row_group", lambda *args, **options: groups.append(args))
    found = OneTask(pa.record_batch({"shard": ["shard_0001"], "paths": [[path]]})).mapInArrow(shard_store._survey(True, True), None)
    assert found[0].column("filled").to_pylist() == [True, False] and not groups
