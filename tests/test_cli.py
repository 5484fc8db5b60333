"""The command line runs reports and jobs in-process."""

from __future__ import annotations

import os

from memoflow.__main__ import main
from tests.conftest import data_dir


def test_report_and_jobs(spark, scratch, capsys):
    d = data_dir("sf0.01")
    assert main(["report", "status_report", "--tables", d]) == 0
    assert "total_shards" in capsys.readouterr().out
    assert main(["report", "no_such_report", "--tables", d]) == 2
    shards, pub = os.path.join(scratch, "shards"), os.path.join(scratch, "pub")
    assert main(["detect", "--catalog", os.path.join(d, "recordings.parquet"), "--shards", shards, "--published", pub]) == 0
    assert "new_rows=3996" in capsys.readouterr().out
    assert main(["status", "--shards", shards]) == 0
    assert "pending_rows" in capsys.readouterr().out
