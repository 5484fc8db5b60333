"""Command line: run a report over a tables folder, or one of the jobs.

    python -m memoflow report status_report --tables /data/tables
    python -m memoflow detect --catalog /data/catalog.parquet --shards /data/shards --published /data/pub
    python -m memoflow process --shards /data/shards [--media /mnt/phone] [--transcode]
    python -m memoflow publish --shards /data/shards --published /data/pub [--listing PAGES] [--force] [--keep]
    python -m memoflow pass --catalog ... --shards ... --published ... [--media DIR] [--log-dir DIR]
    python -m memoflow status --shards /data/shards
"""

from __future__ import annotations

import argparse
import sys

from memoflow.functions.payload import ffmpeg_flac_transform, flac_tag_transform
from memoflow.plans import catalog, detection, jobs, logs, payloads, publishing, shards
from memoflow.session import local_session
from memoflow.sinks.published import PublishedDataset
from memoflow.sinks.shard_store import ShardStore

REPORT_MODULES = (catalog, detection, shards, payloads, publishing, logs)


def _reports() -> dict:
    out = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


def _catalog(spark, path: str):
    if path.endswith(".db") or path.endswith(".sqlite"):
        from memoflow.sources.sqlite_catalog import read_sqlite_catalog

        return read_sqlite_catalog(spark, path)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="memoflow")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--checkpoint-dir", help="used only when the session names none")
    sub = p.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--rows", type=int, default=20)
    for name in ("detect", "process", "publish", "pass", "status"):
        c = sub.add_parser(name)
        c.add_argument("--shards", required=True)
        if name in ("detect", "pass"):
            c.add_argument("--catalog", required=True)
        if name in ("detect", "publish", "pass"):
            c.add_argument("--published", required=True)
        if name in ("process", "pass"):
            c.add_argument("--media", default="/", help="folder below which the recordings' paths lie")
            c.add_argument("--transcode", action="store_true", help="transcode to FLAC with ffmpeg")
        if name in ("publish", "pass"):
            c.add_argument("--listing", help="Parquet table of listing pages (page_id, body)")
            c.add_argument("--keep", action="store_true")
        if name == "publish":
            c.add_argument("--force", action="store_true")
        if name == "detect":
            c.add_argument("--offline", action="store_true")
        if name == "pass":
            c.add_argument("--log-dir")
    a = p.parse_args(argv)

    cores = a.master[len("local["):-1] if a.master.startswith("local[") else "*"
    spark = local_session(cores=cores) if a.master.startswith("local") else None
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.master(a.master).getOrCreate()
    if a.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(a.checkpoint_dir)

    if a.cmd == "report":
        reports = _reports()
        if a.name not in reports:
            print("unknown report; choose one of: " + ", ".join(sorted(reports)), file=sys.stderr)
            return 2
        reports[a.name](spark, a.tables).show(a.rows, truncate=False)
        return 0
    store = ShardStore(spark, a.shards)
    if a.cmd == "status":
        store.status().show(truncate=False)
        return 0
    target = PublishedDataset(spark, a.published) if hasattr(a, "published") else None
    listing = spark.read.parquet(a.listing) if getattr(a, "listing", None) else None
    transform = ffmpeg_flac_transform() if getattr(a, "transcode", False) else flac_tag_transform
    if a.cmd == "detect":
        online = not a.offline and target.reachable()
        res = jobs.detect_new_recordings(
            _catalog(spark, a.catalog), store, target.read() if online else None,
            published_files=target.files() if online else None,
        )
        print(f"mode={res.mode} new_rows={res.row_count} first_shard={res.first_shard}")
    elif a.cmd == "process":
        res = jobs.process_pending_payloads(store, a.media, transform)
        res.counters.groupBy("status").sum("row_count").show()
    elif a.cmd == "publish":
        res = jobs.publish_ready_shards(store, target, listing, keep=a.keep, force=a.force)
        print("offline: nothing published" if res.offline else f"published_rows={res.row_count}")
    elif a.cmd == "pass":
        report = jobs.run_pass(
            _catalog(spark, a.catalog), store, target, a.media, listing, transform,
            keep=a.keep, log_dir=a.log_dir,
        )
        report.to_frame(spark).show(truncate=False)
        return 0 if report.first_error is None else 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
