"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "recordings", "shard_rows", "published_rows", "legacy_rows",
    "media_files", "listing_pages", "log_lines", "upload_state",
    "publish_audit", "store_files",
)


def duckdb_result(tables_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row: tuple):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def same_rows(got: list[dict], want: list[dict], columns: list[str]) -> tuple[bool, str]:
    g = sorted((tuple(_norm(r[c]) for c in columns) for r in got), key=_key)
    w = sorted((tuple(_norm(r[c]) for c in columns) for r in want), key=_key)
    if g == w:
        return True, ""
    gs, ws = set(g), set(w)
    only_g = [x for x in g if x not in ws][:5]
    only_w = [x for x in w if x not in gs][:5]
    return False, f"{len(g)} vs {len(w)} rows; only spark: {only_g}; only sql: {only_w}"
