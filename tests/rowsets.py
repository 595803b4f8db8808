"""Normalise result rows so a Spark result and a DuckDB result compare as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("event_messages", "upload_lines", "query_progress", "offset_commits", "upload_commits")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v
    return v


def spark_rows(df) -> Counter:
    out = Counter()
    for r in df.collect():
        flat = []
        for v in r:
            if hasattr(v, "asDict"):
                flat.extend(_norm(x) for x in v)
            else:
                flat.append(_norm(v))
        out[tuple(flat)] += 1
    return out


def duckdb_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    out = Counter()
    for r in con.execute(sql).fetchall():
        flat = []
        for v in r:
            if isinstance(v, dict):
                flat.extend(_norm(x) for x in v.values())
            else:
                flat.append(_norm(v))
        out[tuple(flat)] += 1
    return out


def difference(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in Spark: {only_a}\nonly in SQL: {only_b}"
