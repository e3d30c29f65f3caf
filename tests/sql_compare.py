"""Compare a Spark query's rows with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "isoformat"):
        return v.isoformat() if not hasattr(v, "tzinfo") or v.tzinfo is None else v.astimezone(
            __import__("datetime").timezone.utc).replace(tzinfo=None).isoformat()
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare_query(spark, folder: str, query, sql: str, max_report: int = 3):
    df = query(spark, folder)
    cols = df.columns
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    dcols, rows = duck(folder, sql)
    order = [dcols.index(c) for c in cols]
    want = Counter(tuple(_norm(r[i]) for i in order) for r in rows)
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).elements())[:max_report]
    missing = list((want - got).elements())[:max_report]
    return False, f"spark {sum(got.values())} vs sql {sum(want.values())}; extra {extra}; missing {missing}"
