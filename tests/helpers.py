"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(df, columns=None):
    """Spark DataFrame rows as a multiset of normalized tuples."""
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck(data_dir: str, sql: str, tables: list[str]):
    """Run ``sql`` in DuckDB with the named Parquet tables as views; multiset of tuples."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def assert_same(actual: Counter, expected: Counter, label: str = ""):
    if actual != expected:
        missing = list((expected - actual).items())[:5]
        extra = list((actual - expected).items())[:5]
        raise AssertionError(
            f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected\n"
            f"missing: {missing}\nextra: {extra}"
        )
