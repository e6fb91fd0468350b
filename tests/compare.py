"""Running reference SQL on DuckDB and comparing results with Spark's, ignoring order."""

from __future__ import annotations

import datetime
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, root: str) -> tuple[Counter, Counter]:
    """(rows only Spark has, rows only DuckDB has); both empty when they agree."""
    cols, expected = duckdb_rows(sql, root)
    got = df.select(*cols).collect()
    a, b = as_bag(got), as_bag(expected)
    return a - b, b - a
