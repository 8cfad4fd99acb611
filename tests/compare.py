"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from seqdock.sources.tables import FACILITY_TABLES


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        # a list of (key, value) pairs is how some clients return a map
        return tuple(_canon(x, digits) for x in v)
    if hasattr(v, "item"):
        return _canon(v.item(), digits)
    return v


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FACILITY_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 6) -> int:
    """Spark and DuckDB give the same multiset of rows with the same column names."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_canon(x, digits) for x in r) for r in spark_df.collect()]
    want = [tuple(_canon(x, digits) for x in r) for r in expected]
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing {missing}\nextra {extra}"
    return len(got)
