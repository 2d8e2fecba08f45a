"""Helpers shared by the tests: the test-data folders and comparison with DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["repositories", "repo_snapshots", "releases", "contributors", "landed_envelopes",
          "watchlist"]


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_sql: str, folder: str):
    """The Spark result equals the DuckDB result as a multiset of rows (floats to 9 digits)."""
    got = norm_rows(tuple(r) for r in spark_df.collect())
    con = duck_for(folder)
    want = norm_rows(con.execute(duck_sql).fetchall())
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"spark-only {list(extra.items())[:3]} duck-only {list(missing.items())[:3]}")
    return sum(got.values())
