"""Comparing a Spark result with a DuckDB result as a bag or in order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

TABLES = ("students", "courses", "teachers", "scores", "play_orders", "gems", "text_lines")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(v, struct_dicts: bool = False):
    """Plain Python values: Rows become tuples and maps sorted tuples of pairs.

    DuckDB returns structs as dicts; with ``struct_dicts`` they become
    tuples of their values in field order, like Spark Rows.
    """
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, struct_dicts) for x in v)
    if isinstance(v, dict):
        if struct_dicts:
            return tuple(norm(x, struct_dicts) for x in v.values())
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.6e}")
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, repr(v))


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [norm(tuple(r)) for r in df.collect()]


def duck_rows(con, sql):
    return [norm(tuple(r), struct_dicts=True) for r in con.execute(sql).fetchall()]


def assert_rows(got, want, ordered: bool = False):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert same(g, w), f"{g} != {w}"


def assert_same(df, con, sql, ordered: bool = False):
    """Spark result equals the DuckDB result as a bag (or in order)."""
    assert_rows(spark_rows(df), duck_rows(con, sql), ordered)
