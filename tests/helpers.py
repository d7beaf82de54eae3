"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from tests.conftest import INPUTS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got_cols = rel.columns
    assert got_cols == columns, f"column order differs: {got_cols} vs {columns}"
    return sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"first differing row:\n  got      {a}\n  expected {e}"
