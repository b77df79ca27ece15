"""Compare a Spark result with a DuckDB query over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("settlement_rows", "order_lines", "unit_costs", "unit_cost_periods", "shops", "ledger_history")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns):
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, con, sql: str, float_cols=()):
    """Same multiset of rows; floats equal to a relative 1e-9."""
    columns = spark_df.columns
    left = sorted(rows_of_spark(spark_df), key=_key_without(columns, float_cols))
    right = sorted(rows_of_duck(con, sql, columns), key=_key_without(columns, float_cols))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ:\n spark {a}\n sql   {b}\n cols {columns}"


def _key_without(columns, float_cols):
    keep = [i for i, c in enumerate(columns) if c not in float_cols]
    return lambda row: _key([row[i] for i in keep])
