"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')"
            )
    return con


def _norm_value(v):
    """A sortable, comparable form: (type tag, value), numbers rounded to 6 places."""
    if v is None or v is pd.NaT:
        return (0, "")
    if isinstance(v, (bool, np.bool_)):
        return (1, str(bool(v)))
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        if math.isnan(f) or math.isinf(f):
            return (2, str(f))
        return (3, str(round(f, 6)))
    if isinstance(v, (_dt.datetime, pd.Timestamp)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return (4, ts.isoformat())
    if isinstance(v, _dt.date):
        return (4, pd.Timestamp(v).isoformat())
    if isinstance(v, (bytes, bytearray)):
        return (5, bytes(v).hex())
    return (6, str(v))


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm_value(v) for v in r) for r in records)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def assert_same(df, con, sql: str) -> int:
    """Assert equal columns and equal multisets of rows; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    diff = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
    assert not diff, diff[:3]
    return len(s_rows)
