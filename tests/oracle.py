"""Comparison of Spark query results with equivalent SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from paddock.sources import SOURCE_TABLES


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.01', 'odd', ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*SOURCE_TABLES, "constructor_results"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date, str, int, bool)):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, folder: str, sql: str) -> None:
    """The Spark DataFrame holds the same columns and multiset of rows as the SQL."""
    cols, expected = sql_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalize([tuple(r) for r in df.collect()])
    want = normalize(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
