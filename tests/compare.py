"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from offgrid.sources.tables import TABLES, table_path


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a DuckDB statement over the tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(result: tuple[list[str], list[tuple]], cols: list[str]) -> list[tuple]:
    names, records = result
    idx = [names.index(c) for c in cols]
    out = [tuple(_norm(rec[i]) for i in idx) for rec in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(df, sql: str, tables_dir: str) -> int:
    cols = df.columns
    expected = rows_of(duck_rows(sql, tables_dir), cols)
    actual = spark_rows(df, cols)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"first difference:\n spark {a}\n sql   {e}"
    return len(actual)
