"""Row comparison between a Spark result and equivalent SQL run in DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

from cardmill.schemas import TABLES


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the table files registered as views under their names."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(0) if v == 0 else v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (datetime, date, str, int, bool)) or v is None:
        return v
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    """The Spark result and the SQL result hold the same rows with the same multiplicity."""
    cols, expected = duck(tables_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
