"""Compare a Spark result with the same result stated in SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "trips", "zones", "products", "locations", "stock", "transfers", "assortment", "order_headers",
    "order_lines", "tenders", "payments", "order_log", "customer", "orders", "nation", "region", "part",
    "lineitem", "supplier",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``root``."""
    con = duckdb.connect()
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def rows_of(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_sort_key)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_sort_key)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Same column names and the same multiset of rows (floats compared to
    nine significant digits)."""
    c1, r1 = rows_of(df)
    c2, r2 = sql_rows(con, sql)
    assert c1 == c2, f"columns differ: {c1} vs {c2}"
    assert len(r1) == len(r2), f"row counts differ: spark {len(r1)} vs sql {len(r2)}"
    for a, b in zip(r1, r2):
        assert a == b, f"first differing row: spark {a} vs sql {b}"
