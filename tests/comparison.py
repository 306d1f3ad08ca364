"""Comparing Spark results with DuckDB reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("loan_application", "income_employment", "credit_history", "assets_liabilities", "loan_history", "loan_ledger", "collateral_pledge")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, reference_rows):
    got, want = multiset(spark_rows), multiset(reference_rows)
    assert got == want, (
        f"{sum(got.values())} vs {sum(want.values())} rows; "
        f"only in Spark: {list((got - want).items())[:3]}; only in reference: {list((want - got).items())[:3]}"
    )
