"""Loading the five input tables with declared schemas.

A table is read as stored, then every declared column is selected and cast to
its declared type. Casting a column to the type it already has is free, so
predicate pushdown and column pruning still reach the Parquet scan. A column
the rules need that the stored table lacks is an error, raised before any job
runs, instead of a silent column of NULLs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanworks.schemas import SERVICING_SCHEMAS, TABLE_SCHEMAS


class MissingColumnError(ValueError):
    """A stored table lacks a column that the rules read."""


@dataclass(frozen=True)
class LoanTables:
    """The five input tables, and optionally precomputed hot-key sets keyed by
    (table name, column). A hot-key set is dropped when its table is replaced."""

    loan_application: DataFrame
    income_employment: DataFrame
    credit_history: DataFrame
    assets_liabilities: DataFrame
    loan_history: DataFrame
    hot_sets: dict[tuple[str, str], DataFrame] = field(default_factory=dict)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in TABLE_SCHEMAS]

    def replace(self, **frames: DataFrame) -> "LoanTables":
        current = dict(self.items())
        current.update(frames)
        kept = {k: v for k, v in self.hot_sets.items() if k[0] not in frames}
        return LoanTables(**current, hot_sets=kept)

    def with_hot_sets(self, sets: dict[tuple[str, str], DataFrame]) -> "LoanTables":
        return LoanTables(**dict(self.items()), hot_sets={**self.hot_sets, **sets})


def conform(df: DataFrame, schema: T.StructType, table_name: str) -> DataFrame:
    """Selects the declared columns in declared order and types; fails on a missing one."""
    present = {f.name.lower(): f.name for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"table {table_name!r} lacks required column(s) {', '.join(missing)}; "
            f"it has {', '.join(df.columns)}"
        )
    cols = []
    for field in schema.fields:
        stored = df.schema[present[field.name.lower()]]
        col = F.col(stored.name)
        if stored.dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(
    spark: SparkSession, path: str, table_name: str, fmt: str = "parquet"
) -> DataFrame:
    """Reads one stored table and conforms it to its declared schema."""
    known = TABLE_SCHEMAS | SERVICING_SCHEMAS
    if table_name not in known:
        raise KeyError(f"unknown table {table_name!r}; known: {', '.join(known)}")
    raw = spark.read.format(fmt).load(path)
    return conform(raw, known[table_name], table_name)


def table_path(root: str, table_name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table_name}.{fmt}"


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> LoanTables:
    """Reads the five tables stored as ``<root>/<name>.<fmt>``.

    Resolving a stored schema means listing files and reading a footer on the
    driver; the five tables are resolved concurrently.
    """
    with ThreadPoolExecutor(max_workers=len(TABLE_SCHEMAS)) as pool:
        futures = {
            name: pool.submit(read_table, spark, table_path(root, name, fmt), name, fmt)
            for name in TABLE_SCHEMAS
        }
        frames = {name: future.result() for name, future in futures.items()}
    return LoanTables(**frames)


def from_frames(frames: dict[str, DataFrame]) -> LoanTables:
    """Conforms caller-built frames (for example catalog tables) to the declared schemas."""
    return LoanTables(
        **{name: conform(frames[name], schema, name) for name, schema in TABLE_SCHEMAS.items()}
    )


def table_sizes(tables: LoanTables) -> DataFrame:
    """One row per table with its raw row count, copies and NULL rows included.

    Each count is a partial aggregate per scan; only one row per table reaches
    the final union, so no table is shuffled.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
