"""Data-quality reports over the raw input tables.

All figures are aggregates. Per-column profiles run one aggregate per table,
so each table is scanned once; exact distinct counts make Spark expand each
row once per column before the shuffle, which is the price of exactness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanworks.functions.status import fold_status, near_label_expr
from loanworks.operators.skew import hot_keys
from loanworks.policy import FULL_TIME, SELF_EMPLOYED
from loanworks.schemas import NATURAL_KEYS, TABLE_SCHEMAS
from loanworks.sources.tables import LoanTables

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _stack(table: str, agg_row: DataFrame, columns: list[str], measures: list[str]) -> DataFrame:
    """Turns one wide aggregate row into one row per column of the table."""
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"{c}__{m}").cast("bigint").alias(m) for m in measures],
        )
        for c in columns
    ]
    return agg_row.select(F.explode(F.array(*entries)).alias("s")).select(
        F.lit(table).alias("table_name"), "s.*"
    )


def column_quality_profile(tables: LoanTables) -> DataFrame:
    """Row, NULL, NaN, negative and exact distinct counts for every column of every table."""
    parts = []
    for table, df in tables.items():
        exprs: list[Column] = []
        for field in TABLE_SCHEMAS[table].fields:
            c, col = field.name, F.col(field.name)
            is_double = isinstance(field.dataType, (T.DoubleType, T.FloatType))
            is_numeric = isinstance(field.dataType, _NUMERIC)
            exprs += [
                F.count(F.lit(1)).alias(f"{c}__row_count"),
                F.count_if(col.isNull()).alias(f"{c}__null_count"),
                (F.count_if(F.isnan(col)) if is_double else F.lit(0)).alias(f"{c}__nan_count"),
                (F.count_if(col < 0) if is_numeric else F.lit(0)).alias(f"{c}__negative_count"),
                F.count_distinct(col).alias(f"{c}__distinct_count"),
            ]
        measures = ["row_count", "null_count", "nan_count", "negative_count", "distinct_count"]
        parts.append(_stack(table, df.agg(*exprs), df.columns, measures))
    return reduce(DataFrame.unionByName, parts)


def duplicate_key_report(tables: LoanTables) -> DataFrame:
    """Natural keys occurring in more than one row, with the number of distinct whole rows.

    Rows are first grouped on all their columns (grouping treats NULLs as
    equal and NaNs as one value); the per-key rollup then only sees one row
    per distinct content, already combined map-side.
    """
    parts = []
    for table, df in tables.items():
        key = NATURAL_KEYS[table]
        distinct_rows = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(
            F.count(F.lit(1)).alias("_copies")
        )
        per_key = distinct_rows.groupBy(key).agg(
            F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_key.where(F.col("row_count") > 1).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("bigint").alias("key_value"),
                F.col("row_count").cast("bigint"),
                F.col("distinct_rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_detail_rows(tables: LoanTables) -> DataFrame:
    """Income and asset rows whose application_id is NULL or names no application.

    The rows of all three tables are counted per id in one go. That takes much
    less memory than joining the counts, and many rows with one id, or with
    none, reach its task as few.
    """
    frames, details = dict(tables.items()), ("income_employment", "assets_liabilities")
    ids = reduce(DataFrame.unionByName, [frames[t].select("application_id", F.lit(t).alias("t")) for t in ("loan_application", *details)])
    counts = ids.groupBy("application_id").agg(
        F.max(F.col("t") == "loan_application").alias("known"), *[F.count_if(F.col("t") == t).alias(t) for t in details]
    )
    per_table = F.array(*[F.struct(F.lit(t).alias("table_name"), "application_id", F.col(t).alias("row_count")) for t in details])
    return counts.where("application_id is null or not known").select(F.inline(per_table)).where("row_count > 0")


def employment_status_values(tables: LoanTables) -> DataFrame:
    """Every raw status spelling with its row count, rule label and near label.

    Rows are counted first; the fold (a pandas UDF) then runs once per spelling.
    """
    counts = tables.income_employment.groupBy("employment_status").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    status = F.col("employment_status")
    return counts.select(
        "employment_status",
        "row_count",
        F.when(status.isin(FULL_TIME, SELF_EMPLOYED), status).alias("rule_label"),
        near_label_expr(fold_status(status)).alias("near_label"),
    )


# Key columns whose hot values decide how the joins are split.
SKEW_KEYS = (
    ("loan_application", "customer_id"),
    ("loan_history", "customer_id"),
    ("credit_history", "customer_id"),
    ("income_employment", "application_id"),
    ("assets_liabilities", "application_id"),
    ("income_employment", "employment_status"),
)


def hot_key_report(
    tables: LoanTables, fraction: float = 0.01, min_rows: int = 0
) -> DataFrame:
    """Keys holding an outsized share of a table's rows: the keys the joins salt.

    One row per (table, key column, hot value) with its row count and share of
    the table's rows with a non-NULL key. A value is hot when it holds more than
    ``fraction`` of those rows and more than the minimum row count, so each
    table and column lists at most ``1 / fraction`` values.
    """
    frames = dict(tables.items())
    parts = []
    for table, column in SKEW_KEYS:
        df = frames[table].select(column)
        total = df.where(F.col(column).isNotNull()).agg(F.count(F.lit(1))).scalar()
        hot = hot_keys(df, column, fraction, min_rows)
        parts.append(
            hot.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("key_column"),
                F.col(column).cast("string").alias("key_value"),
                F.col("_n").alias("rows"),
                (F.col("_n") / total).alias("share_of_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
