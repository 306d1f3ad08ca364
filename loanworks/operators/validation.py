"""Required-field validation, NULL counts and quarantine of rejected rows.

Only NULL fails validation. NaN, zero, negative values and empty strings pass,
which is why the filter is a conjunction of ``isNotNull`` tests and not
``na.drop`` (that would also drop NaN). The conjunction reaches the Parquet
scan as pushed ``IsNotNull`` filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanworks.schemas import NATURAL_KEYS, REQUIRED_FIELDS
from loanworks.sources.tables import LoanTables

VALIDATED_TABLES = tuple(REQUIRED_FIELDS)


def _all_present(fields: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fields])


def required_fields_filter(df: DataFrame, table_name: str) -> DataFrame:
    """Keeps the rows that carry every required field of ``table_name``.

    A table without required fields (such as the history table) passes unchanged.
    """
    fields = REQUIRED_FIELDS.get(table_name, ())
    return df.where(_all_present(fields)) if fields else df


def valid_loan_applications(tables: LoanTables) -> DataFrame:
    return required_fields_filter(tables.loan_application, "loan_application")


def valid_income_employment(tables: LoanTables) -> DataFrame:
    return required_fields_filter(tables.income_employment, "income_employment")


def valid_credit_history(tables: LoanTables) -> DataFrame:
    return required_fields_filter(tables.credit_history, "credit_history")


def valid_assets_liabilities(tables: LoanTables) -> DataFrame:
    return required_fields_filter(tables.assets_liabilities, "assets_liabilities")


def required_null_counts(tables: LoanTables) -> DataFrame:
    """NULL count of every required field per table, measured on the raw rows.

    One global aggregate per table (a single scan each), then unpivoted into
    (table_name, column_name, null_count) rows.
    """
    frames = dict(tables.items())
    parts = []
    for table, fields in REQUIRED_FIELDS.items():
        counts = frames[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in fields]
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                        for c in fields
                    ]
                )
            ).alias("s")
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("table_name"),
                F.col("s.column_name").alias("column_name"),
                F.col("s.null_count").cast("bigint").alias("null_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _missing_columns(fields: tuple[str, ...]) -> Column:
    """Array of the NULL required fields, in column order."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields])
    return F.filter(flags, lambda x: x.isNotNull())


def invalid_rows(tables: LoanTables, table_name: str) -> DataFrame:
    """Raw rows of one table that fail validation, with all their columns and the fields they lack."""
    fields = REQUIRED_FIELDS[table_name]
    df = dict(tables.items())[table_name]
    return df.where(~_all_present(fields)).withColumn("missing_columns", _missing_columns(fields))


def quarantine_invalid_rows(tables: LoanTables) -> DataFrame:
    """Every rejected raw row across the validated tables, keyed for repair or reporting."""
    parts = []
    for table in REQUIRED_FIELDS:
        key = NATURAL_KEYS[table]
        parts.append(
            invalid_rows(tables, table).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("bigint").alias("key_value"),
                "missing_columns",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def write_quarantine(tables: LoanTables, root: str) -> dict[str, str]:
    """Writes each table's rejected rows, with all original columns, to ``root/<table>``.

    Returns the folder written per table. Existing content at those folders is replaced.
    """
    paths = {}
    for table in REQUIRED_FIELDS:
        path = f"{root.rstrip('/')}/{table}"
        invalid_rows(tables, table).write.mode("overwrite").parquet(path)
        paths[table] = path
    return paths
