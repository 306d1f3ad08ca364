"""Writing approved loans: by environment, as an export copy, and by day.

Every destination comes from the caller. Writes replace what was there
before, so re-running a job gives the same content, never a doubled one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENVIRONMENTS = ("local", "dev", "prod")
DEFAULT_ENVIRONMENT = "local"
APPROVED_TABLE = "approved_loans"


def resolve_environment(env: str | None) -> str:
    """The environment to write to; anything unknown, case included, is 'local'."""
    return env if env in ENVIRONMENTS else DEFAULT_ENVIRONMENT


def environment_path(root: str, env: str | None) -> str:
    return f"{root.rstrip('/')}/{resolve_environment(env)}/{APPROVED_TABLE}"


def write_approved_by_environment(
    approved: DataFrame, root: str, env: str | None, fmt: str = "parquet"
) -> str:
    """Overwrites ``root/<env>/approved_loans``; other environments stay untouched."""
    path = environment_path(root, env)
    approved.write.mode("overwrite").format(fmt).save(path)
    return path


def export_copy(approved: DataFrame, folder: str) -> str:
    """Replaces the content of ``folder`` with the approved rows as Parquet."""
    approved.write.mode("overwrite").parquet(folder)
    return folder


def write_partitioned_by_day(df: DataFrame, folder: str, day_column: str) -> str:
    """Writes ``df`` partitioned by ``day_column``, replacing only the days present in ``df``.

    Dynamic partition overwrite is set on the write itself, so other days'
    folders survive whatever the session default is. The rebalance hint
    gathers each day's rows into few files and lets adaptive execution split
    a day that holds far more rows than the others.
    """
    (
        df.hint("rebalance", day_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .parquet(folder)
    )
    return folder


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
