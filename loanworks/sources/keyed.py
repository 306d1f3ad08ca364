"""Tables with one current row per key, kept as a log of runs.

Plain Parquet offers no merge. Overwriting a table with its merged rows costs
a full rewrite per run, and loses the table if that write stops halfway. Here
each run writes only its own entries, to a folder that no other attempt uses,
and is then committed with one small row. The current row of a key is its
entry from the latest committed run, so what a stopped run left behind is
never read, and nothing that was written is ever replaced.

Runs are numbered in order. A run whose number is not above the last
committed one has been merged before, and is skipped. That makes a replayed
micro-batch harmless, and ties a stream's table to that stream's checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RUN = "_run"
_LIVE = "_live"
_ATTEMPT = "_attempt"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows at ``path``, or none if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed_runs(spark: SparkSession, table: str) -> dict[int, str]:
    """Committed run numbers with the name of the attempt that holds their entries."""
    commits = read_or_empty(spark, f"{table}/commits", "run long, attempt string")
    return {r["run"]: r["attempt"] for r in commits.collect()}


def merge_run(
    spark: SparkSession, table: str, run: int, updates: DataFrame, key: str, touched: DataFrame | None = None
) -> bool:
    """Merges a run's rows into ``table``; returns whether it was new.

    ``updates`` has at most one row per ``key``. Keys of ``touched`` without a
    row in ``updates`` lose their current row. All other keys keep theirs.
    """
    if run <= max(committed_runs(spark, table), default=-1):
        return False
    entries = updates.withColumn(_LIVE, F.lit(True))
    if touched is not None:
        keys = touched.select(key).where(F.col(key).isNotNull()).distinct()
        entries = keys.join(entries, key, "left").withColumn(_LIVE, F.coalesce(_LIVE, F.lit(False)))
    attempt = f"run-{run}-{uuid.uuid4().hex[:12]}"
    entries.withColumn(_RUN, F.lit(run).cast("long")).write.parquet(f"{table}/entries/{_ATTEMPT}={attempt}")
    commit = spark.createDataFrame([(run, attempt)], "run long, attempt string")
    commit.coalesce(1).write.mode("append").parquet(f"{table}/commits")
    return True


def read_keyed(spark: SparkSession, table: str, key: str, schema: str) -> DataFrame:
    """The current rows of ``table``, with the columns of ``schema`` (a DDL string)."""
    attempts = list(committed_runs(spark, table).values())
    columns = spark.createDataFrame([], schema).columns
    if not attempts:
        return spark.createDataFrame([], schema)
    stored = f"{schema}, {_RUN} long, {_LIVE} boolean, {_ATTEMPT} string"
    entries = spark.read.schema(stored).parquet(f"{table}/entries").where(F.col(_ATTEMPT).isin(attempts))
    latest = entries.groupBy(key).agg(F.max_by(F.struct(_LIVE, *[c for c in columns if c != key]), _RUN).alias("_row"))
    return latest.where(f"_row.{_LIVE}").select(*[F.col(c if c == key else f"_row.{c}").alias(c) for c in columns])


def compact_keyed(spark: SparkSession, table: str, into: str, key: str, schema: str) -> None:
    """Writes the current rows of ``table`` to the new table ``into``, which continues after its last run."""
    runs = committed_runs(spark, table)
    if runs:
        merge_run(spark, into, max(runs), read_keyed(spark, table, key, schema), key)
