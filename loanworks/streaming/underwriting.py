"""Structured Streaming over arriving application rows.

Applications arrive as files in a landing folder, in received_at order; the
other four tables are static reference data. Every query keeps a checkpoint,
so a restart resumes from the last committed micro-batch without losing or
repeating rows.

* ``underwrite_arrivals`` decides each arriving row (stream-static joins) and
  appends the decisions to a Parquet sink, which is exactly-once with its
  checkpoint. The hot keys of the static tables are counted once at start.
* ``daily_volume_queries`` count distinct versions and distinct applications
  per submission day. Each is a watermarked de-duplication followed by a
  per-day count in update mode, so state older than the watermark is dropped.
  The changed day counts of each micro-batch are merged into a small keyed
  table, where a replayed micro-batch is skipped.
* ``approved_upsert_query`` decides each micro-batch with worst-history rules
  on the latest version per application in that batch, and merges the
  approvals into a table keyed by application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanworks.functions.timeparts import utc_date, utc_day_start
from loanworks.operators.skew import freeze_hot_keys
from loanworks.plans.decisions import decisions, worst_history_customers
from loanworks.plans.incremental import STATIC_HOT_KEYS, upsert_approved_run
from loanworks.policy import DEFAULT_POLICY, WORST_HISTORY_POLICY
from loanworks.schemas import LOAN_APPLICATION
from loanworks.session import work_dir
from loanworks.sources.keyed import merge_run, read_keyed
from loanworks.sources.tables import LoanTables

STREAM_DECISION_COLUMNS = (
    "application_id",
    "customer_id",
    "history_id",
    "loan_amount",
    "risk_category",
    "dti_ratio",
    "decision",
    "interest_rate",
    "approved_amount",
)

# Rows arrive at most 60 days after submission; the watermark on the UTC day
# of submission trails by two more days, so no such row is ever late.
LATENESS_WATERMARK = "62 days"


def application_arrivals(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming read of application files from ``landing``, oldest first."""
    return (
        spark.readStream.schema(LOAN_APPLICATION)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def underwrite_arrivals(
    arrivals: DataFrame,
    tables: LoanTables,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Decides each arriving application row under the default policy."""
    static = freeze_hot_keys(tables, STATIC_HOT_KEYS)
    decided = decisions(static.replace(loan_application=arrivals), DEFAULT_POLICY)
    writer = (
        decided.select(*STREAM_DECISION_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    return _start(writer, available_now)


def _merge_day_counts(spark: SparkSession, table: str, column: str):
    def merge(batch: DataFrame, epoch_id: int) -> None:
        updates = batch.select(utc_date("_day").alias("submitted_date"), F.col("_n").alias(column))
        merge_run(spark, table, epoch_id, updates, "submitted_date")

    return merge


def daily_volume_queries(
    arrivals: DataFrame, output_root: str, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Starts the two per-day distinct counts: versions and applications."""
    spark = arrivals.sparkSession
    timed = arrivals.withColumn("_day", utc_day_start("submitted_at")).withWatermark(
        "_day", LATENESS_WATERMARK
    )
    counts = {
        "versions": timed.dropDuplicates(["application_id", "received_at", "_day"]),
        "applications": timed.dropDuplicates(["application_id", "_day"]),
    }
    queries = []
    for column, distinct_rows in counts.items():
        per_day = distinct_rows.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
        writer = (
            per_day.writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoint_root}/{column}")
            .foreachBatch(_merge_day_counts(spark, f"{output_root}/{column}", column))
        )
        queries.append(_start(writer, available_now))
    return queries


def read_daily_volumes(spark: SparkSession, output_root: str) -> DataFrame:
    versions, applications = (
        read_keyed(spark, f"{output_root}/{column}", "submitted_date", f"submitted_date date, {column} bigint")
        for column in ("versions", "applications")
    )
    return versions.join(applications, "submitted_date", "full").select(
        "submitted_date",
        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
        F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications"),
    )


def approved_upsert_query(
    arrivals: DataFrame,
    tables: LoanTables,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the approved-loans table keyed by application up to date from the stream.

    ``read_approved`` reads the table. It belongs to ``checkpoint``: a stream
    that starts afresh needs a new table too.
    """
    spark = arrivals.sparkSession
    static = freeze_hot_keys(tables, [("credit_history", "customer_id")])
    # Written once, so that no micro-batch goes through all past loans again.
    rows, path = worst_history_customers(tables, WORST_HISTORY_POLICY), work_dir(spark, "stream-customers")
    rows.write.parquet(path)
    customers = spark.read.schema(rows.schema).parquet(path)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()  # read for its frequent customers, for its decisions and for the applications it touches
        try:
            upsert_approved_run(spark, static, batch, table, customers, run=epoch_id)
        finally:
            batch.unpersist()

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, available_now)
