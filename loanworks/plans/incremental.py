"""Incremental runs: daily batches, day-partitioned output and a keyed approved table.

The approved table has one row per application. Each run merges its own
approvals, and drops those of applications that it no longer approves.

Daily batches record each committed day in a small commit table next to the
output. A day's decisions are written to its own partition with dynamic
partition overwrite, so a batch that is re-run after a stop replaces its
earlier output instead of adding to it, and committed days are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.functions.timeparts import utc_date
from loanworks.operators.skew import freeze_hot_keys
from loanworks.operators.versions import current_applications
from loanworks.plans.decisions import decisions
from loanworks.policy import APPROVED, DEFAULT_POLICY, WORST_HISTORY_POLICY, Policy
from loanworks.schemas import APPROVED_COLUMNS, APPROVED_SCHEMA
from loanworks.sources import sinks
from loanworks.sources.keyed import merge_run, read_keyed, read_or_empty
from loanworks.sources.tables import LoanTables

# Hot keys of the tables that stay the same from batch to batch; counted once.
STATIC_HOT_KEYS = (("credit_history", "customer_id"), ("loan_history", "customer_id"))

UPSERT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def latest_version_decisions(
    tables: LoanTables, applications: DataFrame, policy: Policy, customers: DataFrame | None = None
) -> DataFrame:
    """Decides the latest version of each application among ``applications``.

    Frequent customers are counted on ``applications``, so the latest versions are found only once.
    """
    counted = freeze_hot_keys(tables.replace(loan_application=applications), [("loan_application", "customer_id")])
    latest = current_applications(counted).drop("version_count")
    return decisions(counted.replace(loan_application=latest).with_hot_sets(counted.hot_sets), policy, customers=customers)


def one_approved_row_per_application(d: DataFrame) -> DataFrame:
    """The approved rows reduced to one per application (the smallest, for repeatability)."""
    others = [c for c in APPROVED_COLUMNS if c != "application_id"]
    approved = d.where(F.col("decision") == APPROVED)
    picked = approved.groupBy("application_id").agg(
        F.min(F.struct(*[F.col(c) for c in others])).alias("_row")
    )
    return picked.select("application_id", *[F.col(f"_row.{c}").alias(c) for c in others])


def upsert_approved_run(
    spark: SparkSession, tables: LoanTables, applications: DataFrame, path: str, customers: DataFrame | None = None, *, run: int
) -> None:
    """Decides one run's application rows and merges its approvals into the keyed table.

    ``customers`` are stored rows of ``worst_history_customers``, if there are any.
    """
    approved = one_approved_row_per_application(
        latest_version_decisions(tables, applications, WORST_HISTORY_POLICY, customers)
    )
    merge_run(spark, path, run, approved.select(*APPROVED_COLUMNS), "application_id", touched=applications)


def read_approved(spark: SparkSession, path: str) -> DataFrame:
    """The approved loans of a keyed table: one row per approved application."""
    return read_keyed(spark, path, "application_id", APPROVED_SCHEMA)


def upsert_approved_loans(
    spark: SparkSession, tables: LoanTables, path: str, cutoff: dt.datetime = UPSERT_CUTOFF
) -> DataFrame:
    """Two runs split at ``cutoff`` on received_at, the second merged into the first.

    Called again on the same ``path`` after a stop, it goes on with the run
    that was not committed.
    """
    apps = tables.loan_application
    received = F.col("received_at")
    upsert_approved_run(spark, tables, apps.where(received < F.lit(cutoff)), path, run=1)
    upsert_approved_run(spark, tables, apps.where(received >= F.lit(cutoff)), path, run=2)
    return read_approved(spark, path)


INCREMENTAL_SCHEMA = (
    "batch_date date, application_id bigint, customer_id bigint, history_id bigint, loan_amount double, "
    "risk_category string, dti_ratio double, decision string, interest_rate double, approved_amount double"
)
INCREMENTAL_COLUMNS = tuple(column.split()[0] for column in INCREMENTAL_SCHEMA.split(", "))


def committed_batches(spark: SparkSession, folder: str) -> set[dt.date]:
    """Batch days already committed under ``folder`` (one small row per day)."""
    rows = read_or_empty(spark, f"{folder}/_commits", "batch_date date").distinct().collect()
    return {r["batch_date"] for r in rows}


def received_on(applications: DataFrame, days: list[dt.date]) -> DataFrame:
    """Application rows received on ``days``; the range of days reaches the scan as a filter."""
    start, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (min(days), max(days) + dt.timedelta(1)))
    received = F.col("received_at")
    in_range = applications.where((received >= F.lit(start)) & (received < F.lit(end)))
    return in_range.where(utc_date("received_at").isin(days))


def incremental_underwriting(
    spark: SparkSession,
    tables: LoanTables,
    folder: str,
    days_per_job: int = 92,
    max_jobs: int | None = None,
    policy: Policy = DEFAULT_POLICY,
    through: dt.date | None = None,
) -> DataFrame:
    """Underwrites applications in daily batches of received_at, resuming after a stop.

    Each day is a batch: its decisions land in partition ``batch_date`` of
    ``folder/decisions``, and the day is recorded in ``folder/_commits`` once
    they are written. Pending days are processed in order, up to
    ``days_per_job`` days per Spark job, which are committed together, so the
    static tables are scanned once per job rather than once per day.

    ``through`` is the last day that is complete. Later days stay pending, so
    rows that still arrive for them are not missed. Leave it out only when no
    more rows can arrive for any day in the table. ``max_jobs`` stops early, as
    a stop would. Returns every decision appended so far.
    """
    apps = tables.loan_application
    # One row per calendar day: a bounded list.
    seen = apps.where(F.col("received_at").isNotNull()).select(utc_date("received_at").alias("day")).distinct()
    done = committed_batches(spark, folder)
    pending = sorted(r["day"] for r in seen.collect() if r["day"] not in done)
    pending = [d for d in pending if through is None or d <= through]
    jobs = [pending[i : i + days_per_job] for i in range(0, len(pending), days_per_job)][:max_jobs]
    static = freeze_hot_keys(tables, STATIC_HOT_KEYS) if jobs else tables
    for days in jobs:
        decided = decisions(static.replace(loan_application=received_on(apps, days)), policy)
        decided = decided.withColumn("batch_date", utc_date("received_at"))
        sinks.write_partitioned_by_day(decided.select(*INCREMENTAL_COLUMNS), f"{folder}/decisions", "batch_date")
        commits = spark.createDataFrame([(d,) for d in days], "batch_date date")
        commits.coalesce(1).write.mode("append").parquet(f"{folder}/_commits")
    return read_incremental(spark, folder)


def read_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions of committed batches only; a day written but not committed is not read."""
    done = sorted(committed_batches(spark, folder))
    written = read_or_empty(spark, f"{folder}/decisions", INCREMENTAL_SCHEMA)
    return written.where(F.col("batch_date").isin(done)).select(*INCREMENTAL_COLUMNS)


DAILY_SCHEMA = (
    "submitted_date date, application_id bigint, customer_id bigint, loan_amount double, risk_category string, "
    "dti_ratio double, decision string, interest_rate double, approved_amount double"
)
DAILY_COLUMNS = tuple(column.split()[0] for column in DAILY_SCHEMA.split(", "))


def daily_partitioned_decisions(spark: SparkSession, tables: LoanTables, folder: str) -> DataFrame:
    """Writes worst-history decisions partitioned by submission day and reads them back."""
    d = decisions(tables, WORST_HISTORY_POLICY).withColumn("submitted_date", utc_date("submitted_at"))
    sinks.write_partitioned_by_day(d.select(*DAILY_COLUMNS), folder, "submitted_date")
    return read_or_empty(spark, folder, DAILY_SCHEMA).select(*DAILY_COLUMNS)
