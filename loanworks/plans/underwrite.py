"""The underwriting run: decide, keep approvals, write them and report totals.

The approved plan is evaluated once per run. It is written to the
environment's table, and the preview, export and totals then read the
written table instead of recomputing the joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.functions.money import money_sum
from loanworks.plans.decisions import decisions
from loanworks.policy import APPROVED, DEFAULT_POLICY, WORST_HISTORY_POLICY, Policy
from loanworks.schemas import APPROVED_COLUMNS
from loanworks.sources import sinks
from loanworks.sources.tables import LoanTables

PREVIEW_ROWS = 20


def approved_loans(tables: LoanTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Approved decision rows, projected to the nine approved-loan columns.

    Under the default policy an application repeats once per past loan of
    its customer; the repeats are kept.
    """
    d = decisions(tables, policy)
    return d.where(F.col("decision") == APPROVED).select(*APPROVED_COLUMNS)


def approved_totals(approved: DataFrame) -> DataFrame:
    """One row: the number of approved rows and their total approved amount (0 when empty)."""
    return approved.agg(
        F.count(F.lit(1)).alias("approved_count"),
        money_sum("approved_amount").alias("approved_total_amount"),
    )


def approved_preview(approved: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` approved rows by application_id, then the other columns.

    A distributed top-k (``TakeOrderedAndProject``): no global sort.
    """
    return approved.orderBy(*[F.col(c).asc() for c in APPROVED_COLUMNS]).limit(rows)


def first_approved(tables: LoanTables, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The preview of ``approved_loans(tables)``, without building its rows.

    An approved worst-history row stands for ``history_rows`` identical rows, so
    the first ``rows`` of these, repeated, hold the preview.
    """
    d = decisions(tables, WORST_HISTORY_POLICY).where(F.col("decision") == APPROVED)
    first = approved_preview(d.select(*APPROVED_COLUMNS, "history_rows"), rows)
    copies = F.sequence(F.lit(1).cast("bigint"), F.least("history_rows", F.lit(rows)).cast("bigint"))
    return approved_preview(first.withColumn("_copy", F.explode(copies)).select(*APPROVED_COLUMNS), rows)


def approved_lending_totals(tables: LoanTables) -> DataFrame:
    """Approved rows, applications and money under worst-history decisions (no per-loan repeats)."""
    d = decisions(tables, WORST_HISTORY_POLICY).where(F.col("decision") == APPROVED)
    return d.agg(
        F.count(F.lit(1)).alias("approved_rows"),
        F.count_distinct("application_id").alias("approved_applications"),
        money_sum("approved_amount").alias("approved_total_amount"),
    )


@dataclass(frozen=True)
class RunReport:
    """What one underwriting run wrote and reported."""

    table_path: str
    export_path: str | None
    approved_count: int
    approved_total_amount: float
    preview: list


def run_underwriting(
    spark: SparkSession,
    tables: LoanTables,
    root: str,
    env: str | None = "local",
    export_folder: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    show_preview: bool = True,
) -> RunReport:
    """Decides, writes approved loans at the environment's path, exports and reports.

    The approved rows are computed once, by the write. The export, totals and
    preview read the written table; the preview is printed unless
    ``show_preview`` is false.
    """
    path = sinks.write_approved_by_environment(approved_loans(tables, policy), root, env)
    written = sinks.read_back(spark, path)
    exported = sinks.export_copy(written, export_folder) if export_folder else None
    totals = approved_totals(written).first()
    preview = approved_preview(written).collect()
    if show_preview:
        spark.createDataFrame(preview, written.schema).show(PREVIEW_ROWS, truncate=False)
    return RunReport(
        table_path=path,
        export_path=exported,
        approved_count=int(totals["approved_count"]),
        approved_total_amount=float(totals["approved_total_amount"]),
        preview=preview,
    )
