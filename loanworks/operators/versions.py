"""Versions of applications and bureau records over time.

Picking the latest version is an aggregate (``max_by`` over the version
timestamp), not a window: Spark combines it map-side, so a key with many
versions never gathers its rows in one task. Sequences (the previous pull,
the previous application) use ``with_sequence``, which splits the rows of a
customer holding an outsized share into time chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanworks.functions.timeparts import hours_between
from loanworks.operators.sequence import with_sequence
from loanworks.sources.tables import LoanTables

APPLICATION_FIELDS = ("customer_id", "loan_amount", "loan_term_months", "submitted_at", "received_at")
CREDIT_FIELDS = (
    "credit_score",
    "total_existing_debt",
    "bankruptcies",
    "late_payments_count",
    "reported_at",
)
CLOSE_REAPPLICATION_HOURS = 720.0


def latest_version(
    df: DataFrame, key: str, version: str, fields: tuple[str, ...], count_name: str
) -> DataFrame:
    """One row per ``key``: the fields of the row with the greatest ``version``.

    Rows sharing ``key`` and ``version`` are copies, so there is no tie.
    ``count_name`` counts distinct versions. NULL fields are kept as they are.
    """
    kept = F.max_by(F.struct(*[F.col(c) for c in fields]), F.col(version))
    agg = df.groupBy(key).agg(
        kept.alias("_kept"), F.count_distinct(version).cast("int").alias(count_name)
    )
    return agg.select(key, *[F.col(f"_kept.{c}").alias(c) for c in fields], count_name)


def current_applications(tables: LoanTables) -> DataFrame:
    """The latest received version of each application, with its version count."""
    return latest_version(
        tables.loan_application, "application_id", "received_at", APPLICATION_FIELDS, "version_count"
    )


def latest_credit_pull(tables: LoanTables) -> DataFrame:
    """Each customer's most recent bureau record, with its pull count."""
    return latest_version(
        tables.credit_history, "customer_id", "reported_at", CREDIT_FIELDS, "pull_count"
    )


def distinct_pulls(tables: LoanTables) -> DataFrame:
    """One row per (customer_id, reported_at): exact copies collapse."""
    return tables.credit_history.dropDuplicates(["customer_id", "reported_at"])


def credit_history_versions(tables: LoanTables) -> DataFrame:
    """Each pull with the period during which it was the customer's current record.

    The next pull is the previous one in descending time order.
    """
    pulls = with_sequence(
        distinct_pulls(tables),
        "customer_id",
        -F.unix_micros("reported_at"),
        "reported_at",
        previous=["reported_at"],
    )
    return pulls.select(
        "customer_id",
        F.col("reported_at").alias("valid_from"),
        F.col("prev_reported_at").alias("valid_to"),
        F.col("prev_reported_at").isNull().alias("is_current"),
        "credit_score",
        "total_existing_debt",
        "bankruptcies",
        "late_payments_count",
    )


def credit_pull_changes(tables: LoanTables) -> DataFrame:
    """Each pull paired with the customer's previous pull, with score and debt changes."""
    pulls = with_sequence(
        distinct_pulls(tables),
        "customer_id",
        F.unix_micros("reported_at"),
        "reported_at",
        previous=["reported_at", "credit_score", "total_existing_debt"],
    )
    return pulls.where(F.col("prev_reported_at").isNotNull()).select(
        "customer_id",
        F.col("prev_reported_at").alias("previous_reported_at"),
        "reported_at",
        F.col("prev_credit_score").alias("previous_score"),
        "credit_score",
        (F.col("credit_score") - F.col("prev_credit_score")).alias("score_change"),
        (F.col("total_existing_debt") - F.col("prev_total_existing_debt")).alias("debt_change"),
    )


def late_applications(tables: LoanTables, min_delay_hours: float = 24.0) -> DataFrame:
    """Application versions received more than ``min_delay_hours`` after submission."""
    versions = tables.loan_application.select(
        "application_id", "submitted_at", "received_at"
    ).dropDuplicates(["application_id", "received_at"])
    delay = hours_between("submitted_at", "received_at")
    return versions.withColumn("delay_hours", delay).where(F.col("delay_hours") > min_delay_hours)


def distinct_applications(tables: LoanTables) -> DataFrame:
    """Distinct (application_id, customer_id, submitted_at) with a known customer."""
    return (
        tables.loan_application.where(F.col("customer_id").isNotNull())
        .select("application_id", "customer_id", "submitted_at")
        .distinct()
    )


def application_gaps(tables: LoanTables) -> DataFrame:
    """Each application with the customer's previous application and the hours since it."""
    apps = with_sequence(
        distinct_applications(tables),
        "customer_id",
        F.unix_micros("submitted_at"),
        "application_id",
        previous=["application_id", "submitted_at"],
        number="sequence_number",
    )
    return apps.select(
        "application_id",
        "customer_id",
        "submitted_at",
        "sequence_number",
        F.col("prev_application_id").alias("previous_application_id"),
        hours_between(F.col("prev_submitted_at"), F.col("submitted_at")).alias("gap_hours"),
    )


def repeat_applicants(tables: LoanTables, within_hours: float = CLOSE_REAPPLICATION_HOURS) -> DataFrame:
    """Customers with at least one pair of consecutive applications less than ``within_hours`` apart."""
    gaps = application_gaps(tables)
    per_customer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("gap_hours") < within_hours).alias("close_pairs"),
        F.min("gap_hours").alias("min_gap_hours"),
    )
    return per_customer.where(F.col("close_pairs") >= 1)
