"""Audit trail of decisions: what the policy said about each application at any time, and when that changed.

Applications are amended, bureau records arrive and past loans are reported
over time. Each version of an application meets each bureau record of its
customer only for the period in which both were the latest known, so every
situation that ever held is decided once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanworks.functions.rules import outcome_label, outcome_rank
from loanworks.operators.validation import required_fields_filter
from loanworks.operators.versions import credit_history_versions
from loanworks.plans.decisions import application_rows, attach_customer_rows, decide, score_profile
from loanworks.plans.servicing import NO_DECISION
from loanworks.policy import WORST_HISTORY_POLICY
from loanworks.sources.tables import LoanTables


def application_versions(tables: LoanTables) -> DataFrame:
    """Each version of an application, with the time at which the next one replaced it (null for the latest)."""
    versions = tables.loan_application.dropDuplicates(["application_id", "received_at"])
    return versions.withColumn("replaced_at", F.lead("received_at").over(Window.partitionBy("application_id").orderBy("received_at")))


def customer_records(tables: LoanTables) -> DataFrame:
    """Usable bureau records with the period in which each was the latest one, from the customer's first past loan on.

    The policy decides only about customers with a past loan. How that loan was repaid changes no decision.
    """
    pulls = credit_history_versions(tables).withColumnRenamed("valid_from", "reported_at")
    known = tables.loan_history.where("customer_id is not null").groupBy("customer_id").agg(F.min("reported_at").alias("first_loan_at"))
    records = required_fields_filter(pulls, "credit_history").join(known, "customer_id")
    return records.select(
        "customer_id", "credit_score", "total_existing_debt", "bankruptcies", "late_payments_count",
        F.greatest("reported_at", "first_loan_at").alias("known_from"), F.col("valid_to").alias("known_to"),
    ).where("known_to is null or known_from < known_to")


def decision_history(tables: LoanTables) -> DataFrame:
    """One row per application and unbroken period with the same outcome.

    ``valid_to`` is null for the period that still holds. The outcome is
    ``NONE`` while a required field, a bureau record or a past loan is missing.
    Income and asset rows carry no dates, so they count as always known.
    """
    versions = application_versions(tables)
    dated = tables.replace(
        loan_application=versions,
        income_employment=tables.income_employment.distinct(),
        assets_liabilities=tables.assets_liabilities.distinct(),
    )
    start = F.greatest("received_at", "known_from")
    end = F.least("replaced_at", "known_to")  # the earlier one that is not null
    situations = (
        attach_customer_rows(application_rows(dated), customer_records(tables), tables)
        .withColumns({"start": start, "end": end}).where("end is null or start < end")
    )
    decided = decide(score_profile(situations, WORST_HISTORY_POLICY), WORST_HISTORY_POLICY)
    decided = decided.groupBy("application_id", "start", "end").agg(F.max(outcome_rank("decision")).alias("rank"))

    # Situations of an application never overlap. Where one ends and none starts, there is no decision.
    nothing = F.lit(0).alias("rank")
    changes = (
        decided.select("application_id", F.col("start").alias("at"), "rank")
        .union(decided.where("end is not null").select("application_id", "end", nothing))
        .union(tables.loan_application.groupBy("application_id").agg(F.min("received_at")).select("*", nothing))
        .groupBy("application_id", "at").agg(F.max("rank").alias("rank"))
    )
    in_time = Window.partitionBy("application_id").orderBy("at")
    kept = changes.withColumn("before", F.lag("rank").over(in_time)).where("before is null or before != rank")
    return kept.select(
        "application_id",
        F.col("at").alias("valid_from"),
        F.lead("at").over(in_time).alias("valid_to"),
        outcome_label("rank", NO_DECISION).alias("outcome"),
    )
