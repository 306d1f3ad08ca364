"""Portfolio reports over decision rows.

Every report is a grouped aggregate with map-side partial aggregation, so the
shuffle carries one partial row per group and map task, whatever the skew of
the grouping key. Shares within a group (monthly mix) are computed on the
aggregated rows, which are few. Top-k lists use Spark's distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanworks.functions.money import money_sum
from loanworks.functions.timeparts import utc_date, utc_month
from loanworks.operators.history import customer_repayment_profile
from loanworks.operators.ranking import with_positions
from loanworks.operators.versions import latest_credit_pull
from loanworks.plans.decisions import application_risk_scores, decisions
from loanworks.policy import APPROVED, HIGH_RISK, REJECTED, REVIEW_REQUIRED, WORST_HISTORY_POLICY
from loanworks.sources.tables import LoanTables

CREDIT_BAND_WIDTH = 50


def worst_history_decisions(tables: LoanTables) -> DataFrame:
    return decisions(tables, WORST_HISTORY_POLICY)


def _is(decision: str):
    return F.col("decision") == decision


def credit_band(score) -> F.Column:
    s = F.col(score) if isinstance(score, str) else score
    return (F.floor(s / CREDIT_BAND_WIDTH) * CREDIT_BAND_WIDTH).cast("int")


def decision_breakdown(tables: LoanTables) -> DataFrame:
    d = worst_history_decisions(tables)
    return d.groupBy("decision", "risk_category").agg(
        F.count(F.lit(1)).alias("decision_rows"),
        F.count_distinct("application_id").alias("applications"),
        money_sum("loan_amount").alias("requested_amount"),
        money_sum("approved_amount").alias("approved_amount"),
    )


def _approval_rates(d: DataFrame, group: str, with_amount: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("decision_rows"),
        F.count_if(_is(APPROVED)).alias("approved_rows"),
    ]
    if with_amount:
        aggs.append(money_sum("approved_amount").alias("approved_amount"))
    out = d.groupBy(group).agg(*aggs)
    out = out.withColumn("approval_rate", F.col("approved_rows") / F.col("decision_rows"))
    cols = [group, "decision_rows", "approved_rows", "approval_rate"]
    return out.select(*cols, *(["approved_amount"] if with_amount else []))


def approval_rate_by_employment_status(tables: LoanTables) -> DataFrame:
    return _approval_rates(worst_history_decisions(tables), "employment_status", with_amount=False)


def approval_rate_by_term(tables: LoanTables) -> DataFrame:
    return _approval_rates(worst_history_decisions(tables), "loan_term_months", with_amount=True)


def approval_rate_by_credit_band(tables: LoanTables) -> DataFrame:
    d = worst_history_decisions(tables).withColumn("credit_band", credit_band("credit_score"))
    out = d.groupBy("credit_band").agg(
        F.count(F.lit(1)).alias("decision_rows"),
        F.count_if(_is(APPROVED)).alias("approved_rows"),
        F.count_if(_is(REVIEW_REQUIRED)).alias("review_rows"),
    )
    return out.withColumn("approval_rate", F.col("approved_rows") / F.col("decision_rows"))


def daily_decision_volume(tables: LoanTables) -> DataFrame:
    d = worst_history_decisions(tables)
    return d.groupBy(utc_date("submitted_at").alias("submitted_date")).agg(
        F.count_if(_is(APPROVED)).alias("approved_rows"),
        F.count_if(_is(REVIEW_REQUIRED)).alias("review_rows"),
        F.count_if(_is(REJECTED)).alias("rejected_rows"),
        money_sum("approved_amount").alias("approved_amount"),
    )


def monthly_risk_mix(tables: LoanTables) -> DataFrame:
    d = worst_history_decisions(tables)
    counts = d.groupBy(utc_month("submitted_at").alias("submitted_month"), "risk_category").agg(
        F.count(F.lit(1)).alias("decision_rows")
    )
    # The window runs over the aggregated rows: a handful per month.
    month = Window.partitionBy("submitted_month")
    return counts.withColumn("share", F.col("decision_rows") / F.sum("decision_rows").over(month))


def risk_score_histogram(tables: LoanTables, width: int = 10) -> DataFrame:
    scores = application_risk_scores(tables)
    bucket = (F.floor(F.col("risk_score") / width) * width).cast("int")
    return scores.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def customer_decision_summary(tables: LoanTables) -> DataFrame:
    d = worst_history_decisions(tables)
    return d.groupBy("customer_id").agg(
        F.count_distinct("application_id").alias("applications"),
        F.count_distinct(F.when(_is(APPROVED), F.col("application_id"))).alias(
            "approved_applications"
        ),
        money_sum("approved_amount").alias("approved_amount"),
        F.max("submitted_at").alias("last_submitted_at"),
    )


def top_customers_by_approved_amount(tables: LoanTables, top: int = 100) -> DataFrame:
    approved = worst_history_decisions(tables).where(_is(APPROVED))
    per_customer = approved.groupBy("customer_id").agg(
        money_sum("approved_amount").alias("approved_amount"),
        F.count_distinct("application_id").alias("approved_applications"),
    )
    order = [F.col("approved_amount").desc(), F.col("customer_id").asc()]
    best = per_customer.orderBy(*order).limit(top)
    # At most ``top`` rows remain, so numbering them in one partition is bounded.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "approved_amount",
        "approved_applications",
    )


def largest_approved_loans(tables: LoanTables, top: int = 20) -> DataFrame:
    approved = worst_history_decisions(tables).where(_is(APPROVED))
    order = [
        F.col("approved_amount").desc(),
        F.col("application_id").asc(),
        F.col("loan_term_months").asc(),
        F.col("customer_id").asc(),
    ]
    return (
        approved.select("application_id", "customer_id", "approved_amount", "loan_term_months")
        .orderBy(*order)
        .limit(top)
    )


def review_queue(tables: LoanTables) -> DataFrame:
    """Applications needing review, safest first, with unique gap-free queue positions."""
    review = worst_history_decisions(tables).where(_is(REVIEW_REQUIRED))
    per_app = review.groupBy("application_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.max("risk_score").alias("risk_score"),
        F.min("dti_ratio").alias("dti_ratio"),
    )
    order = [
        F.col("risk_score").desc_nulls_last(),
        F.col("dti_ratio").asc_nulls_last(),
        F.col("application_id").asc(),
    ]
    queued = with_positions(per_app, order, "queue_position")
    return queued.select("queue_position", "application_id", "customer_id", "risk_score", "dti_ratio")


def rejection_reasons(tables: LoanTables) -> DataFrame:
    d = worst_history_decisions(tables).where(_is(REJECTED))
    dti = F.col("dti_ratio")
    reason = (
        F.when(F.col("risk_category") == HIGH_RISK, F.lit("high_risk"))
        .when(dti.isNull() | F.isnan(dti), F.lit("no_ratio"))
        .otherwise(F.lit("over_limit"))
    )
    return d.select("application_id", "customer_id", "risk_category", "dti_ratio", reason.alias("reason"))


def delinquency_by_credit_band(tables: LoanTables) -> DataFrame:
    """Share of customers with a serious delinquency, by band of their latest bureau score."""
    latest = latest_credit_pull(tables).select("customer_id", "credit_score")
    repayment = customer_repayment_profile(tables).select("customer_id", "delinquent_loans")
    customers = latest.join(repayment, "customer_id")
    out = customers.groupBy(credit_band("credit_score").alias("credit_band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("delinquent_loans") >= 1).alias("delinquent_customers"),
    )
    return out.withColumn("delinquency_rate", F.col("delinquent_customers") / F.col("customers"))

