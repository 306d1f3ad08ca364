"""Repayment history: per-loan scores, per-customer rollups and trends.

The history table is the largest input and one house account holds a large
share of its rows. Per-customer rollups are algebraic (count, min, max, sums),
so Spark combines them map-side before the shuffle and the hot customer never
reaches a reducer as more than one partial row per map task. Distinct loan
counts first collapse exact copies on (customer_id, history_id), which is
shuffled on both columns and so spreads the hot customer too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanworks.functions import rules
from loanworks.functions.timeparts import utc_month
from loanworks.operators.skew import skew_join, table_hot_keys
from loanworks.policy import DEFAULT_POLICY, Policy
from loanworks.sources.tables import LoanTables

SERIOUS_DELINQUENCY_DAYS = 60


def scored_history(tables: LoanTables) -> DataFrame:
    """History rows with a known customer and the past-performance score of each loan."""
    return tables.loan_history.where(F.col("customer_id").isNotNull()).withColumn(
        "past_performance_score", rules.past_performance_score("days_past_due_max")
    )


def history_hot_customers(tables: LoanTables) -> DataFrame:
    """Customers holding an outsized share of past loans (bounded set, see ``skew``)."""
    return table_hot_keys(tables, "loan_history", "customer_id")


def bureau_hot_customers(tables: LoanTables) -> DataFrame:
    """Customers holding an outsized share of bureau rows (bounded set, see ``skew``)."""
    return table_hot_keys(tables, "credit_history", "customer_id")


def worst_history(tables: LoanTables) -> DataFrame:
    """One row per customer: the worst (lowest) past-performance score of its loans,
    and ``history_rows``, the number of history rows (copies included).

    ``history_rows`` is how often a per-past-loan join repeats the customer's
    applications, so totals over that join can be computed from this table
    without building the repeated rows.
    """
    return (
        scored_history(tables)
        .groupBy("customer_id")
        .agg(
            F.min("past_performance_score").cast("int").alias("worst_past_performance_score"),
            F.count(F.lit(1)).alias("history_rows"),
        )
    )


def credit_history_assessment(tables: LoanTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each raw bureau row paired with each past loan of the customer, scored.

    The house account pairs with its many loans, so the pairing is a skew join
    that splits hot customers' loans over salt buckets.
    """
    credit = tables.credit_history.select("customer_id", "credit_score")
    history = scored_history(tables).select(
        "customer_id", "history_id", "days_past_due_max", "past_performance_score"
    )
    paired = skew_join(
        credit,
        history,
        "customer_id",
        hot=history_hot_customers(tables),
        salt_columns=["history_id"],
        small_hot=bureau_hot_customers(tables),
    )
    return paired.select(
        "customer_id",
        "history_id",
        "credit_score",
        "days_past_due_max",
        "past_performance_score",
        rules.credit_risk_level("credit_score", "past_performance_score", policy).alias(
            "credit_risk_level"
        ),
    )


def penalized_credit_score(tables: LoanTables) -> DataFrame:
    c = tables.credit_history
    return c.select(
        "customer_id",
        "reported_at",
        "credit_score",
        "bankruptcies",
        "late_payments_count",
        rules.penalized_credit_score("credit_score", "bankruptcies", "late_payments_count").alias(
            "final_credit_score"
        ),
    )


def _distinct_loans(tables: LoanTables, keep_null_customers: bool) -> DataFrame:
    """One row per (customer_id, history_id): exact copies collapse to one loan."""
    h = tables.loan_history
    if not keep_null_customers:
        h = h.where(F.col("customer_id").isNotNull())
    # Copies share every column, so any representative value per key will do.
    return h.groupBy("customer_id", "history_id").agg(
        F.max("days_past_due_max").alias("days_past_due_max"),
        F.max("reported_at").alias("reported_at"),
    )


def customer_repayment_profile(tables: LoanTables) -> DataFrame:
    loans = _distinct_loans(tables, keep_null_customers=False)
    d = F.col("days_past_due_max")
    return loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("past_loans"),
        F.max(d).cast("int").alias("worst_days_past_due"),
        F.count_if(d > SERIOUS_DELINQUENCY_DAYS).alias("delinquent_loans"),
        F.count_if(d.isNull() | (d == -1)).alias("unreported_loans"),
        F.min(rules.past_performance_score(d)).cast("int").alias("worst_past_performance_score"),
    )


def monthly_delinquency_trend(tables: LoanTables) -> DataFrame:
    """Delinquency of distinct past loans by report month, all customers included."""
    loans = tables.loan_history.groupBy("history_id").agg(
        F.max("days_past_due_max").alias("days_past_due_max"),
        F.max("reported_at").alias("reported_at"),
    )
    d = F.col("days_past_due_max")
    out = loans.groupBy(utc_month("reported_at").alias("report_month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(d > SERIOUS_DELINQUENCY_DAYS).alias("delinquent_loans"),
        F.count_if(d.isNull() | (d == -1)).alias("unreported_loans"),
    )
    return out.withColumn("delinquency_rate", F.col("delinquent_loans") / F.col("loans"))


def top_history_customers(tables: LoanTables, top: int = 20) -> DataFrame:
    """The customers with the most distinct past loans and their share of all loans.

    The top-k is a distributed ``TakeOrderedAndProject``: each partition keeps
    its own best ``top`` rows and only those meet in the final merge.
    """
    loans = _distinct_loans(tables, keep_null_customers=False)
    per_customer = loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("past_loans"))
    total = per_customer.agg(F.sum("past_loans")).scalar()
    best = per_customer.orderBy(F.col("past_loans").desc(), F.col("customer_id").asc()).limit(top)
    ranked = best.select(
        "customer_id",
        "past_loans",
        (F.col("past_loans") / total).alias("share_of_loans"),
    )
    # ``top`` rows at most: numbering them in one partition is bounded work.
    w = Window.orderBy(F.col("past_loans").desc(), F.col("customer_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "past_loans",
        "share_of_loans",
    )
