"""Approximate counts and quantiles, and a repeatable per-outcome sample.

Sketch aggregates (HyperLogLog++ for distinct counts, the
Greenwald-Khanna-style summary behind ``percentile_approx``) merge partial
sketches map-side, so their cost and memory per group stay fixed however many
rows a group holds. The sample uses a hash of the seed and key as its random
number, which makes it repeatable and independent of partitioning, and keeps
the k smallest per stratum with a ranking filter that Spark evaluates as a
partial top-k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanworks.functions.timeparts import minutes_between, utc_date, utc_month
from loanworks.operators.versions import current_applications
from loanworks.plans.decisions import decisions
from loanworks.policy import WORST_HISTORY_POLICY
from loanworks.sources.tables import LoanTables

LOAN_AMOUNT_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
DTI_PROBABILITIES = (0.1, 0.5, 0.9)
LATENCY_PROBABILITIES = (0.5, 0.9, 0.99)
# Rank error of percentile_approx is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 20000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _quantile_rows(grouped_values: DataFrame, keys: list[str], value: str, probs) -> DataFrame:
    """Approximate quantiles of ``value`` per ``keys`` group, one row per probability."""
    arr = F.percentile_approx(F.col(value), list(probs), QUANTILE_ACCURACY)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), arr.alias("v"))
    agg = grouped_values.groupBy(*keys).agg(pairs.alias("_pairs")) if keys else grouped_values.agg(
        pairs.alias("_pairs")
    )
    return agg.select(*keys, F.explode("_pairs").alias("_pv")).select(
        *keys, F.col("_pv.p").alias("probability"), F.col("_pv.v").alias(value)
    )


def approx_distinct_customers_by_day(tables: LoanTables) -> DataFrame:
    apps = tables.loan_application
    return apps.groupBy(utc_date("submitted_at").alias("submitted_date")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers")
    )


def approx_loan_amount_quantiles(tables: LoanTables) -> DataFrame:
    values = current_applications(tables).select("loan_amount").where(
        F.col("loan_amount").isNotNull()
    )
    return _quantile_rows(values, [], "loan_amount", LOAN_AMOUNT_PROBABILITIES)


def dti_quantiles_by_risk_category(tables: LoanTables) -> DataFrame:
    d = decisions(tables, WORST_HISTORY_POLICY)
    dti = F.col("dti_ratio")
    values = d.select("risk_category", "dti_ratio").where(dti.isNotNull() & ~F.isnan(dti))
    return _quantile_rows(values, ["risk_category"], "dti_ratio", DTI_PROBABILITIES)


def arrival_latency_percentiles(tables: LoanTables) -> DataFrame:
    versions = tables.loan_application.select(
        "application_id", "submitted_at", "received_at"
    ).dropDuplicates(["application_id", "received_at"])
    latencies = versions.select(
        utc_month("submitted_at").alias("submitted_month"),
        minutes_between("submitted_at", "received_at").alias("latency_minutes"),
    )
    return _quantile_rows(latencies, ["submitted_month"], "latency_minutes", LATENCY_PROBABILITIES)


def manual_review_sample(tables: LoanTables, seed: int = 20250101, k: int = 100) -> DataFrame:
    """Up to ``k`` distinct applications per decision, uniformly chosen and repeatable."""
    pairs = decisions(tables, WORST_HISTORY_POLICY).select("decision", "application_id").distinct()
    draw = F.xxhash64(F.lit(seed), F.col("decision"), F.col("application_id"))
    w = Window.partitionBy("decision").orderBy(draw, F.col("application_id"))
    return (
        pairs.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .select("decision", "application_id")
    )
