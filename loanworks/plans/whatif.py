"""What-if analyses of the policy: other DTI limits and a rescaled bureau score.

Threshold sweeps never copy rows once per candidate limit. Each decision row
is assigned the smallest candidate limit that would approve it, the rows are
counted per limit (a map-side combined aggregate with at most one group per
candidate), and a running sum over those few groups gives the approvals under
every limit at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanworks.functions import rules
from loanworks.functions.money import money_exact, money_round
from loanworks.plans.decisions import decisions
from loanworks.policy import LOW_RISK, WORST_HISTORY_POLICY
from loanworks.sources.tables import LoanTables


def smallest_passing_step(dti: Column, scale: int, lo: int, hi: int) -> Column:
    """Smallest integer k in [lo, hi] with ``dti <= k / scale`` (in doubles), else NULL.

    NULL and NaN ratios get NULL. The candidate is found with ``ceil`` and
    then checked against the exact double comparison, one step either way.
    """
    def limit(k: Column) -> Column:
        return k.cast("double") / F.lit(float(scale))

    valid = dti.isNotNull() & ~F.isnan(dti)
    k0 = F.ceil(dti * F.lit(float(scale)))
    k = (
        F.when(dti <= limit(k0 - 1), k0 - 1)
        .when(dti <= limit(k0), k0)
        .otherwise(k0 + 1)
    )
    return (
        F.when(~valid, F.lit(None))
        .when(dti <= limit(F.lit(lo)), F.lit(lo))
        .when(dti > limit(F.lit(hi)), F.lit(None))
        .otherwise(k)
        .cast("int")
    )


def _approvable_step(d: DataFrame, scale: int, lo: int, hi: int) -> Column:
    return F.when(
        F.col("risk_category") == LOW_RISK, smallest_passing_step(F.col("dti_ratio"), scale, lo, hi)
    )


def policy_threshold_sweep(
    spark: SparkSession, tables: LoanTables, lo: int = 30, hi: int = 50, scale: int = 100
) -> DataFrame:
    """Approved rows and money for each DTI limit k / scale, k = lo..hi."""
    d = decisions(tables, WORST_HISTORY_POLICY)
    per_step = (
        d.select(_approvable_step(d, scale, lo, hi).alias("_k"), money_exact("loan_amount").alias("_amt"))
        .where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_amt").alias("_amt"))
    )
    # A fixed list of hi - lo + 1 candidate limits.
    steps = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("_k"))
    grid = steps.join(F.broadcast(per_step), "_k", "left")
    upto = Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.select(
        (F.col("_k").cast("double") / F.lit(float(scale))).alias("dti_limit"),
        F.coalesce(F.sum("_n").over(upto), F.lit(0)).cast("bigint").alias("approved_rows"),
        money_round(F.sum("_amt").over(upto)).alias("approved_amount"),
    )


def dti_limit_for_target_rate(
    tables: LoanTables, target_share: float = 0.5, scale: int = 1000, max_step: int = 1000
) -> DataFrame:
    """Tightest limit k / scale (k = 0..max_step) approving at least ``target_share`` of rows."""
    d = decisions(tables, WORST_HISTORY_POLICY)
    per_step = d.groupBy(_approvable_step(d, scale, 0, max_step).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    # At most max_step + 2 groups remain; the windows below run over those only.
    everything = Window.partitionBy(F.lit(1))
    upto = Window.orderBy(F.col("_k").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = per_step.select(
        "_k",
        F.sum("_n").over(everything).alias("_total"),
        F.sum("_n").over(upto).alias("_cum"),
    )
    qualifies = F.col("_k").isNotNull() & (
        F.try_divide(F.col("_cum"), F.col("_total")) >= F.lit(target_share)
    )
    # The running count never falls as k grows, so the smallest qualifying k
    # carries the smallest qualifying running count.
    best = cum.agg(
        F.min(F.when(qualifies, F.col("_k"))).alias("_k"),
        F.min(F.when(qualifies, F.col("_cum"))).alias("_cum"),
        F.max("_total").alias("_total"),
    )
    return best.select(
        F.lit(float(target_share)).alias("target_share"),
        (F.col("_k").cast("double") / F.lit(float(scale))).alias("dti_limit"),
        F.coalesce(F.col("_cum"), F.lit(0)).cast("bigint").alias("approved_rows"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("decision_rows"),
    )


def policy_decision_diff(tables: LoanTables, lo: float = 300.0, hi: float = 850.0) -> DataFrame:
    """Applications whose outcome changes when the bureau score is rescaled to 0-100.

    Both policies decide the same rows, so both decisions are columns of one
    frame and a single aggregate per application compares them.
    """
    policy = WORST_HISTORY_POLICY
    d = decisions(tables, policy)
    scaled_score = rules.weighted_risk_score(
        rules.scaled_credit_score("credit_score", lo, hi),
        "income_risk_score",
        "employment_risk_score",
        "asset_risk_score",
        policy,
    )
    scaled_decision = rules.loan_decision(rules.risk_category(scaled_score, policy), "dti_ratio", policy)
    both = d.select(
        "application_id",
        rules.outcome_rank("decision").alias("_current"),
        rules.outcome_rank(scaled_decision).alias("_scaled"),
    )
    per_app = both.groupBy("application_id").agg(
        F.max("_current").alias("_current"), F.max("_scaled").alias("_scaled")
    )
    return per_app.where(F.col("_current") != F.col("_scaled")).select(
        "application_id",
        rules.outcome_label("_current").alias("current_outcome"),
        rules.outcome_label("_scaled").alias("scaled_outcome"),
    )



SWITCH_COLUMNS = ("worst_history", "with_first_time", "scaled_credit", "scaled_with_first_time")


def policy_switch_matrix(tables: LoanTables, lo: float = 300.0, hi: float = 850.0) -> DataFrame:
    """Each profiled application's outcome under the four combinations of two policy switches.

    All combinations use worst-history reduction. ``with_first_time`` also
    decides applicants without past loans, and ``scaled_credit`` rescales the
    bureau score to 0-100 before weighting. Every combination decides a subset
    of the rows of one frame (the applicant profile left-joined to the reduced
    history), so all four outcomes come from one aggregate per application.
    An outcome is APPROVED if any row is, else REVIEW_REQUIRED if any row is,
    else REJECTED, and NONE when the combination gives the application no row.
    """
    policy = WORST_HISTORY_POLICY.with_(keep_first_time=True)
    d = decisions(tables, policy)
    scaled_score = rules.weighted_risk_score(
        rules.scaled_credit_score("credit_score", lo, hi),
        "income_risk_score",
        "employment_risk_score",
        "asset_risk_score",
        policy,
    )
    scaled_decision = rules.loan_decision(rules.risk_category(scaled_score, policy), "dti_ratio", policy)
    has_history = F.col("worst_past_performance_score").isNotNull()
    current, scaled = rules.outcome_rank("decision"), rules.outcome_rank(scaled_decision)
    per_app = d.groupBy("application_id").agg(
        F.max(F.when(has_history, current)).alias("worst_history"),
        F.max(current).alias("with_first_time"),
        F.max(F.when(has_history, scaled)).alias("scaled_credit"),
        F.max(scaled).alias("scaled_with_first_time"),
    )
    return per_app.select(
        "application_id", *[rules.outcome_label(c, "NONE").alias(c) for c in SWITCH_COLUMNS]
    )
