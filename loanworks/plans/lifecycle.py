"""Applications through their life: versions, stages, losses and reconciliations.

Counts over the per-past-loan decision rows never build those rows. A
default-policy decision does not depend on which past loan it is paired
with, so each worst-history decision row stands for ``history_rows`` identical
decisions (its customer's number of history rows). Row counts and money
totals are sums weighted by that multiplicity, which removes the skewed
expansion of the house account from every count and total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanworks.functions import rules
from loanworks.functions.money import money_exact, money_round
from loanworks.functions.timeparts import utc_month
from loanworks.operators import validation
from loanworks.operators.skew import hot_keys, skew_join
from loanworks.operators.versions import current_applications, latest_credit_pull
from loanworks.plans.decisions import applicant_hot_customers, decisions
from loanworks.policy import APPROVED, WORST_HISTORY_POLICY
from loanworks.sources.tables import LoanTables


def weighted_decisions(tables: LoanTables) -> DataFrame:
    """Worst-history decisions with ``history_rows``: how many per-loan rows each stands for."""
    return decisions(tables, WORST_HISTORY_POLICY)


def approved_totals_by_multiplicity(tables: LoanTables) -> DataFrame:
    """Approved row count and total of the per-past-loan run, without building its rows.

    Equal to counting and summing the default-policy approved rows.
    """
    d = weighted_decisions(tables).where(F.col("decision") == APPROVED)
    exact = money_exact("approved_amount") * F.col("history_rows")
    return d.agg(
        F.coalesce(F.sum("history_rows"), F.lit(0)).cast("bigint").alias("approved_count"),
        money_round(F.sum(exact)).alias("approved_total_amount"),
    )


def clean_decisions(tables: LoanTables) -> DataFrame:
    """Worst-history decisions on current data only, with all their columns.

    The latest version of each application, the latest bureau pull of each
    customer, and income and asset rows with exact copies removed. A current
    version lacking a required field gets no row; older versions are not used.
    """
    current = current_applications(tables).drop("version_count")
    latest = latest_credit_pull(tables).drop("pull_count")
    cleaned = tables.replace(
        loan_application=current,
        credit_history=latest,
        income_employment=tables.income_employment.distinct(),
        assets_liabilities=tables.assets_liabilities.distinct(),
    )
    # Hot applicants are counted on the stored rows, which costs no version
    # reduction. A customer has one latest pull, so none is hot there.
    applicants = hot_keys(tables.loan_application, "customer_id")
    cleaned = cleaned.with_hot_sets(
        {
            ("loan_application", "customer_id"): applicants,
            ("credit_history", "customer_id"): applicants.where("false"),
        }
    )
    return decisions(cleaned, WORST_HISTORY_POLICY)


def clean_application_decisions(tables: LoanTables) -> DataFrame:
    """What the policy says about the current version of each application."""
    return clean_decisions(tables).select(
        "application_id",
        "customer_id",
        "received_at",
        "loan_amount",
        "annual_income",
        "credit_score",
        "risk_score",
        "risk_category",
        "dti_ratio",
        "decision",
        "interest_rate",
        "approved_amount",
    )


def amendment_decision_changes(tables: LoanTables) -> DataFrame:
    """First and latest version of each amended application, decided and compared.

    Only the applications with more than one version are decided.
    """
    versions = tables.loan_application.groupBy("application_id", "received_at").agg(
        F.max("loan_amount").alias("loan_amount")
    )
    amended = versions.groupBy("application_id").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    rows = tables.loan_application.join(amended, "application_id", "left_semi")
    outcomes = (
        decisions(tables.replace(loan_application=rows), WORST_HISTORY_POLICY)
        .groupBy("application_id", "received_at")
        .agg(F.max(rules.outcome_rank("decision")).alias("_rank"))
    )
    decided = versions.join(outcomes, ["application_id", "received_at"], "left")
    per_app = decided.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("loan_amount", "received_at").alias("first_amount"),
        F.max_by("loan_amount", "received_at").alias("last_amount"),
        F.min_by("_rank", "received_at").alias("_first"),
        F.max_by("_rank", "received_at").alias("_last"),
    )
    first = rules.outcome_label("_first", "NONE")
    last = rules.outcome_label("_last", "NONE")
    return per_app.where(F.col("_versions") >= 2).select(
        "application_id",
        "first_received_at",
        "last_received_at",
        "first_amount",
        "last_amount",
        first.alias("first_outcome"),
        last.alias("last_outcome"),
        (first != last).alias("changed"),
    )


def profile_outcomes(tables: LoanTables) -> DataFrame:
    """Applicant profile rows with their worst-history decision, if their customer has history.

    One left join to the per-customer history reduction: ``history_rows`` is
    NULL for customers without past loans, whose rows get no decision.
    """
    return decisions(tables, WORST_HISTORY_POLICY.with_(keep_first_time=True))


def application_funnel(tables: LoanTables) -> DataFrame:
    """Distinct applications per submission month at each stage of the run.

    Stages nest (every profiled application version is valid, and so on), so
    each (month, application) keeps the furthest stage it reached, and the
    month counts are conditional counts over those pairs. Raw and valid come
    from one scan of the applications; profiled, decided and approved from one
    profile joined to the per-customer history reduction. An application has
    a per-loan decision exactly when its customer has history, with the same
    outcome as its worst-history decision.
    """
    month = utc_month("submitted_at").alias("submitted_month")
    valid = reduce(
        lambda a, b: a & b,
        [F.col(c).isNotNull() for c in ("application_id", "customer_id", "loan_amount", "loan_term_months")],
    )
    received = tables.loan_application.select(
        month, "application_id", F.when(valid, F.lit(1)).otherwise(F.lit(0)).alias("_level")
    )
    has_history = F.col("history_rows").isNotNull()
    level = (
        F.when(has_history & (F.col("decision") == APPROVED), F.lit(4))
        .when(has_history, F.lit(3))
        .otherwise(F.lit(2))
    )
    profiled = profile_outcomes(tables).select(month, "application_id", level.alias("_level"))
    furthest = received.unionByName(profiled).groupBy("submitted_month", "application_id").agg(
        F.max("_level").alias("_level")
    )
    lvl = F.col("_level")
    return furthest.groupBy("submitted_month").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(lvl >= 1).alias("valid"),
        F.count_if(lvl >= 2).alias("profiled"),
        F.count_if(lvl >= 3).alias("decided"),
        F.count_if(lvl >= 4).alias("approved"),
    )


def stage_row_reconciliation(tables: LoanTables) -> DataFrame:
    """Row counts at each stage, from raw tables to approved rows.

    Raw and valid counts of a table come from one scan; profile, decision and
    approved counts from one profile joined to the per-customer history
    reduction, where each row stands for ``history_rows`` per-loan rows.
    """
    frames = dict(tables.items())
    parts = []
    for name, df in frames.items():
        fields = validation.REQUIRED_FIELDS.get(name)
        counts = [F.count(F.lit(1)).alias("raw")]
        if fields:
            all_present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fields])
            counts.append(F.count_if(all_present).alias("valid"))
        agg = df.agg(*counts)
        entries = [F.struct(F.lit(f"raw:{name}").alias("stage"), F.col("raw").alias("row_count"))]
        if fields:
            entries.append(F.struct(F.lit(f"valid:{name}").alias("stage"), F.col("valid").alias("row_count")))
        parts.append(agg.select(F.explode(F.array(*entries)).alias("s")).select("s.stage", "s.row_count"))
    rows = F.coalesce(F.col("history_rows"), F.lit(0))
    staged = profile_outcomes(tables).agg(
        F.count(F.lit(1)).alias("profile"),
        F.sum(rows).alias("decisions"),
        F.sum(F.when(F.col("decision") == APPROVED, rows).otherwise(F.lit(0))).alias("approved"),
    )
    parts.append(
        staged.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("row_count"))
                        for stage in ("profile", "decisions", "approved")
                    ]
                )
            ).alias("s")
        ).select("s.stage", "s.row_count")
    )
    out = reduce(DataFrame.unionByName, parts)
    return out.select("stage", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def unmatched_applications(tables: LoanTables) -> DataFrame:
    """Applications with no decision row, with the first reason that stops them.

    Every join here is against a distinct key set (one row per application or
    customer), so no join multiplies rows. Customers with very many
    applications are split.
    """
    all_apps = tables.loan_application.select("application_id").distinct()
    valid_versions = (
        validation.valid_loan_applications(tables).select("application_id", "customer_id").distinct()
    )
    income_ids = (
        validation.valid_income_employment(tables)
        .select("application_id")
        .distinct()
        .withColumn("_income", F.lit(True))
    )
    asset_ids = (
        validation.valid_assets_liabilities(tables)
        .select("application_id")
        .distinct()
        .withColumn("_assets", F.lit(True))
    )
    credit_customers = (
        validation.valid_credit_history(tables)
        .select("customer_id")
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )
    history_customers = (
        tables.loan_history.select("customer_id")
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .withColumn("_history", F.lit(True))
    )
    with_credit = skew_join(
        credit_customers.join(history_customers, "customer_id", "left"),
        valid_versions,
        "customer_id",
        hot=applicant_hot_customers(tables),
        salt_columns=["application_id"],
    )
    per_app = with_credit.groupBy("application_id").agg(
        F.lit(True).alias("_credit"), F.max("_history").alias("_history")
    )
    valid_ids = valid_versions.select("application_id").distinct().withColumn("_valid", F.lit(True))
    status = (
        all_apps.join(valid_ids, "application_id", "left")
        .join(per_app, "application_id", "left")
        .join(income_ids, "application_id", "left")
        .join(asset_ids, "application_id", "left")
    )

    def missing(c: str):
        return ~F.coalesce(F.col(c), F.lit(False))

    reason = (
        F.when(missing("_valid"), F.lit("invalid_application"))
        .when(missing("_income"), F.lit("no_income"))
        .when(missing("_assets"), F.lit("no_assets"))
        .when(missing("_credit"), F.lit("no_credit"))
        .when(missing("_history"), F.lit("no_history"))
    )
    return status.select("application_id", reason.alias("reason")).where(F.col("reason").isNotNull())
