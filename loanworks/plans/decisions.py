"""From validated tables to scored, decided and priced applications.

The plan joins each table once. Applications join income and assets on
``application_id`` (co-partitioned, so the second join reuses the first
join's partitioning). The per-customer rows (the bureau pull, and the
per-customer history reduction when history is reduced to the worst loan)
then meet them in one join on ``customer_id``, salted for customers who
apply very often. Scores, decision, rate and amount are column expressions on
the joined row; Catalyst collapses them into one projection.

Per past loan (the default policy) an application repeats once per
loan of its customer; that join comes last and is salted because one house
account holds a large share of all loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanworks.functions import rules
from loanworks.functions.status import fold_status, near_label_expr
from loanworks.operators import validation
from loanworks.operators.history import (
    bureau_hot_customers,
    history_hot_customers,
    scored_history,
    worst_history,
)
from loanworks.operators.skew import skew_join, table_hot_keys
from loanworks.policy import DEFAULT_POLICY, WORST_HISTORY_POLICY, Policy
from loanworks.sources.tables import LoanTables

PROFILE_COLUMNS = (
    "application_id",
    "customer_id",
    "loan_amount",
    "loan_term_months",
    "submitted_at",
    "received_at",
    "annual_income",
    "employment_status",
    "years_employed",
    "credit_score",
    "total_existing_debt",
    "bankruptcies",
    "late_payments_count",
    "monthly_expenses",
    "savings_balance",
    "asset_risk_score",
)


def application_rows(tables: LoanTables) -> DataFrame:
    """Validated applications joined to validated income and asset rows on application_id.

    The second join reuses the partitioning of the first, so the three
    inputs are each shuffled once.
    """
    apps = validation.valid_loan_applications(tables)
    income = validation.valid_income_employment(tables).where(F.col("application_id").isNotNull())
    assets = validation.valid_assets_liabilities(tables)
    return apps.join(income, "application_id").join(assets, "application_id")


def applicant_hot_customers(tables: LoanTables) -> DataFrame:
    """Customers holding an outsized share of applications (a bounded set)."""
    return table_hot_keys(tables, "loan_application", "customer_id")


def attach_customer_rows(rows: DataFrame, customer_rows: DataFrame, tables: LoanTables) -> DataFrame:
    """Joins application-level rows to per-customer rows on customer_id.

    A customer who applies very often would put all of its applications in
    one task, so customers hot in the application table are salted, and so
    are customers with an outsized share of bureau rows.
    """
    return skew_join(
        customer_rows,
        rows,
        "customer_id",
        hot=applicant_hot_customers(tables),
        salt_columns=["application_id", "received_at"],
        small_hot=bureau_hot_customers(tables),
    )


def applicant_profile(tables: LoanTables, customer_rows: DataFrame | None = None) -> DataFrame:
    """Validated applications joined to validated income, assets and bureau rows.

    Inner joins: an application missing any side is absent, and every matching
    combination (copies, amended versions, restated income, second pulls) is a
    row of its own. NULL keys match nothing. ``customer_rows`` replaces the
    bureau rows with a per-customer table that carries them (and, for example,
    repayment history), so that both meet the applications in one join.
    """
    credit = validation.valid_credit_history(tables).drop("reported_at")
    customers = credit if customer_rows is None else customer_rows
    joined = attach_customer_rows(application_rows(tables), customers, tables)
    extra = [c for c in joined.columns if c not in PROFILE_COLUMNS]
    return joined.select(*PROFILE_COLUMNS, *extra)


def income_employment_scores(tables: LoanTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Income and employment factor scores of every raw income row."""
    inc = tables.income_employment
    return inc.select(
        "application_id",
        "annual_income",
        "employment_status",
        "years_employed",
        rules.income_risk_score(
            "employment_status", "years_employed", "annual_income", policy
        ).alias("income_risk_score"),
        rules.employment_risk_score("employment_status", "years_employed", policy).alias(
            "employment_risk_score"
        ),
    )


def score_profile(
    profile: DataFrame, policy: Policy = DEFAULT_POLICY, status_column: str = "employment_status"
) -> DataFrame:
    """Adds factor scores, the composite risk score and the risk category."""
    credit = F.col("credit_score")
    if policy.credit_scale is not None:
        lo, hi = policy.credit_scale
        profile = profile.withColumn("scaled_credit_score", rules.scaled_credit_score(credit, lo, hi))
        credit = F.col("scaled_credit_score")
    scored = profile.withColumns(
        {
            "income_risk_score": rules.income_risk_score(
                status_column, "years_employed", "annual_income", policy
            ),
            "employment_risk_score": rules.employment_risk_score(
                status_column, "years_employed", policy
            ),
        }
    )
    scored = scored.withColumn(
        "risk_score",
        rules.weighted_risk_score(
            credit, "income_risk_score", "employment_risk_score", "asset_risk_score", policy
        ),
    )
    return scored.withColumn("risk_category", rules.risk_category("risk_score", policy))


def application_risk_scores(tables: LoanTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return score_profile(applicant_profile(tables), policy)


def decide(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds the debt-to-income ratio, decision, rate and approved amount."""
    out = scored.withColumn(
        "dti_ratio", rules.debt_to_income("total_existing_debt", "monthly_expenses", "annual_income")
    )
    out = out.withColumn("decision", rules.loan_decision("risk_category", "dti_ratio", policy))
    return out.withColumns(
        {
            "interest_rate": rules.interest_rate("risk_category", policy),
            "approved_amount": rules.approved_amount("decision", "loan_amount"),
        }
    )


def _history_columns(out: DataFrame, perf: str, policy: Policy) -> DataFrame:
    return out.withColumn(
        "credit_risk_level", rules.credit_risk_level("credit_score", perf, policy)
    ).withColumn(
        "final_credit_score",
        rules.penalized_credit_score("credit_score", "bankruptcies", "late_payments_count"),
    )


def attach_history(scored: DataFrame, tables: LoanTables, policy: Policy) -> DataFrame:
    """Attaches repayment history to scored profile rows as the policy says."""
    how = "left" if policy.keep_first_time else "inner"
    if policy.history == "worst":
        out = scored.join(worst_history(tables), "customer_id", how)
        return _history_columns(out, "worst_past_performance_score", policy)
    history = scored_history(tables).select(
        "customer_id", "history_id", "days_past_due_max", "past_performance_score"
    )
    out = skew_join(
        scored,
        history,
        "customer_id",
        how=how,
        hot=history_hot_customers(tables),
        salt_columns=["history_id"],
        small_hot=applicant_hot_customers(tables),
        small_salt_columns=["application_id", "received_at"],
    )
    return _history_columns(out, "past_performance_score", policy)


def worst_history_customers(tables: LoanTables, policy: Policy) -> DataFrame:
    """Validated bureau rows with the worst past loan of their customer."""
    credit = validation.valid_credit_history(tables).drop("reported_at")
    return credit.join(worst_history(tables), "customer_id", "left" if policy.keep_first_time else "inner")


def decisions(
    tables: LoanTables,
    policy: Policy = DEFAULT_POLICY,
    profile: DataFrame | None = None,
    status_column: str = "employment_status",
    customers: DataFrame | None = None,
) -> DataFrame:
    """Every decision row with all derived columns, under ``policy``.

    With worst-history reduction, the reduced history (one row per customer)
    is joined to the bureau rows first, and that per-customer table meets the
    applications in a single join. ``profile`` replaces the applicant profile
    (it must then not carry history), for runs over prepared inputs.
    ``status_column`` is the column scored as the employment status.
    ``customers`` are the stored rows of ``worst_history_customers``, for runs that need them many times.
    """
    if profile is not None:
        return attach_history(decide(score_profile(profile, policy, status_column), policy), tables, policy)
    if policy.history == "worst":
        base = applicant_profile(tables, worst_history_customers(tables, policy) if customers is None else customers)
        scored = decide(score_profile(base, policy, status_column), policy)
        return _history_columns(scored, "worst_past_performance_score", policy)
    base = applicant_profile(tables)
    return attach_history(decide(score_profile(base, policy, status_column), policy), tables, policy)


LOAN_DECISION_COLUMNS = (
    "application_id",
    "customer_id",
    "history_id",
    "days_past_due_max",
    "loan_amount",
    "loan_term_months",
    "annual_income",
    "credit_score",
    "risk_score",
    "risk_category",
    "dti_ratio",
    "decision",
    "interest_rate",
    "approved_amount",
)

WORST_HISTORY_COLUMNS = (
    "application_id",
    "customer_id",
    "loan_amount",
    "loan_term_months",
    "submitted_at",
    "annual_income",
    "employment_status",
    "credit_score",
    "worst_past_performance_score",
    "risk_score",
    "risk_category",
    "dti_ratio",
    "decision",
    "interest_rate",
    "approved_amount",
)


def loan_decisions(tables: LoanTables) -> DataFrame:
    """Default policy: one decision row per applicant profile row and past loan."""
    return decisions(tables, DEFAULT_POLICY).select(*LOAN_DECISION_COLUMNS)


def loan_decisions_worst_history(tables: LoanTables) -> DataFrame:
    return decisions(tables, WORST_HISTORY_POLICY).select(*WORST_HISTORY_COLUMNS)


def loan_decisions_with_first_time_borrowers(tables: LoanTables) -> DataFrame:
    cols = list(WORST_HISTORY_COLUMNS)
    cols.insert(cols.index("worst_past_performance_score") + 1, "credit_risk_level")
    policy = WORST_HISTORY_POLICY.with_(keep_first_time=True)
    return decisions(tables, policy).select(*cols)


def loan_decisions_scaled_credit(tables: LoanTables) -> DataFrame:
    policy = WORST_HISTORY_POLICY.with_(credit_scale=(300.0, 850.0))
    return decisions(tables, policy).select(
        "application_id",
        "customer_id",
        "loan_amount",
        "credit_score",
        "scaled_credit_score",
        "risk_score",
        "risk_category",
        "dti_ratio",
        "decision",
        "interest_rate",
        "approved_amount",
    )


def loan_decisions_normalized_status(tables: LoanTables) -> DataFrame:
    """Worst-history decisions scored on the near label of the status, or else the raw value.

    The status is folded on the income rows, before any join, so rows never
    have to meet by status, where nearly all would share one value.
    """
    status = F.col("employment_status")
    label = F.coalesce(near_label_expr(fold_status(status)), status)
    labelled = tables.replace(income_employment=tables.income_employment.withColumn("status_label", label))
    return decisions(labelled, WORST_HISTORY_POLICY, status_column="status_label").select(
        "application_id",
        "employment_status",
        "status_label",
        "risk_score",
        "risk_category",
        "decision",
        "approved_amount",
    )


def expense_to_income_ratio(tables: LoanTables) -> DataFrame:
    """Expense-to-income ratio of raw income and liability rows paired on application."""
    income = tables.income_employment.select("application_id", "annual_income")
    assets = tables.assets_liabilities.select("application_id", "monthly_expenses")
    return income.join(assets, "application_id").select(
        "application_id",
        "annual_income",
        "monthly_expenses",
        rules.expense_to_income("monthly_expenses", "annual_income").alias("dti_ratio"),
    )
