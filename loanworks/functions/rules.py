"""Scoring, decision and pricing rules as native Column expressions.

Each rule is a ``when`` chain: the first matching branch wins, and a
comparison with NULL does not match, so NULL inputs fall through to later
branches. NaN compares greater than every number, as Spark defines it.
Everything stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanworks.policy import (
    APPROVED,
    DEFAULT_POLICY,
    FULL_TIME,
    HIGH_RISK,
    LOW_RISK,
    MEDIUM_RISK,
    REJECTED,
    REVIEW_REQUIRED,
    SELF_EMPLOYED,
    Policy,
)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def expense_to_income(monthly_expenses: Column | str, annual_income: Column | str) -> Column:
    """Monthly expenses over monthly income; NULL for zero income."""
    return F.try_divide(_c(monthly_expenses), _c(annual_income) / F.lit(12.0))


def past_performance_score(days_past_due_max: Column | str) -> Column:
    """Repayment score of one past loan from its worst days past due."""
    d = _c(days_past_due_max)
    return (
        F.when(d == 0, F.lit(100))
        .when(d <= 30, F.lit(70))
        .when(d <= 60, F.lit(40))
        .otherwise(F.lit(0))
    )


def credit_risk_level(
    credit_score: Column | str, performance: Column | str, policy: Policy = DEFAULT_POLICY
) -> Column:
    """LOW / MEDIUM / HIGH from the bureau score and a repayment score."""
    s, p = _c(credit_score), _c(performance)
    return (
        F.when((s >= policy.excellent_credit) & (p >= 70), F.lit("LOW"))
        .when((s >= policy.good_credit) & (p >= 40), F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def penalized_credit_score(
    credit_score: Column | str, bankruptcies: Column | str, late_payments: Column | str
) -> Column:
    """Bureau score halved after a bankruptcy, else cut by a fifth after more than two late payments."""
    s = _c(credit_score).cast("double")
    return (
        F.when(_c(bankruptcies) > 0, s * 0.5)
        .when(_c(late_payments) > 2, s * 0.8)
        .otherwise(s)
    )


def income_risk_score(
    status: Column | str,
    years_employed: Column | str,
    annual_income: Column | str,
    policy: Policy = DEFAULT_POLICY,
) -> Column:
    """Income factor: 100 for a tenured full-time earner at the preferred income, 80 tenured, else 60."""
    st, yrs, inc = _c(status), _c(years_employed), _c(annual_income)
    tenured_full_time = (st == FULL_TIME) & (yrs >= policy.min_employment_years)
    return (
        F.when(tenured_full_time & (inc >= policy.preferred_income), F.lit(100))
        .when(tenured_full_time, F.lit(80))
        .otherwise(F.lit(60))
    )


def employment_risk_score(
    status: Column | str, years_employed: Column | str, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Employment factor from the exact status text and tenure."""
    st, yrs = _c(status), _c(years_employed)
    return (
        F.when((st == FULL_TIME) & (yrs >= policy.senior_employment_years), F.lit(100))
        .when((st == FULL_TIME) & (yrs >= policy.established_employment_years), F.lit(80))
        .when(st == SELF_EMPLOYED, F.lit(70))
        .otherwise(F.lit(50))
    )


def scaled_credit_score(credit_score: Column | str, lo: float, hi: float) -> Column:
    """Bureau score mapped linearly from [lo, hi] to [0, 100] and clamped; NULL stays NULL."""
    s = _c(credit_score)
    scaled = (s.cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(100.0)
    return F.when(s.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(scaled, F.lit(0.0)), F.lit(100.0))
    )


def weighted_risk_score(
    credit_score: Column | str,
    income_score: Column | str,
    employment_score: Column | str,
    asset_score: Column | str,
    policy: Policy = DEFAULT_POLICY,
) -> Column:
    """Composite score in doubles, summed left to right; NULL if any term is NULL."""
    return (
        _c(credit_score) * F.lit(policy.credit_weight)
        + _c(income_score) * F.lit(policy.income_weight)
        + _c(employment_score) * F.lit(policy.employment_weight)
        + _c(asset_score) * F.lit(policy.assets_weight)
    )


def risk_category(risk_score: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    r = _c(risk_score)
    return (
        F.when(r >= policy.low_risk_min, F.lit(LOW_RISK))
        .when(r >= policy.medium_risk_min, F.lit(MEDIUM_RISK))
        .otherwise(F.lit(HIGH_RISK))
    )


def debt_to_income(
    total_existing_debt: Column | str, monthly_expenses: Column | str, annual_income: Column | str
) -> Column:
    """(existing debt + a year of expenses) / annual income; NULL for zero income."""
    return F.try_divide(
        _c(total_existing_debt) + _c(monthly_expenses) * F.lit(12.0), _c(annual_income)
    )


def loan_decision(
    category: Column | str, dti_ratio: Column | str, policy: Policy = DEFAULT_POLICY
) -> Column:
    cat, dti = _c(category), _c(dti_ratio)
    return (
        F.when((cat == LOW_RISK) & (dti <= policy.approve_dti_max), F.lit(APPROVED))
        .when((cat == MEDIUM_RISK) & (dti <= policy.review_dti_max), F.lit(REVIEW_REQUIRED))
        .otherwise(F.lit(REJECTED))
    )


def interest_rate(category: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    cat = _c(category)
    return (
        F.when(cat == LOW_RISK, F.lit(policy.low_risk_rate))
        .when(cat == MEDIUM_RISK, F.lit(policy.medium_risk_rate))
        .otherwise(F.lit(policy.high_risk_rate))
    )


def approved_amount(decision: Column | str, loan_amount: Column | str) -> Column:
    return F.when(_c(decision) == APPROVED, _c(loan_amount)).otherwise(F.lit(0.0))


def outcome_rank(decision: Column | str) -> Column:
    """Orders outcomes so that max() picks APPROVED over REVIEW_REQUIRED over REJECTED."""
    d = _c(decision)
    return (
        F.when(d == APPROVED, F.lit(3))
        .when(d == REVIEW_REQUIRED, F.lit(2))
        .when(d == REJECTED, F.lit(1))
    )


def outcome_label(rank: Column | str, none_label: str | None = None) -> Column:
    """Inverse of ``outcome_rank``; a missing rank gives ``none_label``."""
    r = _c(rank)
    return (
        F.when(r == 3, F.lit(APPROVED))
        .when(r == 2, F.lit(REVIEW_REQUIRED))
        .when(r == 1, F.lit(REJECTED))
        .otherwise(F.lit(none_label))
    )
