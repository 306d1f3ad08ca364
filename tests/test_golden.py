"""Fifteen hand-computed applications through the whole decision pipeline."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanworks.plans import decisions as D
from loanworks.plans.lifecycle import approved_totals_by_multiplicity
from loanworks.plans.underwrite import approved_loans, approved_totals
from loanworks.policy import DEFAULT_POLICY, FIRST_TIME_POLICY, WORST_HISTORY_POLICY
from loanworks.schemas import TABLE_SCHEMAS
from loanworks.sources.tables import LoanTables

T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

# id, income, status, years, credit, debt, bankruptcies, late, expenses, asset score, history
GOLDEN = [
    (1, 80000.0, "Full-time", 5.0, 800, 8000.0, 0, 0, 2000.0, 100, [0]),
    (2, 80000.0, "Full-time", 2.0, 800, 8001.0, 0, 2, 2000.0, 100, [30]),
    (3, 60000.0, "Full-time", 1.0, 750, 0.0, 0, 3, 1000.0, 50, [0, 60, 61]),
    (4, 24000.0, "Unemployed", 0.0, 300, 0.0, 1, 5, 500.0, 0, [None]),
    (5, 60000.0, "Self-employed", 0.0, 100, 9000.0, None, None, 1000.0, 0, [-1]),
    (6, 60000.0, "Self-employed", 0.0, 100, 9600.0, 0, 0, 1000.0, 0, [31]),
    (7, 60000.0, "full-time", 10.0, 50, 0.0, 0, 0, 1000.0, 0, [0]),
    (8, 80000.0, "Full-time", 5.0, 800, 0.0, 0, 0, 1000.0, None, [31]),
    (9, 0.0, "Full-time", 5.0, 700, 0.0, 0, 0, 1000.0, 50, [0]),
    (10, -12000.0, "Full-time", 5.0, 700, 0.0, 0, 0, 1000.0, 50, [0]),
    (11, 80000.0, "Full-time", 5.0, 800, 0.0, 0, 0, 1000.0, 100, []),
    (12, 80000.0, "Full-time", 5.0, 800, 0.0, 0, 0, 1000.0, 100, [0]),
    (13, 60000.0, "Part-time", 3.0, 56, 0.0, 0, 0, 1000.0, 77, [0]),
    (14, 80000.0, "Full-time", 5.0, 100, 0.0, 0, 0, 1000.0, 0, [0]),
    (15, 60000.0, "Part-time", 3.0, 100, 0.0, 0, 0, 1000.0, 0, [0]),
]

# id, E2, E3, E4, E5, E6, E7, E8, E9, E10, E11, E12 under the default policy.
EXPECTED = [
    (1, 100, "LOW", 800.0, 100, 100, 345.0, "LOW_RISK", 0.4, "APPROVED", 0.05, 10000.0),
    (2, 70, "LOW", 800.0, 100, 80, 341.0, "LOW_RISK", 0.4000125, "REJECTED", 0.05, 0.0),
    (3, 100, "MEDIUM", 600.0, 80, 50, 302.5, "LOW_RISK", 0.2, "APPROVED", 0.05, 10000.0),
    (3, 40, "MEDIUM", 600.0, 80, 50, 302.5, "LOW_RISK", 0.2, "APPROVED", 0.05, 10000.0),
    (3, 0, "HIGH", 600.0, 80, 50, 302.5, "LOW_RISK", 0.2, "APPROVED", 0.05, 10000.0),
    (4, 0, "HIGH", 150.0, 60, 50, 130.0, "LOW_RISK", 0.25, "APPROVED", 0.05, 10000.0),
    (5, 70, "HIGH", 100.0, 60, 70, 64.0, "MEDIUM_RISK", 0.35, "REVIEW_REQUIRED", 0.07, 0.0),
    (6, 40, "HIGH", 100.0, 60, 70, 64.0, "MEDIUM_RISK", 0.36, "REJECTED", 0.07, 0.0),
    (7, 100, "HIGH", 50.0, 60, 50, 42.5, "HIGH_RISK", 0.2, "REJECTED", 0.09, 0.0),
    (8, 40, "MEDIUM", 800.0, 100, 100, None, "HIGH_RISK", 0.15, "REJECTED", 0.09, 0.0),
    (9, 100, "HIGH", 700.0, 80, 100, 295.0, "LOW_RISK", None, "REJECTED", 0.05, 0.0),
    (10, 100, "HIGH", 700.0, 80, 100, 295.0, "LOW_RISK", -1.0, "APPROVED", 0.05, 10000.0),
    (13, 100, "HIGH", 56.0, 60, 50, 59.99999999999999, "HIGH_RISK", 0.2, "REJECTED", 0.09, 0.0),
    (14, 100, "HIGH", 100.0, 100, 100, 80.0, "LOW_RISK", 0.15, "APPROVED", 0.05, 10000.0),
    (15, 100, "HIGH", 100.0, 60, 50, 60.0, "MEDIUM_RISK", 0.2, "REVIEW_REQUIRED", 0.07, 0.0),
]


@pytest.fixture(scope="module")
def golden_tables(spark) -> LoanTables:
    apps, income, credit, assets, history = [], [], [], [], []
    history_id = 1000
    for (i, inc, status, years, score, debt, bk, late, exp, asset, past) in GOLDEN:
        apps.append((i, i, 10000.0, 36, T0, T0))
        income.append((i, inc, status, years))
        credit.append((i, score, debt, bk, late, T0))
        assets.append((i, exp, None if i == 12 else 5000.0, asset))
        for days in past:
            history_id += 1
            history.append((history_id, i, days, T0))
    frames = {
        "loan_application": apps,
        "income_employment": income,
        "credit_history": credit,
        "assets_liabilities": assets,
        "loan_history": history,
    }
    return LoanTables(
        **{name: spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in frames.items()}
    )


def _rounded(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def test_default_policy_rows(golden_tables):
    d = D.decisions(golden_tables, DEFAULT_POLICY).select(
        "application_id", "past_performance_score", "credit_risk_level", "final_credit_score",
        "income_risk_score", "employment_risk_score", "risk_score", "risk_category", "dti_ratio",
        "decision", "interest_rate", "approved_amount",
    )
    got = sorted((_rounded(tuple(r)) for r in d.collect()), key=str)
    want = sorted((_rounded(r) for r in EXPECTED), key=str)
    assert got == want


def test_double_threshold_is_not_rounded(golden_tables):
    row = D.decisions(golden_tables).where(F.col("application_id") == 13).first()
    assert row["risk_score"] == 59.99999999999999
    assert row["risk_category"] == "HIGH_RISK"


@pytest.mark.parametrize(
    "policy,count,total",
    [(DEFAULT_POLICY, 7, 70000.0), (WORST_HISTORY_POLICY, 5, 50000.0), (FIRST_TIME_POLICY, 6, 60000.0)],
)
def test_approved_count_and_total(golden_tables, policy, count, total):
    row = approved_totals(approved_loans(golden_tables, policy)).first()
    assert (row["approved_count"], row["approved_total_amount"]) == (count, total)


def test_totals_by_multiplicity_match_counting_rows(golden_tables):
    row = approved_totals_by_multiplicity(golden_tables).first()
    assert (row["approved_count"], row["approved_total_amount"]) == (7, 70000.0)


def test_first_time_borrower_is_decided_only_when_asked(golden_tables):
    default_ids = {r[0] for r in D.decisions(golden_tables).select("application_id").collect()}
    first_time = D.loan_decisions_with_first_time_borrowers(golden_tables)
    row = first_time.where(F.col("application_id") == 11).first()
    assert 11 not in default_ids and 12 not in default_ids
    assert row["worst_past_performance_score"] is None and row["credit_risk_level"] == "HIGH"
    assert row["decision"] == "APPROVED"
