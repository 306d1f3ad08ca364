"""Each scoring rule at, just below and just above its thresholds, and with NULL or NaN."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loanworks.functions import rules
from loanworks.functions.timeparts import hours_between, utc_date, utc_month
from loanworks.plans.whatif import smallest_passing_step


def evaluate(spark, schema: str, rows: list[tuple], expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_past_performance_score(spark):
    days = [None, -1, 0, 1, 30, 31, 60, 61]
    got = evaluate(spark, "d int", [(d,) for d in days], rules.past_performance_score("d"))
    assert got == [0, 70, 100, 70, 70, 40, 40, 0]


def test_credit_risk_level(spark):
    rows = [(800, 70), (800, 69), (799, 70), (750, 40), (749, 40), (750, 39), (None, 100), (900, None)]
    got = evaluate(spark, "s int, p int", rows, rules.credit_risk_level("s", "p"))
    assert got == ["LOW", "MEDIUM", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "HIGH", "HIGH"]


def test_penalized_credit_score_does_not_stack(spark):
    rows = [(b, late) for b in (None, 0, 1) for late in (None, 2, 3)] + [(None, None)]
    scores = [(700, b, late) for b, late in rows]
    got = evaluate(
        spark, "s int, b int, l int", scores, rules.penalized_credit_score("s", "b", "l")
    )
    expected = []
    for b, late in rows:
        if b is not None and b > 0:
            expected.append(350.0)
        elif late is not None and late > 2:
            expected.append(560.0)
        else:
            expected.append(700.0)
    assert got == expected
    assert evaluate(spark, "s int, b int, l int", [(None, 1, 5)], rules.penalized_credit_score("s", "b", "l")) == [None]


@pytest.mark.parametrize(
    "status,years,income,expected",
    [
        ("Full-time", 1.0, 80000.0, 100),
        ("Full-time", 1.0, 79999.99, 80),
        ("Full-time", 0.99, 80000.0, 60),
        ("Full-time", 1.0, float("nan"), 100),
        ("Full-time", 1.0, None, 80),
        ("Full-time", None, 90000.0, 60),
        ("full-time", 5.0, 90000.0, 60),
        ("", 5.0, 90000.0, 60),
        (None, 5.0, 90000.0, 60),
        ("Self-employed", 5.0, 90000.0, 60),
    ],
)
def test_income_risk_score(spark, status, years, income, expected):
    got = evaluate(
        spark, "st string, y double, i double", [(status, years, income)],
        rules.income_risk_score("st", "y", "i"),
    )
    assert got == [expected]


@pytest.mark.parametrize(
    "status,years,expected",
    [
        ("Full-time", 5.0, 100),
        ("Full-time", 4.99, 80),
        ("Full-time", 2.0, 80),
        ("Full-time", 1.99, 50),
        ("Full-time", None, 50),
        ("Self-employed", 0.0, 70),
        ("Self-employed", None, 70),
        ("Part-time", 10.0, 50),
        ("full-time", 10.0, 50),
        (None, 10.0, 50),
    ],
)
def test_employment_risk_score(spark, status, years, expected):
    got = evaluate(spark, "st string, y double", [(status, years)], rules.employment_risk_score("st", "y"))
    assert got == [expected]


def test_weighted_risk_score_keeps_doubles_and_nulls(spark):
    rows = [(56, 60, 50, 77), (100, 100, 100, 0), (100, 60, 50, 0), (800, 100, 100, None), (None, 60, 50, 0)]
    got = evaluate(
        spark, "c int, i int, e int, a int", rows, rules.weighted_risk_score("c", "i", "e", "a")
    )
    assert got[0] == 56 * 0.35 + 60 * 0.25 + 50 * 0.20 + 77 * 0.20
    assert got[0] < 60
    assert got[1] == 80.0 and got[2] == 60.0
    assert got[3] is None and got[4] is None


def test_risk_category(spark):
    scores = [None, 59.99, 60.0, 79.99, 80.0, 59.99999999999999]
    got = evaluate(spark, "r double", [(s,) for s in scores], rules.risk_category("r"))
    assert got == ["HIGH_RISK", "HIGH_RISK", "MEDIUM_RISK", "MEDIUM_RISK", "LOW_RISK", "HIGH_RISK"]


def test_debt_to_income(spark):
    rows = [(8000.0, 2000.0, 80000.0), (0.0, 1000.0, 0.0), (0.0, 1000.0, -12000.0), (0.0, 1000.0, float("nan")), (None, 1.0, 1.0)]
    got = evaluate(spark, "d double, e double, i double", rows, rules.debt_to_income("d", "e", "i"))
    assert got[0] == 0.4
    assert got[1] is None
    assert got[2] == -1.0
    assert math.isnan(got[3])
    assert got[4] is None


@pytest.mark.parametrize("category", ["LOW_RISK", "MEDIUM_RISK", "HIGH_RISK"])
def test_decision_rate_and_amount(spark, category):
    ratios = [None, float("nan"), 0.35, 0.3501, 0.40, 0.4001, -1.0]
    rows = [(category, r, 10000.0) for r in ratios]
    df = spark.createDataFrame(rows, "c string, r double, amt double")
    out = df.select(
        rules.loan_decision("c", "r").alias("d"),
        rules.interest_rate("c").alias("rate"),
    ).withColumn("amt", rules.approved_amount("d", F.lit(10000.0))).collect()
    decisions = [r["d"] for r in out]
    if category == "LOW_RISK":
        assert decisions == ["REJECTED", "REJECTED", "APPROVED", "APPROVED", "APPROVED", "REJECTED", "APPROVED"]
    elif category == "MEDIUM_RISK":
        assert decisions == ["REJECTED", "REJECTED", "REVIEW_REQUIRED", "REJECTED", "REJECTED", "REJECTED", "REVIEW_REQUIRED"]
    else:
        assert set(decisions) == {"REJECTED"}
    rate = {"LOW_RISK": 0.05, "MEDIUM_RISK": 0.07, "HIGH_RISK": 0.09}[category]
    assert all(r["rate"] == rate for r in out)
    assert all(r["amt"] == (10000.0 if r["d"] == "APPROVED" else 0.0) for r in out)


def test_expense_to_income(spark):
    rows = [(1000.0, 120000.0), (1000.0, 0.0), (None, 1.0), (1000.0, float("nan")), (1000.0, -12000.0)]
    got = evaluate(spark, "e double, i double", rows, rules.expense_to_income("e", "i"))
    assert got[0] == 0.1 and got[1] is None and got[2] is None and math.isnan(got[3]) and got[4] == -1.0


def test_scaled_credit_score_clamps_and_keeps_null(spark):
    got = evaluate(spark, "s int", [(0,), (999,), (300,), (850,), (575,), (None,)], rules.scaled_credit_score("s", 300, 850))
    assert got[:4] == [0.0, 100.0, 0.0, 100.0]
    assert got[4] == (575 - 300) / 550 * 100
    assert got[5] is None


def test_smallest_passing_step_matches_brute_force(spark):
    ratios = [-5.0, 0.0, 0.29, 0.3, 0.3000001, 0.345, 0.35, 0.4, 0.41, 0.5, 0.5000001, 2.0, None, float("nan"), 0.07 * 5]
    got = evaluate(spark, "r double", [(r,) for r in ratios], smallest_passing_step(F.col("r"), 100, 30, 50))
    for r, k in zip(ratios, got):
        if r is None or math.isnan(r):
            assert k is None
            continue
        passing = [j for j in range(30, 51) if r <= j / 100]
        assert k == (passing[0] if passing else None), r


def test_utc_calendar_parts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2025-01-01T00:30:00Z", "2025-01-02T03:30:00Z")], "a string, b string")
        df = df.select(F.to_timestamp("a").alias("a"), F.to_timestamp("b").alias("b"))
        row = df.select(
            utc_date("a").alias("d"), utc_month("a").alias("m"), hours_between("a", "b").alias("h")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(row["d"]) == "2025-01-01" and row["m"] == "2025-01" and row["h"] == 27.0
