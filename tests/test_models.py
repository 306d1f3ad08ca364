"""The learned models: held-out quality and well-formed weights."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loanworks import jobs
from loanworks.plans import models
from loanworks.plans.default_model import booked_loans
from loanworks.schemas import TABLE_SCHEMAS
from loanworks.sources.tables import LoanTables, load_tables


def planted_tables(spark, customers: int = 4000) -> LoanTables:
    """Made-up bureau and repayment rows in which low scores and bankruptcies go with
    serious delinquency, so that a working learner must find the pattern."""
    rng = random.Random(11)
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    credit, history = [], []
    for c in range(1, customers + 1):
        score = rng.randint(300, 850)
        bankrupt = 1 if rng.random() < 0.1 else 0
        risk = 0.85 if (score < 500 or bankrupt) else 0.05
        credit.append((c, score, rng.uniform(0, 50000), bankrupt, rng.randint(0, 5), t0))
        history.append((c, c, 90 if rng.random() < risk else 0, t0))
    empty = {name: [] for name in ("loan_application", "income_employment", "assets_liabilities")}
    frames = {**empty, "credit_history": credit, "loan_history": history}
    return LoanTables(**{n: spark.createDataFrame(rows, TABLE_SCHEMAS[n]) for n, rows in frames.items()})


def test_delinquency_model_learns_a_planted_pattern(spark):
    predictions = models.delinquency_risk_model(planted_tables(spark))
    assert models.holdout_auc(predictions) > 0.8


def test_delinquency_model_scores_every_customer_once(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.01")
    predictions = models.delinquency_risk_model(tables)
    assert predictions.select("customer_id").distinct().count() == predictions.count()
    assert predictions.where(
        (F.col("delinquency_probability") < 0) | (F.col("delinquency_probability") > 1)
    ).count() == 0
    held = predictions.where("holdout").count()
    assert 0.1 < held / predictions.count() < 0.3
    auc = models.holdout_auc(predictions)
    assert 0.0 <= auc <= 1.0


def test_calibrated_weights_are_non_negative_and_sum_to_one(spark, data_dir):
    out = models.risk_weight_calibration(spark, load_tables(spark, f"{data_dir}/sf0.01")).collect()
    assert [r["factor"] for r in out] == list(models.RISK_FACTORS)
    weights = [r["fitted_weight"] for r in out]
    if all(w is not None for w in weights):
        assert all(w >= 0 for w in weights)
        assert math.isclose(sum(weights), 1.0, rel_tol=1e-9)
    assert [r["current_weight"] for r in out] == [0.35, 0.25, 0.20, 0.20]


def test_calibration_puts_weight_on_the_factor_that_predicts_repayment(spark):
    # Made-up applicants whose repayment depends only on the asset factor.
    rng = random.Random(5)
    t0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    apps, income, credit, assets, history = [], [], [], [], []
    for i in range(1, 3001):
        asset = rng.choice(range(0, 101, 5))
        apps.append((i, i, 10000.0, 36, t0, t0))
        income.append((i, rng.uniform(20000, 150000), rng.choice(["Full-time", "Self-employed", "Part-time"]),
                       float(rng.randint(0, 10))))
        credit.append((i, rng.randint(300, 850), 1000.0, 0, 0, t0))
        assets.append((i, 1000.0, 5000.0, asset))
        delinquent = rng.random() < (0.9 if asset < 40 else 0.05)
        history.append((i, i, 90 if delinquent else 0, t0))
    frames = {
        "loan_application": apps, "income_employment": income, "credit_history": credit,
        "assets_liabilities": assets, "loan_history": history,
    }
    tables = LoanTables(**{n: spark.createDataFrame(rows, TABLE_SCHEMAS[n]) for n, rows in frames.items()})
    out = {r["factor"]: r for r in models.risk_weight_calibration(spark, tables).collect()}
    fitted = {f: out[f]["fitted_weight"] for f in models.RISK_FACTORS}
    assert max(fitted, key=fitted.get) == "assets"
    assert fitted["assets"] > 0.5
    assert out["assets"]["holdout_auc"] > 0.8


def test_default_chances_rank_later_loans(spark, data_dir, tmp_path):
    scored = jobs.default_probability_model(spark, f"{data_dir}/sf0.01", str(tmp_path / "model")).collect()
    assert len(scored) >= 200
    assert all(0 <= r.default_probability <= 1 for r in scored)
    bad, good = ([r.default_probability for r in scored if r.defaulted is outcome] for outcome in (True, False))
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good)) >= 0.6
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_calibration_builds_its_rows_once(spark, monkeypatch):
    """Fitting and judging read the rows many times, which must not repeat the joins behind them."""
    built = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            built.add(len(batch))
            yield batch

    score = lambda seed: (F.rand(seed) * 100).alias(models.RISK_FACTORS[seed])
    rows = spark.range(500).select(F.col("id").alias("application_id"), F.col("id").alias("customer_id"), *map(score, range(4)), (F.col("id") % 2).cast("double").alias("label"))
    monkeypatch.setattr(models, "calibration_set", lambda tables: rows.mapInPandas(counted, rows.schema))
    assert len(models.risk_weight_calibration(spark, None).collect()) == 4
    assert built.value == 500


def test_default_model_works_on_rows_of_booked_applicants_only(spark, small_dir):
    tables = load_tables(spark, small_dir)
    ids = [r[0] for r in tables.loan_application.where("customer_id is not null").select("application_id").distinct().limit(5).collect()]
    loans, theirs = booked_loans(tables, spark.createDataFrame([(i, False) for i in ids], "application_id long, defaulted boolean"))
    assert sorted(r.application_id for r in loans.collect()) == sorted(ids)
    customers = {r.customer_id for r in loans.collect()}
    for name in ("loan_application", "credit_history", "loan_history"):
        assert {r.customer_id for r in getattr(theirs, name).collect()} <= customers
    for name in ("income_employment", "assets_liabilities"):
        assert {r.application_id for r in getattr(theirs, name).collect()} <= set(ids)
