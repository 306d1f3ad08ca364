"""An applicant's chance of default, learned from how booked loans were repaid.

Loans submitted before a cut-off date train the model, later ones prove it. All
features are known when an application is decided: bureau pulls, past loans and
applications count only if they are older than the application. The ledger gives
nothing but the outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanworks.operators.versions import current_applications
from loanworks.plans.applicant_history import on_record
from loanworks.plans.models import logistic_pipeline
from loanworks.plans.servicing import SERIOUS_DAYS, settled_loans
from loanworks.session import work_dir
from loanworks.sources.tables import LoanTables

LEARN_BEFORE = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
STATUSES = ("fulltime", "parttime", "selfemployed", "unemployed", "retired", "contractor")
AMOUNTS = ("loan_amount", "annual_income", "monthly_expenses", "savings_balance", "total_existing_debt")
FIGURES = ("loan_term_months", "years_employed", "asset_risk_score", "score", "bankruptcies", "late_payments_count")
COUNTS = ("past_loans", "delinquent_loans", "earlier_applications")
RATIOS = ("debt_to_income", "expenses_to_income", "loan_to_income")
MAX_RATIO = 10.0


def _finite(column: str) -> Column:
    """The value as a double; null where it is not a number or infinite."""
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def application_figures(tables: LoanTables, applications: DataFrame) -> DataFrame:
    """What is known about each application when it is submitted: its own figures, and those of its customer.

    ``applications`` has one row per application, as ``current_applications``
    gives them. Restated details are averaged. Applications without details or
    customer keep null figures.
    """
    status = F.regexp_replace(F.lower("employment_status"), "[^a-z]", "")
    income = tables.income_employment.groupBy("application_id").agg(
        F.avg(_finite("annual_income")).alias("annual_income"), F.avg(_finite("years_employed")).alias("years_employed"), F.max(status).alias("status")
    )
    assets = tables.assets_liabilities.groupBy("application_id").agg(
        *[F.avg(_finite(c)).alias(c) for c in ("monthly_expenses", "savings_balance", "asset_risk_score")]
    )
    return on_record(tables, applications).join(income, "application_id", "left").join(assets, "application_id", "left")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once and read back, for tables that are read many times."""
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def booked_loans(tables: LoanTables, outcomes: DataFrame) -> tuple[DataFrame, LoanTables]:
    """The applications with an outcome, and the tables without rows of other applicants.

    Few applications are booked, so everything after this works on a small part of the tables.
    """
    booked = tables.loan_application.join(outcomes, "application_id", "left_semi")
    loans = _stored(current_applications(tables.replace(loan_application=booked)).join(outcomes, "application_id"), "booked-loans")
    keys = {"income_employment": "application_id", "assets_liabilities": "application_id"}
    return loans, tables.replace(**{name: rows.join(loans, keys.get(name, "customer_id"), "left_semi") for name, rows in tables.items()})


def with_features(figures: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric features without nulls: each figure, whether it is missing, ratios, and the employment status."""
    score = F.when(F.col("credit_score").between(300, 850), F.col("credit_score"))
    d = figures.withColumn("score", score).withColumns({c: _finite(c) for c in AMOUNTS}).withColumns({c: F.col(c).cast("double") for c in FIGURES if c != "score"})
    income = F.when(F.col("annual_income") > 0, F.col("annual_income"))
    ratios = {
        "debt_to_income": F.col("total_existing_debt") / income,
        "expenses_to_income": 12 * F.col("monthly_expenses") / income,
        "loan_to_income": F.col("loan_amount") / income,
    }
    d = d.withColumns({name: F.least(ratio, F.lit(MAX_RATIO)) for name, ratio in ratios.items()})
    usual = {"score": 650.0, "asset_risk_score": 50.0, "loan_term_months": 60.0, "years_employed": 5.0}
    features = {f"f_{c}": F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0))) for c in AMOUNTS}
    features |= {f"f_{c}": F.coalesce(F.col(c).cast("double"), F.lit(usual.get(c, 0.0))) for c in (*FIGURES, *RATIOS)}
    features |= {f"f_{c}": F.log1p(F.col(c).cast("double")) for c in COUNTS}
    features |= {f"no_{c}": F.col(c).isNull().cast("double") for c in (*AMOUNTS, *FIGURES)}
    features |= {f"is_{s}": F.coalesce(F.col("status").startswith(s), F.lit(False)).cast("double") for s in STATUSES}
    return d.withColumns(features), list(features)


def default_probability_model(
    tables: LoanTables, ledger: DataFrame, folder: str, learn_before: dt.datetime = LEARN_BEFORE
) -> DataFrame:
    """The chance of default of each loan submitted from ``learn_before`` on, and whether it did default.

    A loan defaults when it is ever more than SERIOUS_DAYS days past due. The
    model learns from earlier loans and is saved in ``folder``, a pipeline that
    scores the output of ``with_features``. Without any earlier loan there is
    nothing to learn from, no model is saved, and every chance is one half.
    """
    defaulted = (F.col("days_past_due_max") > SERIOUS_DAYS).alias("defaulted")
    outcomes = _stored(settled_loans(ledger).select("application_id", defaulted), "loan-outcomes")
    loans, theirs = booked_loans(tables, outcomes)
    rows, features = with_features(application_figures(theirs, loans))
    rows = rows.select("application_id", "submitted_at", "defaulted", F.col("defaulted").cast("double").alias("label"), *features)
    rows = _stored(rows, "default-rows")
    known, later = rows.where(F.col("submitted_at") < F.lit(learn_before)), rows.where(F.col("submitted_at") >= F.lit(learn_before))
    if known.isEmpty():
        return later.select("application_id", F.lit(0.5).alias("default_probability"), "defaulted")
    model = logistic_pipeline(features, regParam=0.01).fit(known)
    model.write().overwrite().save(folder)
    return model.transform(later).select("application_id", vector_to_array("probability")[1].alias("default_probability"), "defaulted")
