"""Physical plans: filters reach the scans, no Python per row, no cartesian products."""

from __future__ import annotations

from pyspark.sql import functions as F

from comparison import multiset
from loanworks.operators import skew
from loanworks.plans import decisions as D
from loanworks.plans import lifecycle, models, reports, servicing, underwrite
from loanworks.sources.tables import load_tables, read_table, table_path


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decision_plan_pushes_null_filters_and_stays_in_the_jvm(spark, small_dir):
    tables = load_tables(spark, small_dir)
    text = plan_text(underwrite.approved_loans(tables))
    assert "PushedFilters: [IsNotNull(application_id), IsNotNull(customer_id), IsNotNull(loan_amount)" in text
    assert "IsNotNull(annual_income)" in text and "IsNotNull(monthly_expenses)" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_the_columns_used(spark, small_dir):
    tables = load_tables(spark, small_dir)
    text = plan_text(reports.approval_rate_by_term(tables))
    history_scan = [line for line in text.splitlines() if "loan_history" in line and "ReadSchema" in line]
    assert history_scan and all("history_id" not in line for line in history_scan)


def test_worst_history_is_reduced_before_the_join(spark, small_dir):
    tables = load_tables(spark, small_dir)
    text = plan_text(D.loan_decisions_worst_history(tables))
    assert "HashAggregate" in text
    assert "history_id" not in text


def test_per_loan_totals_do_not_build_the_per_loan_rows(spark, small_dir):
    tables = load_tables(spark, small_dir)
    text = plan_text(lifecycle.approved_totals_by_multiplicity(tables))
    assert "history_id" not in text


def test_a_customer_with_a_third_of_the_applications_is_split_without_changing_results(spark, small_dir, monkeypatch):
    tables = load_tables(spark, small_dir)
    busy = tables.loan_history.join(tables.credit_history, "customer_id").agg(F.min("customer_id")).first()[0]
    customer = F.when(F.col("application_id") % 3 == 0, F.lit(busy)).otherwise(F.col("customer_id"))
    tables = tables.replace(loan_application=tables.loan_application.withColumn("customer_id", customer))
    queries = (lifecycle.unmatched_applications, D.loan_decisions_normalized_status, models.calibration_set)
    whole = [multiset(query(tables).collect()) for query in queries]
    monkeypatch.setattr(skew, "ROWS_PER_BUCKET", 50)
    split = [multiset(query(tables).collect()) for query in queries]
    assert split == whole and all(whole)


def test_a_back_test_decides_every_application_once(spark, small_dir):
    tables = load_tables(spark, small_dir)
    ledger = read_table(spark, table_path(small_dir, "loan_ledger"), "loan_ledger")
    scans = plan_text(servicing.policy_backtest(tables, ledger)).count("FileScan")
    once = plan_text(D.loan_decisions_worst_history(tables)).count("FileScan")
    assert scans == once + 1  # and the ledger
