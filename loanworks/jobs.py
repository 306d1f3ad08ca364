"""Runnable jobs: each takes a SparkSession and the folder holding the five tables.

A job reads the tables with their declared schemas and returns a lazy
DataFrame, except where writing is the job (sinks, incremental runs), in
which case it returns what it reads back. It writes to the caller's folder, or
else to a fresh one inside the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanworks.operators import history, quality, validation, versions
from loanworks.plans import (
    applicant_history,
    approx,
    audit,
    collateral,
    decisions,
    default_model,
    incremental,
    lifecycle,
    models,
    payment_matching,
    provisions,
    repayment,
    reports,
    servicing,
    underwrite,
    whatif,
)
from loanworks.schemas import APPROVED_COLUMNS
from loanworks.session import work_dir
from loanworks.sources import sinks
from loanworks.sources.tables import load_tables, read_table, table_path, table_sizes


# Loading and validation -----------------------------------------------------

def load_loan_tables(spark: SparkSession, root: str) -> DataFrame:
    return table_sizes(load_tables(spark, root))


def valid_loan_applications(spark: SparkSession, root: str) -> DataFrame:
    return validation.valid_loan_applications(load_tables(spark, root))


def valid_income_employment(spark: SparkSession, root: str) -> DataFrame:
    return validation.valid_income_employment(load_tables(spark, root))


def valid_credit_history(spark: SparkSession, root: str) -> DataFrame:
    return validation.valid_credit_history(load_tables(spark, root))


def valid_assets_liabilities(spark: SparkSession, root: str) -> DataFrame:
    return validation.valid_assets_liabilities(load_tables(spark, root))


def required_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return validation.required_null_counts(load_tables(spark, root))


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Writes each table's rejected rows to a quarantine folder and lists them."""
    tables = load_tables(spark, root)
    validation.write_quarantine(tables, work_dir(spark, "quarantine"))
    return validation.quarantine_invalid_rows(tables)


# Decisions -------------------------------------------------------------------

def applicant_profile(spark: SparkSession, root: str) -> DataFrame:
    return decisions.applicant_profile(load_tables(spark, root))


def income_employment_scores(spark: SparkSession, root: str) -> DataFrame:
    return decisions.income_employment_scores(load_tables(spark, root))


def application_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    scored = decisions.application_risk_scores(load_tables(spark, root))
    return scored.select(
        "application_id", "customer_id", "loan_amount", "loan_term_months", "submitted_at",
        "annual_income", "employment_status", "years_employed", "credit_score",
        "total_existing_debt", "monthly_expenses", "asset_risk_score", "income_risk_score",
        "employment_risk_score", "risk_score", "risk_category",
    )


def loan_decisions(spark: SparkSession, root: str) -> DataFrame:
    return decisions.loan_decisions(load_tables(spark, root))


def loan_decisions_worst_history(spark: SparkSession, root: str) -> DataFrame:
    return decisions.loan_decisions_worst_history(load_tables(spark, root))


def loan_decisions_with_first_time_borrowers(spark: SparkSession, root: str) -> DataFrame:
    return decisions.loan_decisions_with_first_time_borrowers(load_tables(spark, root))


def loan_decisions_scaled_credit(spark: SparkSession, root: str) -> DataFrame:
    return decisions.loan_decisions_scaled_credit(load_tables(spark, root))


def loan_decisions_normalized_status(spark: SparkSession, root: str) -> DataFrame:
    return decisions.loan_decisions_normalized_status(load_tables(spark, root))


def expense_to_income_ratio(spark: SparkSession, root: str) -> DataFrame:
    return decisions.expense_to_income_ratio(load_tables(spark, root))


def clean_application_decisions(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.clean_application_decisions(load_tables(spark, root))


# The underwriting run and its outputs ----------------------------------------

def underwrite_applications(spark: SparkSession, root: str) -> DataFrame:
    """The whole run: decide, write by environment, export, report; returns the written rows."""
    out = work_dir(spark, "underwriting")
    report = underwrite.run_underwriting(
        spark, load_tables(spark, root), f"{out}/env", env="local", export_folder=f"{out}/export"
    )
    return sinks.read_back(spark, report.table_path).select(*APPROVED_COLUMNS)


def approved_totals(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.approved_totals_by_multiplicity(load_tables(spark, root))


def approved_preview(spark: SparkSession, root: str) -> DataFrame:
    return underwrite.first_approved(load_tables(spark, root))


def write_approved_by_environment(
    spark: SparkSession, root: str, env: str = "dev", out: str | None = None
) -> DataFrame:
    """Writes the approved loans under ``out`` for ``env``; returns the written rows."""
    out = out or work_dir(spark, "environments")
    approved = underwrite.approved_loans(load_tables(spark, root))
    path = sinks.write_approved_by_environment(approved, out, env)
    return sinks.read_back(spark, path).select(*APPROVED_COLUMNS)


def export_approved_copy(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Replaces the content of ``folder`` with the approved loans; returns the written rows."""
    folder = folder or work_dir(spark, "export")
    approved = underwrite.approved_loans(load_tables(spark, root))
    sinks.export_copy(approved, folder)
    return sinks.read_back(spark, folder).select(*APPROVED_COLUMNS)


def approved_lending_totals(spark: SparkSession, root: str) -> DataFrame:
    return underwrite.approved_lending_totals(load_tables(spark, root))


# History and bureau ------------------------------------------------------------

def credit_history_assessment(spark: SparkSession, root: str) -> DataFrame:
    return history.credit_history_assessment(load_tables(spark, root))


def penalized_credit_score(spark: SparkSession, root: str) -> DataFrame:
    return history.penalized_credit_score(load_tables(spark, root))


def customer_repayment_profile(spark: SparkSession, root: str) -> DataFrame:
    return history.customer_repayment_profile(load_tables(spark, root))


def monthly_delinquency_trend(spark: SparkSession, root: str) -> DataFrame:
    return history.monthly_delinquency_trend(load_tables(spark, root))


def top_history_customers(spark: SparkSession, root: str) -> DataFrame:
    return history.top_history_customers(load_tables(spark, root))


def delinquency_by_credit_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.delinquency_by_credit_band(load_tables(spark, root))


def current_applications(spark: SparkSession, root: str) -> DataFrame:
    return versions.current_applications(load_tables(spark, root))


def latest_credit_pull(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_credit_pull(load_tables(spark, root))


def credit_history_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.credit_history_versions(load_tables(spark, root))


def credit_pull_changes(spark: SparkSession, root: str) -> DataFrame:
    return versions.credit_pull_changes(load_tables(spark, root))


def late_applications(spark: SparkSession, root: str) -> DataFrame:
    return versions.late_applications(load_tables(spark, root))


def application_gaps(spark: SparkSession, root: str) -> DataFrame:
    return versions.application_gaps(load_tables(spark, root))


def repeat_applicants(spark: SparkSession, root: str) -> DataFrame:
    return versions.repeat_applicants(load_tables(spark, root))


# Data quality ------------------------------------------------------------------

def column_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_quality_profile(load_tables(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_report(load_tables(spark, root))


def orphan_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_detail_rows(load_tables(spark, root))


def employment_status_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.employment_status_values(load_tables(spark, root))


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.hot_key_report(load_tables(spark, root))


def stage_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.stage_row_reconciliation(load_tables(spark, root))


def unmatched_applications(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.unmatched_applications(load_tables(spark, root))


def application_funnel(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.application_funnel(load_tables(spark, root))


def amendment_decision_changes(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.amendment_decision_changes(load_tables(spark, root))


# Reports -----------------------------------------------------------------------

def decision_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.decision_breakdown(load_tables(spark, root))


def approval_rate_by_employment_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.approval_rate_by_employment_status(load_tables(spark, root))


def approval_rate_by_term(spark: SparkSession, root: str) -> DataFrame:
    return reports.approval_rate_by_term(load_tables(spark, root))


def approval_rate_by_credit_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.approval_rate_by_credit_band(load_tables(spark, root))


def daily_decision_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_decision_volume(load_tables(spark, root))


def monthly_risk_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_risk_mix(load_tables(spark, root))


def risk_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_score_histogram(load_tables(spark, root))


def customer_decision_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_decision_summary(load_tables(spark, root))


def top_customers_by_approved_amount(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers_by_approved_amount(load_tables(spark, root))


def largest_approved_loans(spark: SparkSession, root: str) -> DataFrame:
    return reports.largest_approved_loans(load_tables(spark, root))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    return reports.review_queue(load_tables(spark, root))


def rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    return reports.rejection_reasons(load_tables(spark, root))


# What-if -----------------------------------------------------------------------

def policy_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return whatif.policy_threshold_sweep(spark, load_tables(spark, root))


def dti_limit_for_target_rate(spark: SparkSession, root: str) -> DataFrame:
    return whatif.dti_limit_for_target_rate(load_tables(spark, root))


def policy_switch_matrix(spark: SparkSession, root: str) -> DataFrame:
    return whatif.policy_switch_matrix(load_tables(spark, root))


def policy_decision_diff(spark: SparkSession, root: str) -> DataFrame:
    return whatif.policy_decision_diff(load_tables(spark, root))


# Approximate and sampled -------------------------------------------------------

def approx_distinct_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_by_day(load_tables(spark, root))


def approx_loan_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_loan_amount_quantiles(load_tables(spark, root))


def dti_quantiles_by_risk_category(spark: SparkSession, root: str) -> DataFrame:
    return approx.dti_quantiles_by_risk_category(load_tables(spark, root))


def arrival_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.arrival_latency_percentiles(load_tables(spark, root))


def manual_review_sample(spark: SparkSession, root: str) -> DataFrame:
    return approx.manual_review_sample(load_tables(spark, root))


# Models ------------------------------------------------------------------------

def delinquency_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.delinquency_risk_model(load_tables(spark, root))


def risk_weight_calibration(spark: SparkSession, root: str) -> DataFrame:
    return models.risk_weight_calibration(spark, load_tables(spark, root))


# Incremental -------------------------------------------------------------------

def upsert_approved_loans(spark: SparkSession, root: str) -> DataFrame:
    return incremental.upsert_approved_loans(
        spark, load_tables(spark, root), work_dir(spark, "approved-keyed")
    )


def incremental_underwriting(
    spark: SparkSession, root: str, folder: str | None = None, through: dt.date | None = None
) -> DataFrame:
    """Daily batches up to ``through``; a later call with the same ``folder`` goes on from there."""
    return incremental.incremental_underwriting(
        spark, load_tables(spark, root), folder or work_dir(spark, "incremental"), through=through
    )


def daily_partitioned_decisions(spark: SparkSession, root: str) -> DataFrame:
    return incremental.daily_partitioned_decisions(
        spark, load_tables(spark, root), work_dir(spark, "daily-decisions")
    )


# Booked loans and their security --------------------------------------------

def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "loan_ledger"), "loan_ledger")


def _pledges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "collateral_pledge"), "collateral_pledge")


def loan_repayment_status(spark: SparkSession, root: str) -> DataFrame:
    return servicing.loan_repayment_status(_ledger(spark, root))


def vintage_delinquency(spark: SparkSession, root: str) -> DataFrame:
    return servicing.vintage_delinquency(load_tables(spark, root), _ledger(spark, root))


def policy_backtest(spark: SparkSession, root: str) -> DataFrame:
    return servicing.policy_backtest(load_tables(spark, root), _ledger(spark, root))


def loan_to_value_check(spark: SparkSession, root: str) -> DataFrame:
    return collateral.loan_to_value_check(load_tables(spark, root), _pledges(spark, root))


def connected_borrower_exposure(spark: SparkSession, root: str) -> DataFrame:
    return collateral.connected_borrower_exposure(spark, load_tables(spark, root), _pledges(spark, root))


def application_history_features(spark: SparkSession, root: str) -> DataFrame:
    return applicant_history.application_history_features(load_tables(spark, root), _ledger(spark, root))


def default_probability_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Saves the fitted model in ``folder``; returns the scored later loans."""
    folder = folder or work_dir(spark, "default-model")
    return default_model.default_probability_model(load_tables(spark, root), _ledger(spark, root), folder)


def decision_history(spark: SparkSession, root: str) -> DataFrame:
    return audit.decision_history(load_tables(spark, root))


def repayment_plans(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Writes the plans, every instalment and the unusable applications to ``folder``; returns the plans."""
    return repayment.repayment_plans(spark, load_tables(spark, root), folder or work_dir(spark, "repayment"))


def loan_loss_provisions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Writes the rates between stages of arrears to ``folder``; returns each loan's provision."""
    return provisions.loan_loss_provisions(spark, load_tables(spark, root), _ledger(spark, root), folder or work_dir(spark, "provisions"))


def unassigned_payment_matching(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Writes the payments that stay unmatched to ``folder``; returns the matches."""
    return payment_matching.match_payments(spark, _ledger(spark, root), folder or work_dir(spark, "payment-matching"))
