"""Every query with a fully determined result against its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duck_for
from loanworks import jobs
from loanworks.operators import reference_sql as ops_sql
from loanworks.plans import decisions_sql, servicing_sql
from loanworks.plans import reference_sql as plans_sql

CASES = [
    (jobs.load_loan_tables, ops_sql.LOAD_LOAN_TABLES_SQL),
    (jobs.valid_loan_applications, ops_sql.VALID_LOAN_APPLICATIONS_SQL),
    (jobs.valid_income_employment, ops_sql.VALID_INCOME_EMPLOYMENT_SQL),
    (jobs.valid_credit_history, ops_sql.VALID_CREDIT_HISTORY_SQL),
    (jobs.valid_assets_liabilities, ops_sql.VALID_ASSETS_LIABILITIES_SQL),
    (jobs.required_null_counts, ops_sql.REQUIRED_NULL_COUNTS_SQL),
    (jobs.quarantine_invalid_rows, ops_sql.QUARANTINE_INVALID_ROWS_SQL),
    (jobs.credit_history_assessment, ops_sql.CREDIT_HISTORY_ASSESSMENT_SQL),
    (jobs.penalized_credit_score, ops_sql.PENALIZED_CREDIT_SCORE_SQL),
    (jobs.customer_repayment_profile, ops_sql.CUSTOMER_REPAYMENT_PROFILE_SQL),
    (jobs.monthly_delinquency_trend, ops_sql.MONTHLY_DELINQUENCY_TREND_SQL),
    (jobs.top_history_customers, ops_sql.TOP_HISTORY_CUSTOMERS_SQL),
    (jobs.current_applications, ops_sql.CURRENT_APPLICATIONS_SQL),
    (jobs.latest_credit_pull, ops_sql.LATEST_CREDIT_PULL_SQL),
    (jobs.credit_history_versions, ops_sql.CREDIT_HISTORY_VERSIONS_SQL),
    (jobs.credit_pull_changes, ops_sql.CREDIT_PULL_CHANGES_SQL),
    (jobs.late_applications, ops_sql.LATE_APPLICATIONS_SQL),
    (jobs.application_gaps, ops_sql.APPLICATION_GAPS_SQL),
    (jobs.repeat_applicants, ops_sql.REPEAT_APPLICANTS_SQL),
    (jobs.column_quality_profile, ops_sql.COLUMN_QUALITY_PROFILE_SQL),
    (jobs.duplicate_key_report, ops_sql.DUPLICATE_KEY_REPORT_SQL),
    (jobs.orphan_detail_rows, ops_sql.ORPHAN_DETAIL_ROWS_SQL),
    (jobs.applicant_profile, decisions_sql.APPLICANT_PROFILE_SQL),
    (jobs.income_employment_scores, decisions_sql.INCOME_EMPLOYMENT_SCORES_SQL),
    (jobs.application_risk_scores, decisions_sql.APPLICATION_RISK_SCORES_SQL),
    (jobs.loan_decisions, decisions_sql.LOAN_DECISIONS_SQL),
    (jobs.loan_decisions_worst_history, decisions_sql.WORST_HISTORY_DECISIONS_SQL),
    (jobs.loan_decisions_with_first_time_borrowers, decisions_sql.FIRST_TIME_BORROWER_DECISIONS_SQL),
    (jobs.loan_decisions_scaled_credit, decisions_sql.SCALED_CREDIT_DECISIONS_SQL),
    (jobs.expense_to_income_ratio, decisions_sql.EXPENSE_TO_INCOME_RATIO_SQL),
    (jobs.underwrite_applications, plans_sql.UNDERWRITE_APPLICATIONS_SQL),
    (jobs.approved_totals, plans_sql.APPROVED_TOTALS_SQL),
    (jobs.approved_preview, plans_sql.APPROVED_PREVIEW_SQL),
    (jobs.write_approved_by_environment, plans_sql.UNDERWRITE_APPLICATIONS_SQL),
    (jobs.export_approved_copy, plans_sql.UNDERWRITE_APPLICATIONS_SQL),
    (jobs.approved_lending_totals, plans_sql.APPROVED_LENDING_TOTALS_SQL),
    (jobs.decision_breakdown, plans_sql.DECISION_BREAKDOWN_SQL),
    (jobs.approval_rate_by_employment_status, plans_sql.APPROVAL_RATE_BY_EMPLOYMENT_STATUS_SQL),
    (jobs.approval_rate_by_term, plans_sql.APPROVAL_RATE_BY_TERM_SQL),
    (jobs.approval_rate_by_credit_band, plans_sql.APPROVAL_RATE_BY_CREDIT_BAND_SQL),
    (jobs.daily_decision_volume, plans_sql.DAILY_DECISION_VOLUME_SQL),
    (jobs.monthly_risk_mix, plans_sql.MONTHLY_RISK_MIX_SQL),
    (jobs.risk_score_histogram, plans_sql.RISK_SCORE_HISTOGRAM_SQL),
    (jobs.customer_decision_summary, plans_sql.CUSTOMER_DECISION_SUMMARY_SQL),
    (jobs.top_customers_by_approved_amount, plans_sql.TOP_CUSTOMERS_BY_APPROVED_AMOUNT_SQL),
    (jobs.largest_approved_loans, plans_sql.LARGEST_APPROVED_LOANS_SQL),
    (jobs.review_queue, plans_sql.REVIEW_QUEUE_SQL),
    (jobs.rejection_reasons, plans_sql.REJECTION_REASONS_SQL),
    (jobs.delinquency_by_credit_band, plans_sql.DELINQUENCY_BY_CREDIT_BAND_SQL),
    (jobs.policy_threshold_sweep, plans_sql.POLICY_THRESHOLD_SWEEP_SQL),
    (jobs.dti_limit_for_target_rate, plans_sql.DTI_LIMIT_FOR_TARGET_RATE_SQL),
    (jobs.policy_decision_diff, plans_sql.POLICY_DECISION_DIFF_SQL),
    (jobs.policy_switch_matrix, plans_sql.POLICY_SWITCH_MATRIX_SQL),
    (jobs.clean_application_decisions, plans_sql.CLEAN_APPLICATION_DECISIONS_SQL),
    (jobs.amendment_decision_changes, plans_sql.AMENDMENT_DECISION_CHANGES_SQL),
    (jobs.application_funnel, plans_sql.APPLICATION_FUNNEL_SQL),
    (jobs.stage_row_reconciliation, plans_sql.STAGE_ROW_RECONCILIATION_SQL),
    (jobs.unmatched_applications, plans_sql.UNMATCHED_APPLICATIONS_SQL),
    (jobs.daily_partitioned_decisions, plans_sql.DAILY_PARTITIONED_DECISIONS_SQL),
    (jobs.incremental_underwriting, plans_sql.INCREMENTAL_UNDERWRITING_SQL),
    (jobs.loan_repayment_status, servicing_sql.LOAN_REPAYMENT_STATUS_SQL),
    (jobs.vintage_delinquency, servicing_sql.VINTAGE_DELINQUENCY_SQL),
    (jobs.policy_backtest, servicing_sql.POLICY_BACKTEST_SQL),
    (jobs.loan_to_value_check, servicing_sql.LOAN_TO_VALUE_CHECK_SQL),
    (jobs.loan_loss_provisions, servicing_sql.LOAN_LOSS_PROVISIONS_SQL),
    (jobs.connected_borrower_exposure, servicing_sql.CONNECTED_BORROWER_EXPOSURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_on_small_tables(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir).collect(), duck_for(small_dir).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_for(odd_dir).execute(sql).fetchall())
