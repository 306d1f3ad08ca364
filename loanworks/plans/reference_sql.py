"""Reference SQL (DuckDB dialect) for the run outputs, reports, what-ifs and lifecycle queries.

Each constant is a complete query over views named after the five input
tables, built on the decision CTEs of ``decisions_sql``. ``each_loan`` holds
the default-policy rows (one per past loan), ``worst_decisions`` the
worst-history rows.
"""

from __future__ import annotations

from loanworks.plans.decisions_sql import DECISION_CTES

APPROVED_NINE = """application_id, customer_id, loan_amount, approved_amount, interest_rate,
       risk_category, credit_score, annual_income, loan_term_months"""

UNDERWRITE_APPLICATIONS_SQL = DECISION_CTES + f"""
SELECT {APPROVED_NINE} FROM each_loan WHERE decision = 'APPROVED'
"""

APPROVED_TOTALS_SQL = DECISION_CTES + """
SELECT count(*)::BIGINT AS approved_count,
       coalesce(round(sum(approved_amount), 2), 0)::DOUBLE AS approved_total_amount
FROM each_loan WHERE decision = 'APPROVED'
"""

APPROVED_PREVIEW_SQL = DECISION_CTES + f"""
SELECT {APPROVED_NINE} FROM each_loan WHERE decision = 'APPROVED'
ORDER BY application_id, customer_id, loan_amount, approved_amount, interest_rate, risk_category,
         credit_score, annual_income, loan_term_months
LIMIT 20
"""

APPROVED_LENDING_TOTALS_SQL = DECISION_CTES + """
SELECT count(*)::BIGINT AS approved_rows, count(DISTINCT application_id)::BIGINT AS approved_applications,
       coalesce(round(sum(approved_amount), 2), 0)::DOUBLE AS approved_total_amount
FROM worst_decisions WHERE decision = 'APPROVED'
"""

DECISION_BREAKDOWN_SQL = DECISION_CTES + """
SELECT decision, risk_category, count(*)::BIGINT AS decision_rows,
       count(DISTINCT application_id)::BIGINT AS applications,
       round(sum(loan_amount), 2)::DOUBLE AS requested_amount,
       round(sum(approved_amount), 2)::DOUBLE AS approved_amount
FROM worst_decisions GROUP BY decision, risk_category
"""

APPROVAL_RATE_BY_EMPLOYMENT_STATUS_SQL = DECISION_CTES + """
SELECT employment_status, count(*)::BIGINT AS decision_rows,
       count(*) FILTER (WHERE decision = 'APPROVED')::BIGINT AS approved_rows,
       (count(*) FILTER (WHERE decision = 'APPROVED')) / count(*) AS approval_rate
FROM worst_decisions GROUP BY employment_status
"""

APPROVAL_RATE_BY_TERM_SQL = DECISION_CTES + """
SELECT loan_term_months, count(*)::BIGINT AS decision_rows,
       count(*) FILTER (WHERE decision = 'APPROVED')::BIGINT AS approved_rows,
       (count(*) FILTER (WHERE decision = 'APPROVED')) / count(*) AS approval_rate,
       coalesce(round(sum(approved_amount), 2), 0)::DOUBLE AS approved_amount
FROM worst_decisions GROUP BY loan_term_months
"""

APPROVAL_RATE_BY_CREDIT_BAND_SQL = DECISION_CTES + """
SELECT (floor(credit_score / 50) * 50)::INT AS credit_band, count(*)::BIGINT AS decision_rows,
       count(*) FILTER (WHERE decision = 'APPROVED')::BIGINT AS approved_rows,
       count(*) FILTER (WHERE decision = 'REVIEW_REQUIRED')::BIGINT AS review_rows,
       (count(*) FILTER (WHERE decision = 'APPROVED')) / count(*) AS approval_rate
FROM worst_decisions GROUP BY 1
"""

DAILY_DECISION_VOLUME_SQL = DECISION_CTES + """
SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS submitted_date,
       count(*) FILTER (WHERE decision = 'APPROVED')::BIGINT AS approved_rows,
       count(*) FILTER (WHERE decision = 'REVIEW_REQUIRED')::BIGINT AS review_rows,
       count(*) FILTER (WHERE decision = 'REJECTED')::BIGINT AS rejected_rows,
       coalesce(round(sum(approved_amount), 2), 0)::DOUBLE AS approved_amount
FROM worst_decisions GROUP BY 1
"""

MONTHLY_RISK_MIX_SQL = DECISION_CTES + """,
counts AS (
  SELECT strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m') AS submitted_month, risk_category,
         count(*)::BIGINT AS decision_rows
  FROM worst_decisions GROUP BY 1, 2)
SELECT *, decision_rows / sum(decision_rows) OVER (PARTITION BY submitted_month) AS share FROM counts
"""

RISK_SCORE_HISTOGRAM_SQL = DECISION_CTES + """
SELECT (floor(risk_score / 10) * 10)::INT AS bucket, count(*)::BIGINT AS rows FROM scored GROUP BY 1
"""

CUSTOMER_DECISION_SUMMARY_SQL = DECISION_CTES + """
SELECT customer_id, count(DISTINCT application_id)::BIGINT AS applications,
       count(DISTINCT application_id) FILTER (WHERE decision = 'APPROVED')::BIGINT AS approved_applications,
       coalesce(round(sum(approved_amount), 2), 0)::DOUBLE AS approved_amount,
       max(submitted_at) AS last_submitted_at
FROM worst_decisions GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_APPROVED_AMOUNT_SQL = DECISION_CTES + """,
per_customer AS (
  SELECT customer_id, round(sum(approved_amount), 2)::DOUBLE AS approved_amount,
         count(DISTINCT application_id)::BIGINT AS approved_applications
  FROM worst_decisions WHERE decision = 'APPROVED' GROUP BY customer_id),
ranked AS (
  SELECT row_number() OVER (ORDER BY approved_amount DESC, customer_id)::INT AS rank, *
  FROM per_customer)
SELECT rank, customer_id, approved_amount, approved_applications FROM ranked WHERE rank <= 100
"""

LARGEST_APPROVED_LOANS_SQL = DECISION_CTES + """
SELECT application_id, customer_id, approved_amount, loan_term_months
FROM worst_decisions WHERE decision = 'APPROVED'
ORDER BY approved_amount DESC, application_id, loan_term_months, customer_id
LIMIT 20
"""

REVIEW_QUEUE_SQL = DECISION_CTES + """,
per_app AS (
  SELECT application_id, min(customer_id) AS customer_id, max(risk_score) AS risk_score,
         min(dti_ratio) AS dti_ratio
  FROM worst_decisions WHERE decision = 'REVIEW_REQUIRED' GROUP BY application_id)
SELECT row_number() OVER (ORDER BY risk_score DESC, dti_ratio, application_id)::INT AS queue_position,
       application_id, customer_id, risk_score, dti_ratio
FROM per_app
"""

REJECTION_REASONS_SQL = DECISION_CTES + """
SELECT application_id, customer_id, risk_category, dti_ratio,
  CASE WHEN risk_category = 'HIGH_RISK' THEN 'high_risk'
       WHEN dti_ratio IS NULL OR isnan(dti_ratio) THEN 'no_ratio'
       ELSE 'over_limit' END AS reason
FROM worst_decisions WHERE decision = 'REJECTED'
"""

DELINQUENCY_BY_CREDIT_BAND_SQL = """
WITH latest AS (
  SELECT customer_id, credit_score,
         row_number() OVER (PARTITION BY customer_id ORDER BY reported_at DESC) AS rn
  FROM credit_history),
repayment AS (
  SELECT customer_id, count(DISTINCT history_id) FILTER (WHERE days_past_due_max > 60) AS delinquent_loans
  FROM loan_history WHERE customer_id IS NOT NULL GROUP BY customer_id),
customers AS (
  SELECT l.credit_score, r.delinquent_loans
  FROM latest l JOIN repayment r ON l.customer_id = r.customer_id WHERE l.rn = 1)
SELECT (floor(credit_score / 50) * 50)::INT AS credit_band, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE delinquent_loans >= 1)::BIGINT AS delinquent_customers,
       (count(*) FILTER (WHERE delinquent_loans >= 1)) / count(*) AS delinquency_rate
FROM customers GROUP BY 1
"""

POLICY_THRESHOLD_SWEEP_SQL = DECISION_CTES + """,
limits AS (SELECT k / 100 AS dti_limit FROM range(30, 51) t(k))
SELECT l.dti_limit,
       count(w.application_id)::BIGINT AS approved_rows,
       coalesce(round(sum(w.loan_amount), 2), 0)::DOUBLE AS approved_amount
FROM limits l LEFT JOIN worst_decisions w
  ON w.risk_category = 'LOW_RISK' AND w.dti_ratio <= l.dti_limit AND NOT isnan(w.dti_ratio)
GROUP BY l.dti_limit
"""

DTI_LIMIT_FOR_TARGET_RATE_SQL = DECISION_CTES + """,
limits AS (SELECT k / 1000 AS dti_limit FROM range(0, 1001) t(k)),
total AS (SELECT count(*) AS n FROM worst_decisions),
per_limit AS (
  SELECT l.dti_limit, count(w.application_id) AS approved
  FROM limits l LEFT JOIN worst_decisions w
    ON w.risk_category = 'LOW_RISK' AND w.dti_ratio <= l.dti_limit AND NOT isnan(w.dti_ratio)
  GROUP BY l.dti_limit),
best AS (
  SELECT min(p.dti_limit) AS dti_limit FROM per_limit p, total t
  WHERE t.n > 0 AND p.approved / t.n >= 0.5)
SELECT 0.5::DOUBLE AS target_share, b.dti_limit,
       coalesce((SELECT approved FROM per_limit p WHERE p.dti_limit = b.dti_limit), 0)::BIGINT AS approved_rows,
       (SELECT n FROM total)::BIGINT AS decision_rows
FROM best b
"""

_OUTCOME = """CASE WHEN bool_or({d} = 'APPROVED') THEN 'APPROVED'
         WHEN bool_or({d} = 'REVIEW_REQUIRED') THEN 'REVIEW_REQUIRED' ELSE 'REJECTED' END"""

POLICY_DECISION_DIFF_SQL = DECISION_CTES + f""",
rescored AS (
  SELECT application_id, decision, dti_ratio,
    CASE WHEN credit_score IS NULL THEN NULL
         ELSE least(greatest((credit_score - 300) / (850 - 300) * 100, 0.0::DOUBLE), 100.0::DOUBLE)
    END * 0.35::DOUBLE + income_risk_score * 0.25::DOUBLE + employment_risk_score * 0.20::DOUBLE
      + asset_risk_score * 0.20::DOUBLE AS scaled_risk
  FROM worst_decisions),
both_policies AS (
  SELECT application_id, decision,
    CASE WHEN scaled_risk >= 80 AND dti_ratio <= 0.40::DOUBLE THEN 'APPROVED'
         WHEN scaled_risk >= 60 AND scaled_risk < 80 AND dti_ratio <= 0.35::DOUBLE THEN 'REVIEW_REQUIRED'
         ELSE 'REJECTED' END AS scaled_decision
  FROM rescored),
outcomes AS (
  SELECT application_id, {_OUTCOME.format(d='decision')} AS current_outcome,
         {_OUTCOME.format(d='scaled_decision')} AS scaled_outcome
  FROM both_policies GROUP BY application_id)
SELECT * FROM outcomes WHERE current_outcome <> scaled_outcome
"""

CLEAN_APPLICATION_DECISIONS_SQL = DECISION_CTES.replace(
    "WITH\napps AS (\n  SELECT * FROM loan_application",
    """WITH
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) AS rn
    FROM loan_application) WHERE rn = 1),
latest_pull AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY reported_at DESC) AS rn
    FROM credit_history) WHERE rn = 1),
apps AS (
  SELECT * FROM cur""",
).replace(
    "inc AS (\n  SELECT * FROM income_employment",
    "inc AS (\n  SELECT DISTINCT * FROM income_employment",
).replace(
    "ast AS (\n  SELECT * FROM assets_liabilities",
    "ast AS (\n  SELECT DISTINCT * FROM assets_liabilities",
).replace(
    "cr AS (\n  SELECT * FROM credit_history",
    "cr AS (\n  SELECT * FROM latest_pull",
) + """
SELECT application_id, customer_id, received_at, loan_amount, annual_income, credit_score, risk_score,
       risk_category, dti_ratio, decision, interest_rate, approved_amount
FROM worst_decisions
"""

AMENDMENT_DECISION_CHANGES_SQL = DECISION_CTES + """,
versions AS (
  SELECT application_id, received_at, max(loan_amount) AS loan_amount
  FROM loan_application GROUP BY application_id, received_at),
version_outcomes AS (
  SELECT application_id, received_at,
    CASE WHEN bool_or(decision = 'APPROVED') THEN 'APPROVED'
         WHEN bool_or(decision = 'REVIEW_REQUIRED') THEN 'REVIEW_REQUIRED'
         ELSE 'REJECTED' END AS outcome
  FROM worst_decisions GROUP BY application_id, received_at),
version_decided AS (
  SELECT v.*, coalesce(o.outcome, 'NONE') AS outcome
  FROM versions v LEFT JOIN version_outcomes o
    ON v.application_id = o.application_id AND v.received_at = o.received_at),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY received_at) AS first_rank,
         row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) AS last_rank,
         count(*) OVER (PARTITION BY application_id) AS n
  FROM version_decided)
SELECT f.application_id, f.received_at AS first_received_at, l.received_at AS last_received_at,
       f.loan_amount AS first_amount, l.loan_amount AS last_amount,
       f.outcome AS first_outcome, l.outcome AS last_outcome, f.outcome <> l.outcome AS changed
FROM ordered f JOIN ordered l ON f.application_id = l.application_id
WHERE f.first_rank = 1 AND l.last_rank = 1 AND f.n >= 2
"""

APPLICATION_FUNNEL_SQL = DECISION_CTES + """,
m AS (
  SELECT strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m') AS submitted_month, application_id, 0 AS stage
  FROM loan_application
  UNION ALL SELECT strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m'), application_id, 1 FROM apps
  UNION ALL SELECT strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m'), application_id, 2 FROM profile
  UNION ALL SELECT strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m'), application_id, 3 FROM each_loan
  UNION ALL SELECT strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m'), application_id, 4 FROM each_loan
  WHERE decision = 'APPROVED')
SELECT submitted_month,
       count(DISTINCT application_id) FILTER (WHERE stage = 0)::BIGINT AS received,
       count(DISTINCT application_id) FILTER (WHERE stage = 1)::BIGINT AS valid,
       count(DISTINCT application_id) FILTER (WHERE stage = 2)::BIGINT AS profiled,
       count(DISTINCT application_id) FILTER (WHERE stage = 3)::BIGINT AS decided,
       count(DISTINCT application_id) FILTER (WHERE stage = 4)::BIGINT AS approved
FROM m GROUP BY submitted_month
"""

STAGE_ROW_RECONCILIATION_SQL = DECISION_CTES + """
SELECT 'raw:loan_application' AS stage, count(*)::BIGINT AS row_count FROM loan_application
UNION ALL SELECT 'raw:income_employment', count(*)::BIGINT FROM income_employment
UNION ALL SELECT 'raw:credit_history', count(*)::BIGINT FROM credit_history
UNION ALL SELECT 'raw:assets_liabilities', count(*)::BIGINT FROM assets_liabilities
UNION ALL SELECT 'raw:loan_history', count(*)::BIGINT FROM loan_history
UNION ALL SELECT 'valid:loan_application', count(*)::BIGINT FROM apps
UNION ALL SELECT 'valid:income_employment', count(*)::BIGINT FROM inc
UNION ALL SELECT 'valid:credit_history', count(*)::BIGINT FROM cr
UNION ALL SELECT 'valid:assets_liabilities', count(*)::BIGINT FROM ast
UNION ALL SELECT 'profile', count(*)::BIGINT FROM profile
UNION ALL SELECT 'decisions', count(*)::BIGINT FROM each_loan
UNION ALL SELECT 'approved', count(*)::BIGINT FROM each_loan WHERE decision = 'APPROVED'
"""

UNMATCHED_APPLICATIONS_SQL = DECISION_CTES + """,
ids AS (SELECT DISTINCT application_id FROM loan_application),
decided_ids AS (SELECT DISTINCT application_id FROM each_loan)
SELECT i.application_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM apps a WHERE a.application_id = i.application_id)
         THEN 'invalid_application'
       WHEN NOT EXISTS (SELECT 1 FROM inc WHERE inc.application_id = i.application_id) THEN 'no_income'
       WHEN NOT EXISTS (SELECT 1 FROM ast WHERE ast.application_id = i.application_id) THEN 'no_assets'
       WHEN NOT EXISTS (SELECT 1 FROM apps a JOIN cr ON a.customer_id = cr.customer_id
                        WHERE a.application_id = i.application_id) THEN 'no_credit'
       ELSE 'no_history' END AS reason
FROM ids i WHERE i.application_id NOT IN (SELECT application_id FROM decided_ids)
"""

DAILY_PARTITIONED_DECISIONS_SQL = DECISION_CTES + """
SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS submitted_date, application_id, customer_id,
       loan_amount, risk_category, dti_ratio, decision, interest_rate, approved_amount
FROM worst_decisions
"""

INCREMENTAL_UNDERWRITING_SQL = DECISION_CTES + """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS batch_date, application_id, customer_id,
       history_id, loan_amount, risk_category, dti_ratio, decision, interest_rate, approved_amount
FROM each_loan
"""

STREAMING_UNDERWRITING_SQL = DECISION_CTES + """
SELECT application_id, customer_id, history_id, loan_amount, risk_category, dti_ratio, decision,
       interest_rate, approved_amount
FROM each_loan
"""

STREAMING_DAILY_VOLUMES_SQL = """
SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS submitted_date,
       count(DISTINCT (application_id, received_at))::BIGINT AS versions,
       count(DISTINCT application_id)::BIGINT AS applications
FROM loan_application GROUP BY 1
"""


def _outcome_when(condition: str, decision: str) -> str:
    return f"""CASE WHEN bool_or({condition} AND {decision} = 'APPROVED') THEN 'APPROVED'
         WHEN bool_or({condition} AND {decision} = 'REVIEW_REQUIRED') THEN 'REVIEW_REQUIRED'
         WHEN bool_or({condition}) THEN 'REJECTED' ELSE 'NONE' END"""


POLICY_SWITCH_MATRIX_SQL = DECISION_CTES + f""",
with_history AS (
  SELECT p.*, w.worst_past_performance_score IS NOT NULL AS has_history,
    CASE WHEN p.credit_score IS NULL THEN NULL
         ELSE least(greatest((p.credit_score - 300) / (850 - 300) * 100, 0.0::DOUBLE), 100.0::DOUBLE)
    END * 0.35::DOUBLE + p.income_risk_score * 0.25::DOUBLE + p.employment_risk_score * 0.20::DOUBLE
      + p.asset_risk_score * 0.20::DOUBLE AS scaled_risk
  FROM priced p LEFT JOIN worst w ON p.customer_id = w.customer_id),
both_policies AS (
  SELECT *,
    CASE WHEN scaled_risk >= 80 AND dti_ratio <= 0.40::DOUBLE THEN 'APPROVED'
         WHEN scaled_risk >= 60 AND scaled_risk < 80 AND dti_ratio <= 0.35::DOUBLE THEN 'REVIEW_REQUIRED'
         ELSE 'REJECTED' END AS scaled_decision
  FROM with_history)
SELECT application_id,
       {_outcome_when('has_history', 'decision')} AS worst_history,
       {_outcome_when('TRUE', 'decision')} AS with_first_time,
       {_outcome_when('has_history', 'scaled_decision')} AS scaled_credit,
       {_outcome_when('TRUE', 'scaled_decision')} AS scaled_with_first_time
FROM both_policies GROUP BY application_id
"""
