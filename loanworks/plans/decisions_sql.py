"""Reference SQL (DuckDB dialect) for the decision queries.

Each constant is a complete query over views named after the five input
tables. The tests run them in DuckDB and compare with the Spark results. They
are written from the rules, not generated from the Spark code. Floating-point
literals are cast to DOUBLE because DuckDB reads ``0.35`` as a decimal.
"""

from __future__ import annotations

# Validated inputs, the applicant profile, factor scores, composite score,
# category and decision columns, as CTEs that the queries below build on.
DECISION_CTES = """
WITH
apps AS (
  SELECT * FROM loan_application
  WHERE application_id IS NOT NULL AND customer_id IS NOT NULL
    AND loan_amount IS NOT NULL AND loan_term_months IS NOT NULL),
inc AS (
  SELECT * FROM income_employment
  WHERE annual_income IS NOT NULL AND employment_status IS NOT NULL AND years_employed IS NOT NULL),
ast AS (
  SELECT * FROM assets_liabilities WHERE monthly_expenses IS NOT NULL AND savings_balance IS NOT NULL),
cr AS (
  SELECT * FROM credit_history WHERE credit_score IS NOT NULL AND total_existing_debt IS NOT NULL),
profile AS (
  SELECT a.application_id, a.customer_id, a.loan_amount, a.loan_term_months, a.submitted_at,
         a.received_at, i.annual_income, i.employment_status, i.years_employed, c.credit_score,
         c.total_existing_debt, c.bankruptcies, c.late_payments_count, s.monthly_expenses,
         s.savings_balance, s.asset_risk_score
  FROM apps a
  JOIN inc i ON a.application_id = i.application_id
  JOIN ast s ON a.application_id = s.application_id
  JOIN cr c ON a.customer_id = c.customer_id),
factors AS (
  SELECT *,
    CASE WHEN employment_status = 'Full-time' AND years_employed >= 1 AND annual_income >= 80000 THEN 100
         WHEN employment_status = 'Full-time' AND years_employed >= 1 THEN 80
         ELSE 60 END AS income_risk_score,
    CASE WHEN employment_status = 'Full-time' AND years_employed >= 5 THEN 100
         WHEN employment_status = 'Full-time' AND years_employed >= 2 THEN 80
         WHEN employment_status = 'Self-employed' THEN 70
         ELSE 50 END AS employment_risk_score
  FROM profile),
risk AS (
  SELECT *,
    credit_score * 0.35::DOUBLE + income_risk_score * 0.25::DOUBLE
      + employment_risk_score * 0.20::DOUBLE + asset_risk_score * 0.20::DOUBLE AS risk_score
  FROM factors),
scored AS (
  SELECT *,
    CASE WHEN risk_score >= 80 THEN 'LOW_RISK' WHEN risk_score >= 60 THEN 'MEDIUM_RISK'
         ELSE 'HIGH_RISK' END AS risk_category,
    (total_existing_debt + monthly_expenses * 12) / NULLIF(annual_income, 0) AS dti_ratio
  FROM risk),
decided AS (
  SELECT *,
    CASE WHEN risk_category = 'LOW_RISK' AND dti_ratio <= 0.40::DOUBLE THEN 'APPROVED'
         WHEN risk_category = 'MEDIUM_RISK' AND dti_ratio <= 0.35::DOUBLE THEN 'REVIEW_REQUIRED'
         ELSE 'REJECTED' END AS decision,
    CASE WHEN risk_category = 'LOW_RISK' THEN 0.05::DOUBLE
         WHEN risk_category = 'MEDIUM_RISK' THEN 0.07::DOUBLE
         ELSE 0.09::DOUBLE END AS interest_rate
  FROM scored),
priced AS (
  SELECT *, CASE WHEN decision = 'APPROVED' THEN loan_amount ELSE 0.0::DOUBLE END AS approved_amount
  FROM decided),
hist AS (
  SELECT *,
    CASE WHEN days_past_due_max = 0 THEN 100 WHEN days_past_due_max <= 30 THEN 70
         WHEN days_past_due_max <= 60 THEN 40 ELSE 0 END AS past_performance_score
  FROM loan_history WHERE customer_id IS NOT NULL),
worst AS (
  SELECT customer_id, min(past_performance_score) AS worst_past_performance_score
  FROM hist GROUP BY customer_id),
each_loan AS (
  SELECT p.*, h.history_id, h.days_past_due_max
  FROM priced p JOIN hist h ON p.customer_id = h.customer_id),
worst_decisions AS (
  SELECT p.*, w.worst_past_performance_score
  FROM priced p JOIN worst w ON p.customer_id = w.customer_id)
"""

APPLICANT_PROFILE_SQL = DECISION_CTES + "SELECT * FROM profile"

INCOME_EMPLOYMENT_SCORES_SQL = """
SELECT application_id, annual_income, employment_status, years_employed,
  CASE WHEN employment_status = 'Full-time' AND years_employed >= 1 AND annual_income >= 80000 THEN 100
       WHEN employment_status = 'Full-time' AND years_employed >= 1 THEN 80
       ELSE 60 END AS income_risk_score,
  CASE WHEN employment_status = 'Full-time' AND years_employed >= 5 THEN 100
       WHEN employment_status = 'Full-time' AND years_employed >= 2 THEN 80
       WHEN employment_status = 'Self-employed' THEN 70
       ELSE 50 END AS employment_risk_score
FROM income_employment
"""

APPLICATION_RISK_SCORES_SQL = DECISION_CTES + """
SELECT application_id, customer_id, loan_amount, loan_term_months, submitted_at, annual_income,
       employment_status, years_employed, credit_score, total_existing_debt, monthly_expenses,
       asset_risk_score, income_risk_score, employment_risk_score, risk_score, risk_category
FROM scored
"""

LOAN_DECISIONS_SQL = DECISION_CTES + """
SELECT application_id, customer_id, history_id, days_past_due_max, loan_amount, loan_term_months,
       annual_income, credit_score, risk_score, risk_category, dti_ratio, decision, interest_rate,
       approved_amount
FROM each_loan
"""

WORST_HISTORY_DECISIONS_SQL = DECISION_CTES + """
SELECT application_id, customer_id, loan_amount, loan_term_months, submitted_at, annual_income,
       employment_status, credit_score, worst_past_performance_score, risk_score, risk_category,
       dti_ratio, decision, interest_rate, approved_amount
FROM worst_decisions
"""

FIRST_TIME_BORROWER_DECISIONS_SQL = DECISION_CTES + """
SELECT p.application_id, p.customer_id, p.loan_amount, p.loan_term_months, p.submitted_at,
       p.annual_income, p.employment_status, p.credit_score, w.worst_past_performance_score,
       CASE WHEN p.credit_score >= 800 AND w.worst_past_performance_score >= 70 THEN 'LOW'
            WHEN p.credit_score >= 750 AND w.worst_past_performance_score >= 40 THEN 'MEDIUM'
            ELSE 'HIGH' END AS credit_risk_level,
       p.risk_score, p.risk_category, p.dti_ratio, p.decision, p.interest_rate, p.approved_amount
FROM priced p LEFT JOIN worst w ON p.customer_id = w.customer_id
"""

SCALED_CREDIT_DECISIONS_SQL = DECISION_CTES + """,
rescaled AS (
  SELECT *,
    CASE WHEN credit_score IS NULL THEN NULL
         ELSE least(greatest((credit_score - 300) / (850 - 300) * 100, 0.0::DOUBLE), 100.0::DOUBLE)
    END AS scaled_credit_score
  FROM worst_decisions),
rescored AS (
  SELECT * EXCLUDE (risk_score, risk_category, decision, interest_rate, approved_amount),
    scaled_credit_score * 0.35::DOUBLE + income_risk_score * 0.25::DOUBLE
      + employment_risk_score * 0.20::DOUBLE + asset_risk_score * 0.20::DOUBLE AS risk_score
  FROM rescaled),
recat AS (
  SELECT *,
    CASE WHEN risk_score >= 80 THEN 'LOW_RISK' WHEN risk_score >= 60 THEN 'MEDIUM_RISK'
         ELSE 'HIGH_RISK' END AS risk_category
  FROM rescored),
redecided AS (
  SELECT *,
    CASE WHEN risk_category = 'LOW_RISK' AND dti_ratio <= 0.40::DOUBLE THEN 'APPROVED'
         WHEN risk_category = 'MEDIUM_RISK' AND dti_ratio <= 0.35::DOUBLE THEN 'REVIEW_REQUIRED'
         ELSE 'REJECTED' END AS decision,
    CASE WHEN risk_category = 'LOW_RISK' THEN 0.05::DOUBLE
         WHEN risk_category = 'MEDIUM_RISK' THEN 0.07::DOUBLE
         ELSE 0.09::DOUBLE END AS interest_rate
  FROM recat)
SELECT application_id, customer_id, loan_amount, credit_score, scaled_credit_score, risk_score,
       risk_category, dti_ratio, decision, interest_rate,
       CASE WHEN decision = 'APPROVED' THEN loan_amount ELSE 0.0::DOUBLE END AS approved_amount
FROM redecided
"""

EXPENSE_TO_INCOME_RATIO_SQL = """
SELECT i.application_id, i.annual_income, s.monthly_expenses,
       s.monthly_expenses / NULLIF(i.annual_income / 12, 0) AS dti_ratio
FROM income_employment i JOIN assets_liabilities s ON i.application_id = s.application_id
"""
