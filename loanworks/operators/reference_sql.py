"""Reference SQL (DuckDB dialect) for the validation, version, history and quality operators.

Each constant is a complete query over views named after the five input
tables; the tests run them in DuckDB and compare with the Spark results.
Timestamps are stored with a UTC zone; ``AT TIME ZONE 'UTC'`` gives their
UTC wall-clock value for calendar parts.
"""

from __future__ import annotations

# Row count of each input table.
LOAD_LOAN_TABLES_SQL = """
SELECT 'loan_application' AS table_name, count(*)::BIGINT AS row_count FROM loan_application
UNION ALL SELECT 'income_employment', count(*)::BIGINT FROM income_employment
UNION ALL SELECT 'credit_history', count(*)::BIGINT FROM credit_history
UNION ALL SELECT 'assets_liabilities', count(*)::BIGINT FROM assets_liabilities
UNION ALL SELECT 'loan_history', count(*)::BIGINT FROM loan_history
"""

VALID_LOAN_APPLICATIONS_SQL = """
SELECT * FROM loan_application
WHERE application_id IS NOT NULL AND customer_id IS NOT NULL
  AND loan_amount IS NOT NULL AND loan_term_months IS NOT NULL
"""

VALID_INCOME_EMPLOYMENT_SQL = """
SELECT * FROM income_employment
WHERE annual_income IS NOT NULL AND employment_status IS NOT NULL AND years_employed IS NOT NULL
"""

VALID_CREDIT_HISTORY_SQL = """
SELECT * FROM credit_history WHERE credit_score IS NOT NULL AND total_existing_debt IS NOT NULL
"""

VALID_ASSETS_LIABILITIES_SQL = """
SELECT * FROM assets_liabilities WHERE monthly_expenses IS NOT NULL AND savings_balance IS NOT NULL
"""

# NULL count of each required field, before validation.
REQUIRED_NULL_COUNTS_SQL = """
SELECT 'loan_application' AS table_name, 'application_id' AS column_name,
       count(*) FILTER (WHERE application_id IS NULL)::BIGINT AS null_count FROM loan_application
UNION ALL SELECT 'loan_application', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL)::BIGINT FROM loan_application
UNION ALL SELECT 'loan_application', 'loan_amount', count(*) FILTER (WHERE loan_amount IS NULL)::BIGINT FROM loan_application
UNION ALL SELECT 'loan_application', 'loan_term_months', count(*) FILTER (WHERE loan_term_months IS NULL)::BIGINT FROM loan_application
UNION ALL SELECT 'income_employment', 'annual_income', count(*) FILTER (WHERE annual_income IS NULL)::BIGINT FROM income_employment
UNION ALL SELECT 'income_employment', 'employment_status', count(*) FILTER (WHERE employment_status IS NULL)::BIGINT FROM income_employment
UNION ALL SELECT 'income_employment', 'years_employed', count(*) FILTER (WHERE years_employed IS NULL)::BIGINT FROM income_employment
UNION ALL SELECT 'credit_history', 'credit_score', count(*) FILTER (WHERE credit_score IS NULL)::BIGINT FROM credit_history
UNION ALL SELECT 'credit_history', 'total_existing_debt', count(*) FILTER (WHERE total_existing_debt IS NULL)::BIGINT FROM credit_history
UNION ALL SELECT 'assets_liabilities', 'monthly_expenses', count(*) FILTER (WHERE monthly_expenses IS NULL)::BIGINT FROM assets_liabilities
UNION ALL SELECT 'assets_liabilities', 'savings_balance', count(*) FILTER (WHERE savings_balance IS NULL)::BIGINT FROM assets_liabilities
"""

# Rejected raw rows with the required fields they lack, in column order.
QUARANTINE_INVALID_ROWS_SQL = """
SELECT 'loan_application' AS table_name, application_id::BIGINT AS key_value,
       list_filter([CASE WHEN application_id IS NULL THEN 'application_id' END,
                    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                    CASE WHEN loan_amount IS NULL THEN 'loan_amount' END,
                    CASE WHEN loan_term_months IS NULL THEN 'loan_term_months' END],
                   lambda x: x IS NOT NULL) AS missing_columns
FROM loan_application
WHERE application_id IS NULL OR customer_id IS NULL OR loan_amount IS NULL OR loan_term_months IS NULL
UNION ALL
SELECT 'income_employment', application_id::BIGINT,
       list_filter([CASE WHEN annual_income IS NULL THEN 'annual_income' END,
                    CASE WHEN employment_status IS NULL THEN 'employment_status' END,
                    CASE WHEN years_employed IS NULL THEN 'years_employed' END], lambda x: x IS NOT NULL)
FROM income_employment
WHERE annual_income IS NULL OR employment_status IS NULL OR years_employed IS NULL
UNION ALL
SELECT 'credit_history', customer_id::BIGINT,
       list_filter([CASE WHEN credit_score IS NULL THEN 'credit_score' END,
                    CASE WHEN total_existing_debt IS NULL THEN 'total_existing_debt' END], lambda x: x IS NOT NULL)
FROM credit_history WHERE credit_score IS NULL OR total_existing_debt IS NULL
UNION ALL
SELECT 'assets_liabilities', application_id::BIGINT,
       list_filter([CASE WHEN monthly_expenses IS NULL THEN 'monthly_expenses' END,
                    CASE WHEN savings_balance IS NULL THEN 'savings_balance' END], lambda x: x IS NOT NULL)
FROM assets_liabilities WHERE monthly_expenses IS NULL OR savings_balance IS NULL
"""

PAST_PERFORMANCE = """
CASE WHEN days_past_due_max = 0 THEN 100 WHEN days_past_due_max <= 30 THEN 70
     WHEN days_past_due_max <= 60 THEN 40 ELSE 0 END
"""

CREDIT_HISTORY_ASSESSMENT_SQL = f"""
WITH paired AS (
  SELECT c.customer_id, h.history_id, c.credit_score, h.days_past_due_max,
         {PAST_PERFORMANCE.replace('days_past_due_max', 'h.days_past_due_max')} AS past_performance_score
  FROM credit_history c JOIN loan_history h ON c.customer_id = h.customer_id)
SELECT *,
  CASE WHEN credit_score >= 800 AND past_performance_score >= 70 THEN 'LOW'
       WHEN credit_score >= 750 AND past_performance_score >= 40 THEN 'MEDIUM'
       ELSE 'HIGH' END AS credit_risk_level
FROM paired
"""

PENALIZED_CREDIT_SCORE_SQL = """
SELECT customer_id, reported_at, credit_score, bankruptcies, late_payments_count,
  CASE WHEN bankruptcies > 0 THEN credit_score * 0.5::DOUBLE
       WHEN late_payments_count > 2 THEN credit_score * 0.8::DOUBLE
       ELSE credit_score::DOUBLE END AS final_credit_score
FROM credit_history
"""

CUSTOMER_REPAYMENT_PROFILE_SQL = f"""
WITH loans AS (
  SELECT DISTINCT customer_id, history_id, days_past_due_max FROM loan_history
  WHERE customer_id IS NOT NULL)
SELECT customer_id,
       count(*)::BIGINT AS past_loans,
       max(days_past_due_max)::INT AS worst_days_past_due,
       count(*) FILTER (WHERE days_past_due_max > 60)::BIGINT AS delinquent_loans,
       count(*) FILTER (WHERE days_past_due_max IS NULL OR days_past_due_max = -1)::BIGINT AS unreported_loans,
       min({PAST_PERFORMANCE})::INT AS worst_past_performance_score
FROM loans GROUP BY customer_id
"""

MONTHLY_DELINQUENCY_TREND_SQL = """
WITH loans AS (
  SELECT DISTINCT history_id, days_past_due_max, reported_at FROM loan_history),
monthly AS (
  SELECT strftime(reported_at AT TIME ZONE 'UTC', '%Y-%m') AS report_month,
         count(*)::BIGINT AS loans,
         count(*) FILTER (WHERE days_past_due_max > 60)::BIGINT AS delinquent_loans,
         count(*) FILTER (WHERE days_past_due_max IS NULL OR days_past_due_max = -1)::BIGINT AS unreported_loans
  FROM loans GROUP BY 1)
SELECT *, delinquent_loans / loans AS delinquency_rate FROM monthly
"""

TOP_HISTORY_CUSTOMERS_SQL = """
WITH per_customer AS (
  SELECT customer_id, count(DISTINCT history_id)::BIGINT AS past_loans
  FROM loan_history WHERE customer_id IS NOT NULL GROUP BY customer_id),
ranked AS (
  SELECT row_number() OVER (ORDER BY past_loans DESC, customer_id)::INT AS rank, customer_id,
         past_loans, past_loans / sum(past_loans) OVER () AS share_of_loans
  FROM per_customer)
SELECT * FROM ranked WHERE rank <= 20
"""

CURRENT_APPLICATIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) AS rn,
         count(DISTINCT received_at) OVER (PARTITION BY application_id) AS version_count
  FROM loan_application)
SELECT application_id, customer_id, loan_amount, loan_term_months, submitted_at, received_at,
       version_count::INT AS version_count
FROM ranked WHERE rn = 1
"""

LATEST_CREDIT_PULL_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY reported_at DESC) AS rn,
         count(DISTINCT reported_at) OVER (PARTITION BY customer_id) AS pull_count
  FROM credit_history)
SELECT customer_id, credit_score, total_existing_debt, bankruptcies, late_payments_count,
       reported_at, pull_count::INT AS pull_count
FROM ranked WHERE rn = 1
"""

CREDIT_HISTORY_VERSIONS_SQL = """
WITH pulls AS (SELECT DISTINCT * FROM credit_history),
versioned AS (
  SELECT *, lead(reported_at) OVER (PARTITION BY customer_id ORDER BY reported_at) AS valid_to
  FROM pulls)
SELECT customer_id, reported_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       credit_score, total_existing_debt, bankruptcies, late_payments_count
FROM versioned
"""

CREDIT_PULL_CHANGES_SQL = """
WITH pulls AS (SELECT DISTINCT * FROM credit_history),
paired AS (
  SELECT customer_id, reported_at, credit_score, total_existing_debt,
    lag(reported_at) OVER w AS previous_reported_at,
    lag(credit_score) OVER w AS previous_score,
    lag(total_existing_debt) OVER w AS previous_debt
  FROM pulls WINDOW w AS (PARTITION BY customer_id ORDER BY reported_at))
SELECT customer_id, previous_reported_at, reported_at, previous_score, credit_score,
       credit_score - previous_score AS score_change, total_existing_debt - previous_debt AS debt_change
FROM paired WHERE previous_reported_at IS NOT NULL
"""

LATE_APPLICATIONS_SQL = """
WITH versions AS (SELECT DISTINCT application_id, submitted_at, received_at FROM loan_application)
SELECT application_id, submitted_at, received_at,
       (epoch_us(received_at) - epoch_us(submitted_at)) / 3600000000.0::DOUBLE AS delay_hours
FROM versions
WHERE (epoch_us(received_at) - epoch_us(submitted_at)) / 3600000000.0::DOUBLE > 24
"""

APPLICATION_GAPS_SQL = """
WITH apps AS (
  SELECT DISTINCT application_id, customer_id, submitted_at FROM loan_application
  WHERE customer_id IS NOT NULL)
SELECT application_id, customer_id, submitted_at,
  row_number() OVER w::INT AS sequence_number,
  lag(application_id) OVER w AS previous_application_id,
  (epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w)) / 3600000000.0::DOUBLE AS gap_hours
FROM apps WINDOW w AS (PARTITION BY customer_id ORDER BY submitted_at, application_id)
"""

REPEAT_APPLICANTS_SQL = """
WITH apps AS (
  SELECT DISTINCT application_id, customer_id, submitted_at FROM loan_application
  WHERE customer_id IS NOT NULL),
gaps AS (
  SELECT customer_id,
    (epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w)) / 3600000000.0::DOUBLE AS gap_hours
  FROM apps WINDOW w AS (PARTITION BY customer_id ORDER BY submitted_at, application_id)),
per_customer AS (
  SELECT customer_id, count(*)::BIGINT AS applications,
         count(*) FILTER (WHERE gap_hours < 720)::BIGINT AS close_pairs, min(gap_hours) AS min_gap_hours
  FROM gaps GROUP BY customer_id)
SELECT * FROM per_customer WHERE close_pairs >= 1
"""


def _profile_columns(table: str, columns: list[tuple[str, str]]) -> str:
    """One UNION ALL branch per column: row, NULL, NaN, negative and distinct counts."""
    parts = []
    for name, kind in columns:
        nan = f"count(*) FILTER (WHERE isnan({name}))" if kind == "double" else "0"
        neg = f"count(*) FILTER (WHERE {name} < 0)" if kind in ("double", "int") else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*)::BIGINT AS row_count, "
            f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS null_count, ({nan})::BIGINT AS nan_count, "
            f"({neg})::BIGINT AS negative_count, count(DISTINCT {name})::BIGINT AS distinct_count "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


# Per-column quality figures of all five tables (24 rows).
COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _profile_columns(
            "loan_application",
            [("application_id", "int"), ("customer_id", "int"), ("loan_amount", "double"),
             ("loan_term_months", "int"), ("submitted_at", "ts"), ("received_at", "ts")],
        ),
        _profile_columns(
            "income_employment",
            [("application_id", "int"), ("annual_income", "double"), ("employment_status", "str"),
             ("years_employed", "double")],
        ),
        _profile_columns(
            "credit_history",
            [("customer_id", "int"), ("credit_score", "int"), ("total_existing_debt", "double"),
             ("bankruptcies", "int"), ("late_payments_count", "int"), ("reported_at", "ts")],
        ),
        _profile_columns(
            "assets_liabilities",
            [("application_id", "int"), ("monthly_expenses", "double"), ("savings_balance", "double"),
             ("asset_risk_score", "int")],
        ),
        _profile_columns(
            "loan_history",
            [("history_id", "int"), ("customer_id", "int"), ("days_past_due_max", "int"),
             ("reported_at", "ts")],
        ),
    ]
)


def _duplicates(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {key}::BIGINT AS key_value, count(*)::BIGINT AS row_count,
       count(DISTINCT t)::BIGINT AS distinct_rows
FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL".join(
    [
        _duplicates("loan_application", "application_id"),
        _duplicates("income_employment", "application_id"),
        _duplicates("credit_history", "customer_id"),
        _duplicates("assets_liabilities", "application_id"),
        _duplicates("loan_history", "history_id"),
    ]
)

ORPHAN_DETAIL_ROWS_SQL = """
SELECT 'income_employment' AS table_name, application_id, count(*)::BIGINT AS row_count
FROM income_employment i
WHERE application_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM loan_application a WHERE a.application_id = i.application_id)
GROUP BY application_id
UNION ALL
SELECT 'assets_liabilities', application_id, count(*)::BIGINT
FROM assets_liabilities s
WHERE application_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM loan_application a WHERE a.application_id = s.application_id)
GROUP BY application_id
"""
