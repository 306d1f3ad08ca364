"""Declared schemas of the five input tables and the approved-loans output.

Every column is nullable, so that validation has something to reject. The
required fields are those a row must carry to be underwritten at all.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAN_APPLICATION = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("loan_amount", T.DoubleType()),
        T.StructField("loan_term_months", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

INCOME_EMPLOYMENT = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("annual_income", T.DoubleType()),
        T.StructField("employment_status", T.StringType()),
        T.StructField("years_employed", T.DoubleType()),
    ]
)

CREDIT_HISTORY = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("total_existing_debt", T.DoubleType()),
        T.StructField("bankruptcies", T.IntegerType()),
        T.StructField("late_payments_count", T.IntegerType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

ASSETS_LIABILITIES = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("monthly_expenses", T.DoubleType()),
        T.StructField("savings_balance", T.DoubleType()),
        T.StructField("asset_risk_score", T.IntegerType()),
    ]
)

LOAN_HISTORY = T.StructType(
    [
        T.StructField("history_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("days_past_due_max", T.IntegerType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

LOAN_LEDGER = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("amount_cents", T.IntegerType()),
        T.StructField("booked_at", T.TimestampType()),
    ]
)

COLLATERAL_PLEDGE = T.StructType(
    [
        T.StructField("pledge_id", T.LongType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("appraised_value", T.DoubleType()),
        T.StructField("appraised_at", T.TimestampType()),
    ]
)

# Table name -> declared schema, in the order the job reads them.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "loan_application": LOAN_APPLICATION,
    "income_employment": INCOME_EMPLOYMENT,
    "credit_history": CREDIT_HISTORY,
    "assets_liabilities": ASSETS_LIABILITIES,
    "loan_history": LOAN_HISTORY,
}

# Tables about booked loans and their security, which underwriting itself does not read.
SERVICING_SCHEMAS: dict[str, T.StructType] = {
    "loan_ledger": LOAN_LEDGER,
    "collateral_pledge": COLLATERAL_PLEDGE,
}

# Fields a row must carry to pass validation, per validated table.
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    "loan_application": ("application_id", "customer_id", "loan_amount", "loan_term_months"),
    "income_employment": ("annual_income", "employment_status", "years_employed"),
    "credit_history": ("credit_score", "total_existing_debt"),
    "assets_liabilities": ("monthly_expenses", "savings_balance"),
}

# Natural key of each table: the column meant to identify one row.
NATURAL_KEYS: dict[str, str] = {
    "loan_application": "application_id",
    "income_employment": "application_id",
    "credit_history": "customer_id",
    "assets_liabilities": "application_id",
    "loan_history": "history_id",
}

# Columns of the approved-loans table, in output order.
APPROVED_SCHEMA = (
    "application_id bigint, customer_id bigint, loan_amount double, approved_amount double, interest_rate double, "
    "risk_category string, credit_score int, annual_income double, loan_term_months int"
)
APPROVED_COLUMNS: tuple[str, ...] = tuple(column.split()[0] for column in APPROVED_SCHEMA.split(", "))
