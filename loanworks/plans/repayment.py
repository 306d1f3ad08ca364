"""Repayment plans of approved loans, to the cent.

Every month a twelfth of the yearly interest is added to the unpaid balance,
rounded half up to whole cents, and then an instalment is paid. Plans are
worked out for a batch of loans at a time, month by month, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.plans.lifecycle import clean_decisions
from loanworks.policy import APPROVED
from loanworks.sources.tables import LoanTables

INTEREST_PART = 240  # a month's interest is this part of the balance: 5% a year
LARGEST_LOAN = 1e12

PLAN_SCHEMA = (
    "application_id long, customer_id long, principal_cents long, instalments int, instalment_cents long, "
    "last_instalment_cents long, interest_cents long"
)
INSTALMENT_SCHEMA = "application_id long, number int, paid_cents long, interest_cents long, principal_cents long, balance_cents long"


def months_of(balance: np.ndarray, instalment: np.ndarray, limit: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Each month's loans that still owe: their places, what they pay, the interest in it, and the balance left.

    A loan ends when it is paid off, after ``limit`` months, or when its
    instalment no longer covers the interest, as it would then never end.
    """
    at, month = np.arange(len(balance)), 0
    while len(at):
        month += 1
        interest = (balance + INTEREST_PART // 2) // INTEREST_PART
        paid = np.minimum(balance + interest, instalment)
        left = balance + interest - paid
        yield at, paid, interest, left
        on = (left > 0) & (left < balance) & (month < limit)
        at, balance, instalment, limit = at[on], left[on], instalment[on], limit[on]


def smallest_instalment(principal: np.ndarray, term: np.ndarray) -> np.ndarray:
    """The smallest whole instalment that clears each loan within its term.

    Rounding moves the balance by at most half a cent a month, which half a cent
    more or less in each instalment makes up for. So the answer lies within a cent of
    the annuity formula; the search between these bounds allows for inexact floats.
    """
    rate = 1 / INTEREST_PART
    annuity = principal * rate / -np.expm1(-term * np.log1p(rate))
    slack = 2 + annuity * 1e-9
    low = np.maximum(np.floor(annuity - slack).astype(np.int64), 0)  # too small
    high = np.ceil(annuity + slack).astype(np.int64)  # large enough
    while (high - low > 1).any():
        middle = (low + high) // 2
        owed = principal.copy()
        for at, _, _, left in months_of(principal, middle, term):
            owed[at] = left
        low, high = np.where(owed > 0, middle, low), np.where(owed > 0, high, middle)
    return high


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for loans in batches:
        principal, term = loans["principal_cents"].to_numpy(np.int64), loans["loan_term_months"].to_numpy(np.int64)
        instalment = smallest_instalment(principal, term)
        count, last, total = (np.zeros(len(loans), np.int64) for _ in range(3))
        for at, paid, interest, _ in months_of(principal, instalment, term):
            count[at] += 1
            last[at] = paid
            total[at] += interest
        yield loans[["application_id", "customer_id", "principal_cents"]].assign(
            instalments=count, instalment_cents=instalment, last_instalment_cents=last, interest_cents=total
        )


def _instalments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for plans in batches:
        ids = plans["application_id"].to_numpy()
        columns = [plans[c].to_numpy(np.int64) for c in ("principal_cents", "instalment_cents", "instalments")]
        for number, (at, paid, interest, left) in enumerate(months_of(*columns), 1):
            yield pd.DataFrame({
                "application_id": ids[at], "number": number, "paid_cents": paid, "interest_cents": interest,
                "principal_cents": paid - interest, "balance_cents": left,
            })


def approved_applications(tables: LoanTables) -> DataFrame:
    """The current version of each application with an approved decision."""
    approved = clean_decisions(tables).where(F.col("decision") == APPROVED)
    return approved.select("application_id", "customer_id", "loan_amount", "loan_term_months").dropDuplicates(["application_id"])


def repayment_plans(spark: SparkSession, tables: LoanTables, folder: str) -> DataFrame:
    """The repayment plan of every approved loan.

    Writes three tables below ``folder``: ``plans``, ``instalments`` with every
    single payment, and ``unusable`` with approved applications whose amount
    or term allows no plan. Returns the plans.
    """
    approved = approved_applications(tables)
    approved.write.parquet(f"{folder}/approved")
    approved = spark.read.schema(approved.schema).parquet(f"{folder}/approved")
    usable = F.coalesce((F.col("loan_term_months") >= 1) & F.col("loan_amount").between(0.01, LARGEST_LOAN), F.lit(False))
    approved.where(~usable).write.parquet(f"{folder}/unusable")
    loans = approved.where(usable).select(
        "application_id", "customer_id", F.round(F.col("loan_amount") * 100).cast("long").alias("principal_cents"), "loan_term_months"
    )
    loans.mapInPandas(_plans, PLAN_SCHEMA).write.parquet(f"{folder}/plans")
    plans = spark.read.schema(PLAN_SCHEMA).parquet(f"{folder}/plans")
    plans.mapInPandas(_instalments, INSTALMENT_SCHEMA).write.parquet(f"{folder}/instalments")
    return plans
