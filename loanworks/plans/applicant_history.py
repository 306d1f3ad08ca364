"""What was on record about each applicant at the moment of applying, for training and scoring models.

Nothing that was reported, received or booked later is used, so a model that
learns from old applications sees what it will see when it scores new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanworks.functions.timeparts import MICROS_PER_DAY
from loanworks.operators.asof import known_at
from loanworks.operators.skew import spread
from loanworks.operators.versions import current_applications
from loanworks.plans.servicing import SERIOUS_DAYS, daily_balances
from loanworks.sources.tables import LoanTables

CREDIT_COLUMNS = ("credit_score", "total_existing_debt", "bankruptcies", "late_payments_count", "reported_at")


def _after(moment: str) -> Column:
    """The first microsecond at which a row with this timestamp lies in the past."""
    return F.unix_micros(moment) + 1


def credit_facts(tables: LoanTables) -> DataFrame:
    return tables.credit_history.select("customer_id", _after("reported_at").alias("at"), F.struct(*CREDIT_COLUMNS).alias("credit"))


def past_loan_facts(tables: LoanTables) -> DataFrame:
    """Past loans per customer and report, so an account with very many loans has few rows.

    Copies of a loan share its customer and report, so they meet where the loans are counted.
    """
    late = (F.col("days_past_due_max") > SERIOUS_DAYS).alias("late")
    loans = tables.loan_history.select("customer_id", _after("reported_at").alias("at"), "history_id", late)
    known = spread(loans, "customer_id", "at").where("customer_id is not null").dropDuplicates(["customer_id", "at", "history_id"])
    return known.groupBy("customer_id", "at").agg(F.count("*").alias("past_loans"), F.count_if("late").alias("delinquent_loans"))


def first_receipts(tables: LoanTables) -> DataFrame:
    """When each application of a customer was first received."""
    received = tables.loan_application.where("customer_id is not null")
    return received.groupBy("customer_id", "application_id").agg(F.min(_after("received_at")).alias("at"))


def arrears_facts(tables: LoanTables, ledger: DataFrame) -> DataFrame:
    """Changes in what a customer's loans are behind by, from the day after each.

    A loan counts from its first instalment on, and for a customer only once the
    application is received.
    """
    by_day = Window.partitionBy("application_id").orderBy("day")
    behind = F.when(F.sum("instalments").over(by_day) > 0, F.greatest(F.col("due") - F.col("paid"), F.lit(0))).otherwise(0)
    days = daily_balances(spread(ledger, "entry_id")).withColumn("behind", behind)
    change = F.col("behind") - F.coalesce(F.lag("behind").over(by_day), F.lit(0))
    changes = days.select("application_id", ((F.unix_date("day") + 1) * F.lit(MICROS_PER_DAY)).alias("known"), change.alias("arrears_cents"))
    loans = changes.where("arrears_cents != 0").join(first_receipts(tables), "application_id")
    return loans.select("customer_id", F.greatest("known", "at").alias("at"), "arrears_cents")


def on_record(tables: LoanTables, applications: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Add to each application what was known about its customer when it was submitted.

    ``applications`` has ``application_id``, ``customer_id`` and ``submitted_at``. Arrears on
    earlier loans are added if a ``ledger`` is given, as they were at the end of the day before.
    Without a record or a customer, the bureau figures are null and the counts 0.
    """
    earlier = first_receipts(tables).select("customer_id", "at", F.lit(1).alias("earlier_applications"))
    facts, counts = [credit_facts(tables), past_loan_facts(tables), earlier], ["past_loans", "delinquent_loans", "earlier_applications"]
    if ledger is not None:
        facts.append(arrears_facts(tables, ledger))
        counts.append("arrears_cents")
    known = known_at(applications.withColumn("at", F.unix_micros("submitted_at")), facts, "customer_id", counts, "credit")
    return known.select(*applications.columns, "credit.*", *counts)


def application_history_features(tables: LoanTables, ledger: DataFrame) -> DataFrame:
    """One row per application: its customer's bureau record, past loans, earlier applications and arrears when it was submitted."""
    tables = tables.replace(loan_application=spread(tables.loan_application, "application_id"))
    return on_record(tables, current_applications(tables).select("application_id", "customer_id", "submitted_at"), ledger)
