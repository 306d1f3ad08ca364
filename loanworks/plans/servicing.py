"""Booked loans after the decision: how they are repaid, and what that says about the policy.

The payment ledger is first reduced to one row per loan and day. That is
combined before the shuffle, so an account with a large share of all entries
costs no more than any other, and a loan's rows are bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanworks.functions import rules
from loanworks.functions.timeparts import utc_date
from loanworks.operators.versions import current_applications
from loanworks.plans.decisions import decisions
from loanworks.policy import WORST_HISTORY_POLICY
from loanworks.sources.tables import LoanTables

CLOSING_DAY = dt.date(2026, 12, 31)
SERIOUS_DAYS = 60  # a loan more days past due than this is seriously delinquent
NO_DECISION = "NONE"


def daily_balances(ledger: DataFrame, closing: dt.date = CLOSING_DAY) -> DataFrame:
    """Running totals owed and paid after each day on which a loan has entries.

    ``until`` is the last day for which the totals hold. Copies of an entry
    count once; entries without a loan or an amount, and those after
    ``closing``, do not count.
    """
    def amount(kind: str) -> Column:
        return F.when(F.col("entry_type") == kind, F.col("amount_cents"))

    entries = (
        ledger.where("application_id is not null and amount_cents is not null")
        .select("entry_id", "application_id", amount("DUE").alias("due"), amount("PAID").alias("paid"), utc_date("booked_at").alias("day"))
        .dropDuplicates(["entry_id"])
        .where(F.col("day") <= F.lit(closing))
    )
    days = entries.groupBy("application_id", "day").agg(
        F.sum(F.coalesce("due", F.lit(0))).alias("due"),
        F.sum(F.coalesce("paid", F.lit(0))).alias("paid"),
        F.count("due").alias("instalments"),
        F.max("due").alias("instalment"),
    )
    by_day = Window.partitionBy("application_id").orderBy("day")
    return days.select(
        "application_id",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(closing)).alias("until"),
        F.sum("due").over(by_day).alias("due"),
        F.sum("paid").over(by_day).alias("paid"),
        "instalments",
        "instalment",
    )


def days_late(period: Column) -> Column:
    """How many days past due a loan is at the end of a period."""
    return F.coalesce(F.datediff(period["until"], period["since"]), F.lit(0))


def loan_periods(ledger: DataFrame, closing: dt.date = CLOSING_DAY) -> DataFrame:
    """One row per loan with its daily totals (``steps``) and the ``periods`` between its entries, in order.

    ``since`` is the first day by which more was due than has been paid in that
    period; it is null while the loan is not late. Accounts without an instalment are no loans.
    """
    steps = F.sort_array(F.collect_list(F.struct("day", "until", "due", "paid", "instalment"))).alias("steps")
    loans = (
        daily_balances(ledger, closing).groupBy("application_id")
        .agg(steps, F.sum("instalments").alias("instalments")).where("instalments > 0")
    )

    def period(step: Column) -> Column:
        unpaid = F.filter("steps", lambda s: (s["day"] <= step["day"]) & (s["due"] > step["paid"]))
        return F.struct(step["day"].alias("day"), step["until"].alias("until"), F.try_element_at(unpaid, F.lit(1))["day"].alias("since"))

    return loans.withColumn("periods", F.transform("steps", period))


def settled_loans(ledger: DataFrame, closing: dt.date = CLOSING_DAY) -> DataFrame:
    """One row per loan: its totals, how late it is and was at worst, and when it became seriously late."""
    serious = F.filter("periods", lambda p: days_late(p) > SERIOUS_DAYS)
    last = F.element_at("steps", -1)
    return loan_periods(ledger, closing).select(
        "application_id",
        last["due"].alias("due_cents"),
        last["paid"].alias("paid_cents"),
        F.greatest(last["due"] - last["paid"], F.lit(0)).alias("arrears_cents"),
        days_late(F.element_at("periods", -1)).alias("days_past_due"),
        F.array_max(F.transform("periods", days_late)).alias("days_past_due_max"),
        F.array_min(
            F.transform(serious, lambda p: F.greatest(p["day"], F.date_add(p["since"], SERIOUS_DAYS + 1)))
        ).alias("serious_since"),
    )


def loan_repayment_status(ledger: DataFrame) -> DataFrame:
    """What each booked loan owes and has paid, and how late it is now and was at worst."""
    return settled_loans(ledger).drop("serious_since")


def vintage_delinquency(tables: LoanTables, ledger: DataFrame, closing: dt.date = CLOSING_DAY) -> DataFrame:
    """For each month of applications, the share of its loans that was ever seriously late, by calendar month.

    Loans are counted per pair of months first. What is spread over the
    calendar afterwards is one row per month of applications.
    """
    submitted = current_applications(tables).select("application_id", "submitted_at").where(utc_date("submitted_at") <= F.lit(closing))
    loans = settled_loans(ledger, closing).join(submitted, "application_id")
    counts = loans.groupBy(
        F.trunc(utc_date("submitted_at"), "month").alias("submitted"), F.trunc("serious_since", "month").alias("turned")
    ).agg(F.count("*").alias("n"))
    vintages = counts.groupBy("submitted").agg(F.sum("n").alias("loans"), F.collect_list(F.struct("turned", "n")).alias("turns"))
    months = F.sequence("submitted", F.trunc(F.lit(closing), "month"), F.expr("interval 1 month"))
    by_then = F.filter("turns", lambda t: t["turned"] <= F.col("report"))
    late = F.aggregate(by_then, F.lit(0).cast("long"), lambda total, t: total + t["n"])
    return vintages.withColumn("report", F.explode(months)).select(
        F.date_format("submitted", "yyyy-MM").alias("submitted_month"),
        F.date_format("report", "yyyy-MM").alias("report_month"),
        "loans",
        late.alias("delinquent_loans"),
        (late / F.col("loans")).alias("delinquency_rate"),
    )


def outcomes_by_policy(tables: LoanTables, lo: float = 300.0, hi: float = 850.0) -> DataFrame:
    """Per application, the distinct ``outcomes`` (policy, decision, risk category) under the default policy and with rescaled bureau scores.

    Both policies decide the same rows, so one frame gives both.
    """
    policy = WORST_HISTORY_POLICY
    score = rules.weighted_risk_score(
        rules.scaled_credit_score("credit_score", lo, hi), "income_risk_score", "employment_risk_score", "asset_risk_score", policy
    )
    decided = decisions(tables, policy).withColumn("scaled_category", rules.risk_category(score, policy))
    both = F.array(
        _outcome("default", F.col("decision"), F.col("risk_category")),
        _outcome("scaled", rules.loan_decision("scaled_category", "dti_ratio", policy), F.col("scaled_category")),
    )
    each = decided.select("application_id", F.explode(both).alias("outcome"))
    return each.groupBy("application_id").agg(F.collect_set("outcome").alias("outcomes"))


def _outcome(policy: str, decision: Column, category: Column) -> Column:
    return F.struct(F.lit(policy).alias("policy"), decision.alias("decision"), category.alias("risk_category"))


def policy_backtest(tables: LoanTables, ledger: DataFrame) -> DataFrame:
    """How loans were repaid, by what the policy says about their applications.

    Covers the default policy and the one with rescaled bureau scores. Loans
    were booked without regard to either. A loan whose application has several
    outcomes counts under each; one without any counts under ``NONE``.
    """
    none = F.array(*[_outcome(policy, F.lit(NO_DECISION), F.lit(NO_DECISION)) for policy in ("default", "scaled")])
    judged = settled_loans(ledger).join(outcomes_by_policy(tables), "application_id", "left")
    serious = F.count_if(F.col("days_past_due_max") > SERIOUS_DAYS)
    return judged.select("*", F.inline(F.coalesce("outcomes", none))).groupBy("policy", "decision", "risk_category").agg(
        F.count("*").alias("loans"),
        serious.alias("delinquent_loans"),
        (serious / F.count("*")).alias("delinquency_rate"),
        F.sum("due_cents").alias("due_cents"),
        F.sum("arrears_cents").alias("arrears_cents"),
    )
