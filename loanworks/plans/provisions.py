"""Money set aside for expected losses on booked loans.

Each loan is in a stage of arrears at every month's end. How often all loans
moved from one stage to another gives the chance that a loan defaults within a
year, and what is still to be paid on it gives the loss that would follow.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.operators.versions import current_applications
from loanworks.plans.servicing import CLOSING_DAY, loan_periods
from loanworks.sources.tables import LoanTables

STAGE_DAYS = (0, 30, 60)  # the most days past due in stages 0, 1 and 2
DEFAULT = len(STAGE_DAYS)
MONTHS_AHEAD = 12

STAGED_SCHEMA = "application_id long, stages array<int>, arrears_cents long, instalments long, instalment_cents long"
RATES_SCHEMA = "from_stage int, to_stage int, moves long, rate double"


def arrears_stage(days: Column) -> Column:
    stage = F.lit(DEFAULT)
    for number, most in reversed(list(enumerate(STAGE_DAYS))):
        stage = F.when(days <= most, F.lit(number)).otherwise(stage)
    return stage


def staged_loans(ledger: DataFrame, closing: dt.date = CLOSING_DAY) -> DataFrame:
    """Each loan's stage at every month's end from its first instalment on, with what it owes and its latest instalment.

    ``closing`` is the last day of a month.
    """

    def month_ends(period: Column) -> Column:
        ends = F.transform(F.sequence(F.trunc(period["day"], "month"), F.trunc(period["until"], "month"), F.expr("interval 1 month")), F.last_day)
        late = F.filter(ends, lambda end: end <= period["until"])
        return F.transform(late, lambda end: arrears_stage(F.coalesce(F.datediff(end, period["since"]), F.lit(0))))

    due = F.filter("steps", lambda s: s["instalment"].isNotNull())
    last = F.element_at("steps", -1)
    loans = loan_periods(ledger, closing).withColumn("due", due)
    since_first = F.filter("periods", lambda p: p["day"] >= F.element_at("due", 1)["day"])
    return loans.select(
        "application_id",
        F.flatten(F.transform(since_first, month_ends)).alias("stages"),
        F.greatest(last["due"] - last["paid"], F.lit(0)).alias("arrears_cents"),
        "instalments",
        F.element_at("due", -1)["instalment"].cast("long").alias("instalment_cents"),
    )


def stage_rates(staged: DataFrame) -> DataFrame:
    """How often loans moved from one stage to another between month-ends; staying counts as a move."""
    later = F.slice("stages", F.lit(2), F.size("stages"))
    moves = F.filter(F.arrays_zip(F.col("stages").alias("from_stage"), later.alias("to_stage")), lambda m: m["to_stage"].isNotNull())
    counts = staged.select(F.inline(moves)).groupBy("from_stage", "to_stage").agg(F.count("*").alias("moves"))
    totals = counts.groupBy("from_stage").agg(F.sum("moves").alias("total"))
    return counts.join(F.broadcast(totals), "from_stage").select("from_stage", "to_stage", "moves", (F.col("moves") / F.col("total")).alias("rate"))


def default_chances(rates: Mapping[tuple[int, int], float], months: int = MONTHS_AHEAD) -> list[float]:
    """The chance to be in default after some months, by the stage a loan starts in.

    Default is never left, nor is a stage that no loan has moved out of.
    """
    stages = range(DEFAULT + 1)
    kept = [i == DEFAULT or not any((i, j) in rates for j in stages) for i in stages]
    chances = [float(i == DEFAULT) for i in stages]
    for _ in range(months):
        chances = [chances[i] if kept[i] else sum(rates.get((i, j), 0.0) * chances[j] for j in stages) for i in stages]
    return chances


def loan_loss_provisions(spark: SparkSession, tables: LoanTables, ledger: DataFrame, folder: str) -> DataFrame:
    """Each booked loan's exposure, its chance of default within a year, and the money to set aside for it.

    Exposure is what the loan is behind by, plus its instalments to come at the
    latest amount. The rates between stages are written to ``stage_rates`` below ``folder``.
    """
    staged_loans(ledger).write.parquet(f"{folder}/staged_loans")
    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{folder}/staged_loans")
    stage_rates(staged).coalesce(1).write.parquet(f"{folder}/stage_rates")
    rates = spark.read.schema(RATES_SCHEMA).parquet(f"{folder}/stage_rates").collect()  # a row for each pair of stages
    chances = default_chances({(r["from_stage"], r["to_stage"]): r["rate"] for r in rates})

    terms = current_applications(tables).select("application_id", "loan_term_months")
    to_come = F.greatest(F.col("loan_term_months") - F.col("instalments"), F.lit(0)) * F.col("instalment_cents")
    stage = F.element_at("stages", -1)
    return (
        staged.join(terms, "application_id", "left")
        .select(
            "application_id",
            stage.alias("stage"),
            (F.col("arrears_cents") + F.when(F.col("loan_term_months").isNotNull(), to_come).otherwise(0)).alias("exposure_cents"),
            F.element_at(F.array(*[F.lit(c) for c in chances]), stage + 1).alias("default_probability"),
        )
        .withColumn("provision_cents", F.col("exposure_cents") * F.col("default_probability"))
    )
