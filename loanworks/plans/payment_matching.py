"""Find the loans that payments without a known loan were probably meant for.

Payments and instalments fit if their amounts are equal and their days close.
The best fits are accepted first, and a loan gets no more than it is behind by.
Fits are never listed as pairs, whose number grows with the square of the
payments of one amount. Payments of one amount are given out in order instead; if
there are very many, those of one stretch of days. Such groups only meet in loans
with instalments in several of them: when a loan is full depends on what it gets
elsewhere. So all groups are decided at once from a guess of when these loans are
full, and again from what came of it, until nothing changes. The best fits are
right from the first time on, and every further time settles at least the next
one, so the end is the same as deciding one by one.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanworks.functions.timeparts import utc_date
from loanworks.plans.servicing import CLOSING_DAY, settled_loans

DAYS_APART = 5

# A loan is ``alone`` if all its instalments are in one stretch. ``days_apart`` and ``payment_id`` say which payment an instalment got, if any.
INSTALMENTS = "instalment_id long, application_id long, amount_cents long, day int, stretch int, room long, alone boolean, days_apart int, payment_id long"
DECIDED = pa.schema([
    ("instalment_id", pa.int64()), ("application_id", pa.int64()), ("amount_cents", pa.int64()), ("day", pa.int32()), ("stretch", pa.int32()),
    ("room", pa.int64()), ("alone", pa.bool_()), ("days_apart", pa.int32()), ("payment_id", pa.int64()), ("changed", pa.bool_()),
])
ROWS_PER_BATCH = 50_000
ROWS_TOGETHER = 200_000  # an amount with more rows is split into stretches of days
def unassigned_payments(entries: DataFrame, loans: DataFrame) -> DataFrame:
    """Payments whose application is missing or has no loan."""
    paid = entries.where("entry_type = 'PAID' and amount_cents > 0")
    # Missing applications never meet a loan, and would gather in one task of the join.
    known = paid.where("application_id is not null").join(loans, "application_id", "left_anti")
    return paid.where("application_id is null").unionByName(known).select(F.col("entry_id").alias("payment_id"), "amount_cents", "day")


def unpaid_instalments(entries: DataFrame, loans: DataFrame) -> DataFrame:
    """Instalments of loans in arrears; ``room`` is what the loan is behind by."""
    due = entries.where("entry_type = 'DUE' and amount_cents > 0").join(loans, "application_id").where("amount_cents <= arrears_cents")
    return due.select(F.col("entry_id").alias("instalment_id"), "application_id", "amount_cents", "day", F.col("arrears_cents").alias("room"))


def with_stretches(payments: DataFrame, instalments: DataFrame, rows_together: int = ROWS_TOGETHER) -> tuple[DataFrame, DataFrame]:
    """Number the ``stretch`` of days of each row, for its amount; rows of different stretches are too far apart to fit.

    Instalments of a stretch without payments are left out. What remains of an
    amount is one stretch if it has at most ``rows_together`` rows.
    """
    days = payments.select("amount_cents", "day", F.lit(1).alias("paid")).unionByName(instalments.select("amount_cents", "day", F.lit(0).alias("paid")))
    in_order = Window.partitionBy("amount_cents").orderBy("day")
    starts = F.coalesce(F.col("day") - F.lag("day").over(in_order) > DAYS_APART, F.lit(False)).cast("int")
    days = days.groupBy("amount_cents", "day").agg(F.max("paid").alias("paid"), F.count("*").alias("n")).withColumn("starts", starts)
    days = days.withColumn("stretch", F.sum("starts").over(in_order).cast("int"))
    days = days.withColumn("paid", F.max("paid").over(Window.partitionBy("amount_cents", "stretch"))).where("paid = 1")
    few = F.sum("n").over(Window.partitionBy("amount_cents")) <= rows_together
    days = days.select("amount_cents", "day", F.when(few, 0).otherwise(F.col("stretch")).alias("stretch"))
    group, loan = F.struct("amount_cents", "stretch"), Window.partitionBy("application_id")
    placed = instalments.join(days, ["amount_cents", "day"]).withColumn("alone", F.min(group).over(loan) == F.max(group).over(loan))
    return payments.join(days, ["amount_cents", "day"]), placed


def with_full_after(instalments: DataFrame) -> DataFrame:
    """Add after which payment each instalment's loan has no room for it: ``full_apart`` and ``full_payment``, null if it always has.

    A loan's payments are summed up in order. An instalment looks for the first sum that leaves too little
    room for it; its own payment does not count against it. Loans that are alone need no such guess.
    """
    alone = instalments.where("alone").withColumns({"full_apart": F.lit(None).cast("int"), "full_payment": F.lit(None).cast("long")})
    instalments = instalments.where("not alone")
    loan = Window.partitionBy("application_id")
    got = F.col("payment_id").isNotNull()
    summed = instalments.withColumn(
        "total", F.when(got, F.sum(F.when(got, F.col("amount_cents"))).over(loan.orderBy(F.col("days_apart").asc_nulls_last(), "payment_id")))
    )
    leaves = F.when(F.col("total") <= F.col("room"), F.col("room")).otherwise(F.col("room") - F.col("amount_cents"))
    payment = F.when(got, F.struct("days_apart", "payment_id"))
    # Each instalment stands once for its sum and once for the room it needs.
    places = F.array(F.struct(F.col("total").alias("at"), payment.alias("by")), F.struct(leaves.alias("at"), F.lit(None).cast("struct<days_apart:int,payment_id:long>").alias("by")))
    placed = summed.select("*", F.posexplode(places).alias("asks", "place")).where("place.at is not null")
    later = loan.orderBy("place.at", "asks").rowsBetween(0, Window.unboundedFollowing)
    full = placed.withColumn("full", F.min("place.by").over(later)).where("asks = 1")
    return alone.unionByName(full.select(*instalments.columns, F.col("full.days_apart").alias("full_apart"), F.col("full.payment_id").alias("full_payment")))


def give_out(amount: int, payments: list[tuple[int, int]], instalments: list[tuple]) -> dict[int, tuple[int, int]]:
    """What each instalment of one amount gets: days apart and payment.

    ``payments`` are (id, day), and ``instalments`` (id, day, loan, room, alone, full_apart,
    full_payment), both in order of id.
    """
    room = {loan: left for _, _, loan, left, alone, *_ in instalments if alone}
    waiting: dict[int, deque] = {}
    for instalment, day, loan, _, _, *full in instalments:
        waiting.setdefault(day, deque()).append((instalment, loan, None if full[0] is None else tuple(full)))

    def first(day: int, fit: tuple[int, int]) -> int | None:
        queue = waiting.get(day)
        while queue:
            instalment, loan, full = queue[0]
            if room.get(loan, amount) >= amount and (full is None or full >= fit):
                return instalment
            queue.popleft()  # a full loan stays full
        return None

    got = {}
    for apart in range(DAYS_APART + 1):
        left = []
        for payment, day in payments:
            fits = [(found, due) for due in (day - apart, day + apart) if (found := first(due, (apart, payment))) is not None]
            if not fits:
                left.append((payment, day))
                continue
            instalment, due = min(fits)
            loan = waiting[due].popleft()[1]
            if loan in room:
                room[loan] -= amount
            got[instalment] = (apart, payment)
        payments = left
    return got


def _decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give out payments stretch by stretch; rows are sorted by amount, stretch and id, and payments have no loan."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
    found: list[tuple] = []
    for (amount, stretch), group in groupby(rows, itemgetter(0, 1)):
        payments, instalments = [], []
        for _, _, entry, day, loan, room, alone, before, *full in group:
            if loan is None:
                payments.append((entry, day))
            else:
                instalments.append((entry, day, loan, room, alone, before, full))
        got = give_out(amount, payments, [(*known, *full) for *known, _, full in instalments])
        for entry, day, loan, room, alone, before, _ in instalments:
            apart, payment = got.get(entry, (None, None))
            found.append((entry, loan, amount, day, stretch, room, alone, apart, payment, payment != before and not alone))
        if len(found) >= ROWS_PER_BATCH:
            yield _batch(found)
            found = []
    if found:
        yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), DECIDED.types, strict=True)], schema=DECIDED)


def match_payments(spark: SparkSession, ledger: DataFrame, folder: str, closing: dt.date = CLOSING_DAY, rows_together: int = ROWS_TOGETHER) -> DataFrame:
    """Match payments without a known loan to unpaid instalments of the same amount.

    Fits are accepted in order of days apart, payment and instalment. Each payment and
    instalment is used once. Payments that stay unmatched are written to ``unmatched`` below ``folder``.
    """
    entries = ledger.dropDuplicates(["entry_id"]).withColumn("date", utc_date("booked_at")).where(F.col("date") <= F.lit(closing))
    entries = entries.select("entry_id", "application_id", "entry_type", F.col("amount_cents").cast("long").alias("amount_cents"), F.unix_date("date").alias("day"))
    settled_loans(ledger, closing).select("application_id", "arrears_cents").write.parquet(f"{folder}/loans")
    loans = spark.read.schema("application_id long, arrears_cents long").parquet(f"{folder}/loans")
    unassigned_payments(entries, loans).write.parquet(f"{folder}/payments")
    every_payment = spark.read.schema("payment_id long, amount_cents long, day int").parquet(f"{folder}/payments")
    payments, instalments = with_stretches(every_payment, unpaid_instalments(entries, loans), rows_together)
    payments.select("amount_cents", "stretch", F.col("payment_id").alias("entry_id"), "day").write.parquet(f"{folder}/placed")
    payments = spark.read.schema("amount_cents long, stretch int, entry_id long, day int").parquet(f"{folder}/placed")
    instalments.withColumns({"days_apart": F.lit(None).cast("int"), "payment_id": F.lit(None).cast("long")}).write.parquet(f"{folder}/instalments")
    instalments, rounds, changed = spark.read.schema(INSTALMENTS).parquet(f"{folder}/instalments"), 0, True
    while changed:
        asked = with_full_after(instalments).select(
            "amount_cents", "stretch", F.col("instalment_id").alias("entry_id"), "day", "application_id", "room", "alone", "payment_id", "full_apart", "full_payment"
        )
        rows = payments.unionByName(asked, allowMissingColumns=True).select(asked.columns)
        dealt = rows.repartition("amount_cents", "stretch").sortWithinPartitions("amount_cents", "stretch", "entry_id")
        dealt.mapInArrow(_decide, f"{INSTALMENTS}, changed boolean").write.parquet(f"{folder}/round={rounds}")
        decided = spark.read.schema(f"{INSTALMENTS}, changed boolean").parquet(f"{folder}/round={rounds}")
        instalments, rounds, changed = decided.drop("changed"), rounds + 1, not decided.where("changed").isEmpty()
    matches = instalments.where("payment_id is not null").select("payment_id", "instalment_id", "application_id", "amount_cents", "days_apart")
    every_payment.join(matches, "payment_id", "left_anti").write.parquet(f"{folder}/unmatched")
    return matches
