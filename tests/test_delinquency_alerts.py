"""Alerts from the ledger stream: the same days as a whole-table run gives, however the entries arrive."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, duck_for
from loanworks.plans.servicing_sql import DELINQUENCY_ALERTS_SQL
from loanworks.schemas import LOAN_LEDGER
from loanworks.streaming import delinquency

FIRST = dt.date(2025, 1, 1)
CLOSING = dt.date(2025, 12, 31)


def made_up_ledger(seed: int) -> list[tuple]:
    """Loans that pay, pay late, pay in part, have payments returned, or stop; made up for the test."""
    r = random.Random(seed)
    rows = []
    for loan in range(1, 41):
        for month in range(r.randint(1, 11)):
            due = 30 * month + r.randrange(28)
            rows.append((loan, "DUE", 100, due))
            for part in r.choice([[100], [100], [50, 50], [60], [], [100, -100, 100]]):
                due += r.choice([0, 1, 20, 61, 62, 90])
                rows.append((loan, "PAID", part, due))
    rows += [(None, "DUE", 100, 5), (50, "DUE", None, 5), (51, "PAID", 70, 5), (52, "DUE", 100, 400), (53, "DUE", 100, 304), (54, "DUE", 100, 303)]
    rows = [(i, loan, kind, cents, dt.datetime.combine(FIRST + dt.timedelta(days=day), dt.time(), dt.timezone.utc)) for i, (loan, kind, cents, day) in enumerate(rows)]
    return sorted(rows + rows[::9], key=lambda x: (x[4], r.random()))


def expected(rows: list[tuple]) -> set[tuple]:
    """Every loan looked at on every day."""
    loans = defaultdict(list)
    for _, loan, kind, cents, at in dict.fromkeys(rows):
        if loan is not None and cents is not None:
            loans[loan].append((at.date(), kind, cents))
    found = set()
    for loan, entries in loans.items():
        total = lambda kind, day: sum(c for d, k, c in entries if k == kind and d <= day)
        for n in range((CLOSING - FIRST).days + 1):
            day = FIRST + dt.timedelta(days=n)
            paid = total("PAID", day)
            late = next((d for d in sorted({e[0] for e in entries}) if d <= day and total("DUE", d) > paid), day)
            if (day - late).days > 60:
                found.add((loan, day, total("DUE", day) - paid))
                break
    return found


@pytest.mark.parametrize(("cuts", "stops"), [([], []), ([5, 40, 41, 150], [2]), ([30, 31, 32, 200, 260], [1, 4])])
def test_alerts_do_not_depend_on_batches_and_restarts(spark, tmp_path, cuts, stops):
    rows = made_up_ledger(len(cuts))
    landing, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        spark.createDataFrame(rows[a:b], LOAN_LEDGER).coalesce(1).write.mode("append").parquet(landing)
        if k in stops:
            delinquency.watch_ledger(delinquency.ledger_entries(spark, landing), out, checkpoint, CLOSING).awaitTermination()
    delinquency.end_day(spark, landing, CLOSING)
    delinquency.watch_ledger(delinquency.ledger_entries(spark, landing), out, checkpoint, CLOSING).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(expected(rows))


def test_alerts_match_the_reference_on_the_stored_ledger(spark, tmp_path, small_dir):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    ledger = spark.read.parquet(f"{small_dir}/loan_ledger.parquet")
    for quarter in range(1, 9):
        part = ledger.where(F.quarter("booked_at") + 4 * (F.year("booked_at") - 2025) == quarter)
        part.orderBy("booked_at").coalesce(1).write.mode("append").parquet(landing)
    delinquency.end_day(spark, landing)
    delinquency.watch_ledger(delinquency.ledger_entries(spark, landing, 3), out, str(tmp_path / "checkpoint")).awaitTermination()
    assert_same_rows(spark.read.parquet(out).collect(), duck_for(small_dir).execute(DELINQUENCY_ALERTS_SQL).fetchall())


def test_very_many_loans_share_few_state_rows(spark, tmp_path):
    """One Python call for each loan and micro-batch took too long on a large ledger."""
    landing, at = str(tmp_path / "in"), F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    spark.range(3000).select(F.col("id").alias("entry_id"), F.col("id").alias("application_id"), F.lit("DUE").alias("entry_type"), F.lit(100).alias("amount_cents"), at.alias("booked_at")).coalesce(1).write.parquet(landing)
    delinquency.end_day(spark, landing, CLOSING)
    query = delinquency.watch_ledger(delinquency.ledger_entries(spark, landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"), CLOSING)
    query.awaitTermination()
    states = [o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if "dedupe" not in o["operatorName"].lower()]
    assert 0 < max(states) <= delinquency.LOAN_GROUPS
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3000
