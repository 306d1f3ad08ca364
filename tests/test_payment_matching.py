"""Matching of payments against accepting one fit after the other."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from loanworks import jobs
from loanworks.plans.payment_matching import match_payments
from loanworks.plans.servicing import settled_loans
from loanworks.sources.tables import read_table, table_path

LEDGER = "entry_id long, application_id long, entry_type string, amount_cents int, booked_at timestamp"


def one_by_one(ledger) -> set[tuple]:
    room = {r.application_id: r.arrears_cents for r in settled_loans(ledger).collect()}
    entries = {r.entry_id: r for r in ledger.collect() if r.booked_at.date() <= dt.date(2026, 12, 31)}.values()
    due = defaultdict(list)
    for e in entries:
        if e.entry_type == "DUE" and room.get(e.application_id, 0) > 0:
            due[e.amount_cents].append(e)
    fits = []
    for p in entries:
        if p.entry_type == "PAID" and (p.amount_cents or 0) > 0 and p.application_id not in room:
            for e in due[p.amount_cents]:
                apart = abs((p.booked_at.date() - e.booked_at.date()).days)
                if apart <= 5:
                    fits.append((apart, p.entry_id, e.entry_id, e.application_id, p.amount_cents))
    found, used = set(), set()
    for apart, payment, instalment, loan, amount in sorted(fits):
        if payment not in used and instalment not in used and amount <= room[loan]:
            used |= {payment, instalment}
            room[loan] -= amount
            found.add((payment, instalment, loan, amount, apart))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_random_ledgers(spark, tmp_path, seed):
    r = random.Random(seed)
    rows = []
    for entry in range(700):
        kind = r.choice(("DUE", "PAID", "PAID"))
        loan = r.choice((None, r.randrange(100, 110))) if kind == "PAID" and r.random() < 0.6 else r.randrange(25)
        when = dt.datetime(2026, r.randrange(1, 4), r.randrange(1, 28), r.randrange(24))
        rows.append((entry, loan, kind, r.choice((100, 100, 200, 300, None, -100)), when))
    ledger = spark.createDataFrame(rows + rows[:50], LEDGER)
    found = match_payments(spark, ledger, str(tmp_path))
    want = one_by_one(ledger)
    assert len(want) > 20
    assert sorted(map(tuple, found.collect())) == sorted(want)
    unmatched = {r.payment_id for r in spark.read.parquet(f"{tmp_path}/unmatched").collect()}
    assert unmatched and unmatched.isdisjoint(w[0] for w in want)


def test_many_payments_of_one_amount_need_few_rounds(spark, tmp_path):
    """All payments of a day want the same instalments; deciding only the best fit of each at a time would take 60 rounds."""
    day = dt.datetime(2026, 3, 1)
    ledger = spark.createDataFrame([(n, n, "DUE", 100, day) for n in range(60)] + [(100 + n, None, "PAID", 100, day) for n in range(60)], LEDGER)
    assert sorted(map(tuple, match_payments(spark, ledger, str(tmp_path)).collect())) == [(100 + n, n, n, 100, 0) for n in range(60)]
    assert len(list(tmp_path.glob("round=*"))) <= 2


@pytest.mark.parametrize("rows_together", [0, 1000])
def test_loans_with_instalments_in_several_stretches(spark, tmp_path, rows_together):
    r = random.Random(rows_together)
    rows = []
    for entry in range(500):
        loan = None if r.random() < 0.4 else r.randrange(30)
        kind = "PAID" if loan is None or r.random() < 0.3 else "DUE"
        rows.append((entry, loan, kind, r.choice((100, 100, 150)), dt.datetime(2026, r.randrange(1, 13), r.choice((1, 2, 3, 5)))))
    ledger = spark.createDataFrame(rows, LEDGER)
    found = match_payments(spark, ledger, str(tmp_path), rows_together=rows_together)
    assert sorted(map(tuple, found.collect())) == sorted(one_by_one(ledger))


def test_odd_tables(spark, odd_dir, tmp_path):
    found = jobs.unassigned_payment_matching(spark, odd_dir, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted(one_by_one(read_table(spark, table_path(odd_dir, "loan_ledger"), "loan_ledger")))


def test_an_empty_ledger_has_no_matches(spark, tmp_path):
    assert match_payments(spark, spark.createDataFrame([], LEDGER), str(tmp_path)).count() == 0
