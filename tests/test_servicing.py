"""Booked loans and collateral on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from loanworks.operators.components import connected_components
from loanworks.plans.collateral import asset_values
from loanworks.plans.servicing import settled_loans

LEDGER = "entry_id long, application_id long, entry_type string, amount_cents int, booked_at timestamp"
CLOSING = dt.date(2025, 6, 30)


def day(month: int, number: int) -> dt.datetime:
    return dt.datetime(2025, month, number, tzinfo=dt.timezone.utc)


def test_loans_are_settled_day_by_day(spark):
    rows = [
        # Loan 1 pays its first instalment 9 days late, and then nothing.
        (1, 1, "DUE", 100, day(1, 1)), (2, 1, "PAID", 100, day(1, 11)), (3, 1, "DUE", 100, day(3, 1)),
        # Loan 2 pays on time; the bank returns the payment, and it is made again 70 days after the instalment.
        (4, 2, "DUE", 50, day(2, 1)), (5, 2, "PAID", 50, day(2, 1)), (6, 2, "PAID", -50, day(2, 5)), (7, 2, "PAID", 60, day(4, 12)),
        # A copy, entries without amount or loan, one after closing, and a payment that belongs to no loan.
        (7, 2, "PAID", 60, day(4, 12)), (8, 2, "DUE", None, day(1, 1)), (9, None, "DUE", 70, day(1, 1)),
        (10, 2, "DUE", 70, day(7, 1)), (11, 3, "PAID", 70, day(1, 1)),
    ]
    found = settled_loans(spark.createDataFrame(rows, LEDGER), CLOSING).orderBy("application_id").collect()
    assert [tuple(r) for r in found] == [
        (1, 200, 100, 100, 121, 121, dt.date(2025, 5, 1)),
        (2, 50, 60, 0, 0, 69, dt.date(2025, 4, 3)),
    ]
    assert settled_loans(spark.createDataFrame([], LEDGER)).count() == 0


def test_an_asset_is_worth_its_latest_and_lowest_appraisal(spark):
    rows = [
        (1, 10, 7, 500.0, day(1, 1)), (2, 10, 7, 400.0, day(2, 1)), (3, None, 7, 300.0, day(2, 1)),
        (4, 10, 7, None, day(3, 1)), (5, 10, 7, float("nan"), day(3, 1)), (6, 10, 8, None, day(1, 1)), (7, 10, None, 9.0, day(1, 1)),
    ]
    schema = "pledge_id long, application_id long, asset_id long, appraised_value double, appraised_at timestamp"
    assert [tuple(r) for r in asset_values(spark.createDataFrame(rows, schema)).collect()] == [(7, 300.0)]


def test_chains_of_links_form_one_component(spark):
    links = [(5, 4), (4, 3), (3, 2), (2, 1), (8, 9), (9, 9), (7, 7), (None, 1)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (8, 8), (9, 8)]


def test_random_links_give_the_smallest_reachable_node(spark):
    r = random.Random(3)
    links = [(r.randrange(60), r.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 112)]
    want = {x: x for a, b in links if a != b for x in (a, b)}
    for _ in want:
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(want)
    assert dict(map(tuple, found)) == want
