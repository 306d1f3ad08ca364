"""Past outcomes against decisions made from only the rows known at the time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanworks.plans.audit import decision_history
from loanworks.plans.lifecycle import clean_application_decisions
from loanworks.sources.tables import load_tables

RANKS = {"APPROVED": 3, "REVIEW_REQUIRED": 2, "REJECTED": 1}


def outcomes(tables) -> dict[int, str]:
    found = dict.fromkeys((r[0] for r in tables.loan_application.select("application_id").distinct().collect()), "NONE")
    for application, decision in clean_application_decisions(tables).select("application_id", "decision").collect():
        found[application] = max(found[application], decision, key=lambda d: RANKS.get(d, 0))
    return found


@pytest.mark.parametrize("place", ["small_dir", "odd_dir"])
def test_outcomes_are_those_of_the_rows_known_at_the_time(spark, request, place):
    tables = load_tables(spark, request.getfixturevalue(place))
    history = decision_history(tables).orderBy("application_id", "valid_from").collect()
    for earlier, later in zip(history, history[1:]):
        if earlier.application_id == later.application_id:
            assert earlier.valid_to == later.valid_from and earlier.outcome != later.outcome
        else:
            assert earlier.valid_to is None
    times = [r[0] for r in tables.loan_application.select("received_at").union(tables.credit_history.select("reported_at")).distinct().collect()]
    for moment in (sorted(times)[len(times) // 2], sorted(times)[-len(times) // 10], dt.datetime(2100, 1, 1)):
        known = tables.replace(
            loan_application=tables.loan_application.where(F.col("received_at") <= F.lit(moment)),
            credit_history=tables.credit_history.where(F.col("reported_at") <= F.lit(moment)),
            loan_history=tables.loan_history.where(F.col("reported_at") <= F.lit(moment)),
        )
        then = {h.application_id: h.outcome for h in history if h.valid_from <= moment and (h.valid_to is None or moment < h.valid_to)}
        assert then == outcomes(known)
