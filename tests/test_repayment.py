"""Repayment plans and provisions against plain arithmetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loanworks import jobs
from loanworks.plans.provisions import default_chances
from loanworks.plans.repayment import smallest_instalment


def balance_after(balance: int, instalment: int, months: int) -> int:
    for _ in range(months):
        balance = max(0, balance + (balance * 5 * 2 + 1200) // 2400 - instalment)
    return balance


def test_an_instalment_is_the_smallest_that_clears_the_loan():
    r = random.Random(5)
    loans = [(1, 1), (1, 360), (119, 7), (120, 7), (10**14, 1), (10**14, 480), (10**14, 5000), (240, 10_000)]
    loans += [(int(10 ** r.uniform(0, 9)), r.choice((1, 2, 12, 36, 60, 360, 601))) for _ in range(300)]
    found = smallest_instalment(*(np.array(column, dtype=np.int64) for column in zip(*loans)))
    for (principal, term), instalment in zip(loans, found.tolist()):
        assert balance_after(principal, instalment, term) == 0
        assert balance_after(principal, instalment - 1, term) > 0


def test_plans_add_up_and_match_their_instalments(spark, odd_dir, tmp_path):
    plans = jobs.repayment_plans(spark, odd_dir, str(tmp_path)).collect()
    rows = spark.read.parquet(f"{tmp_path}/instalments").orderBy("application_id", "number").collect()
    paid: dict[int, list] = {}
    for row in rows:
        paid.setdefault(row.application_id, []).append(row)
    assert len(plans) == len(paid) > 0
    for plan in plans:
        mine = paid[plan.application_id]
        assert [m.number for m in mine] == list(range(1, plan.instalments + 1))
        assert [m.paid_cents for m in mine] == [plan.instalment_cents] * (plan.instalments - 1) + [plan.last_instalment_cents]
        assert sum(m.interest_cents for m in mine) == plan.interest_cents
        assert sum(m.principal_cents for m in mine) == plan.principal_cents
        assert mine[-1].balance_cents == 0 < plan.last_instalment_cents <= plan.instalment_cents
    approved = spark.read.parquet(f"{tmp_path}/approved").count()
    assert spark.read.parquet(f"{tmp_path}/unusable").count() == approved - len(plans)


def test_the_chance_of_default_follows_the_rates():
    assert default_chances({(0, 0): 0.5, (0, 3): 0.5, (3, 0): 1.0}, months=2) == [0.75, 0.0, 0.0, 1.0]
    assert default_chances({(0, 1): 1.0, (1, 2): 1.0, (2, 3): 0.5, (2, 2): 0.5}, months=3) == pytest.approx([0.5, 0.75, 0.875, 1.0])
