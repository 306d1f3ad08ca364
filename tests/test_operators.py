"""Skew joins, global positions, status folding and the sketch-based queries."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comparison import multiset
from loanworks.functions.fold import fold_status_text
from loanworks.operators import quality
from loanworks.operators.quality import employment_status_values
from loanworks.operators.ranking import with_positions
from loanworks.operators.skew import hot_keys, skew_join
from loanworks.plans import approx
from loanworks.plans.decisions import loan_decisions_worst_history
from loanworks.schemas import TABLE_SCHEMAS
from loanworks.sources.tables import LoanTables, load_tables


def skewed_frames(spark):
    # Key 1 holds most right-hand rows; key 3 has no partner; key NULL matches nothing.
    right = spark.createDataFrame(
        [(1, i) for i in range(500)] + [(2, 1), (2, 2), (None, 7)], "k int, v int"
    )
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "k int, w string")
    return left, right


def test_hot_keys_are_bounded_by_the_fraction(spark):
    _, right = skewed_frames(spark)
    hot = {r[0]: r[1] for r in hot_keys(right, "k", fraction=0.1, min_rows=10).collect()}
    assert hot == {1: 500}
    assert hot_keys(right, "k", fraction=0.001).count() <= 1000


def test_skew_join_equals_plain_join(spark):
    left, right = skewed_frames(spark)
    for how in ("inner", "left"):
        salted = skew_join(left, right, "k", how=how, fraction=0.1, rows_per_bucket=60, min_rows=10)
        plain = left.join(right, "k", how)
        assert sorted(salted.columns) == sorted(plain.columns)
        assert multiset(salted.select(*plain.columns).collect()) == multiset(plain.collect())


def test_positions_are_unique_and_follow_the_order(spark):
    df = spark.range(0, 2000).select(
        F.col("id"), (F.col("id") % 7).alias("a"), (F.col("id") % 13).cast("double").alias("b")
    ).repartition(5)
    order = [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()]
    got = with_positions(df, order, "pos").select("id", "pos")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("pos"))
    assert multiset(got.collect()) == multiset(want.collect())


def test_status_fold_examples():
    # Made-up spellings of the kind free-text forms produce.
    assert fold_status_text(" full TIME ") == "full-time"
    assert fold_status_text("Full–time") == "full-time"
    assert fold_status_text("Self  -  employed") == "self-employed"
    assert fold_status_text("Ｆｕｌｌ-time") == "full-time"
    assert fold_status_text("") == ""
    assert fold_status_text(None) is None


def test_status_values_match_a_pandas_count(spark, odd_dir):
    raw = pd.read_parquet(f"{odd_dir}/income_employment.parquet")["employment_status"]
    labels = {"full-time": "Full-time", "part-time": "Part-time", "self-employed": "Self-employed",
              "unemployed": "Unemployed", "retired": "Retired", "contractor": "Contractor"}
    counts = raw.value_counts(dropna=False)
    want = []
    for value, n in counts.items():
        value = None if value is None or (isinstance(value, float) and pd.isna(value)) else value
        rule = value if value in ("Full-time", "Self-employed") else None
        near = labels.get(fold_status_text(value)) if value is not None else None
        want.append((value, int(n), rule, near))
    got = employment_status_values(load_tables(spark, odd_dir)).collect()
    assert multiset(got) == multiset(want)
    assert unicodedata.is_normalized("NFKC", "Full-time")


def test_distinct_customer_estimates_within_five_percent(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    est = {r[0]: r[1] for r in approx.approx_distinct_customers_by_day(tables).collect()}
    exact = {
        r[0]: r[1]
        for r in tables.loan_application.groupBy(F.to_date("submitted_at").alias("d"))
        .agg(F.count_distinct("customer_id"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, day


def _rank_ok(values: list[float], v: float, p: float, tol: float) -> bool:
    """The value's rank lies within tol * n of p * n; a group too small for any integer
    rank to do that may miss by less than one rank."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - p * n) <= max(tol * n, 1.0) for r in ranks)


def test_quantiles_follow_the_rank_rule(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    amounts = [
        r[0] for r in approx.current_applications(tables).where(F.col("loan_amount").isNotNull())
        .select("loan_amount").collect()
    ]
    rows = approx.approx_loan_amount_quantiles(tables).collect()
    assert [r["probability"] for r in rows] == list(approx.LOAN_AMOUNT_PROBABILITIES)
    for r in rows:
        assert _rank_ok(amounts, r["loan_amount"], r["probability"], 0.01)
    d = loan_decisions_worst_history(tables).where(
        F.col("dti_ratio").isNotNull() & ~F.isnan("dti_ratio")
    ).select("risk_category", "dti_ratio").collect()
    for r in approx.dti_quantiles_by_risk_category(tables).collect():
        values = [x[1] for x in d if x[0] == r["risk_category"]]
        assert _rank_ok(values, r["dti_ratio"], r["probability"], 0.01)


def test_latency_percentiles_follow_the_rank_rule(spark, small_dir):
    tables = load_tables(spark, small_dir)
    versions = tables.loan_application.dropDuplicates(["application_id", "received_at"]).select(
        F.date_format("submitted_at", "yyyy-MM").alias("m"),
        ((F.unix_micros("received_at") - F.unix_micros("submitted_at")) / 6e7).alias("v"),
    ).collect()
    for r in approx.arrival_latency_percentiles(tables).collect():
        values = [x[1] for x in versions if x[0] == r["submitted_month"]]
        assert _rank_ok(values, r["latency_minutes"], r["probability"], 0.005)


def test_review_sample_is_repeatable_and_sized(spark, small_dir):
    tables = load_tables(spark, small_dir)
    first = multiset(approx.manual_review_sample(tables, seed=7, k=100).collect())
    again = multiset(approx.manual_review_sample(tables, seed=7, k=100).collect())
    other = multiset(approx.manual_review_sample(tables, seed=8, k=100).collect())
    assert first == again and first != other
    pairs = loan_decisions_worst_history(tables).select("decision", "application_id").distinct().collect()
    for decision in {p[0] for p in pairs}:
        m = sum(1 for p in pairs if p[0] == decision)
        picked = [key for key in first if key[0] == decision]
        assert len(picked) == min(100, m)
        assert all(first[key] == 1 for key in picked)


def test_sequence_splits_hot_keys_and_matches_a_window(spark):
    from loanworks.operators.sequence import with_sequence

    # Key 1 holds most rows (with repeated order values); others are small.
    rows = [(1, i // 3, i) for i in range(3000)] + [(k, i, i) for k in range(2, 40) for i in range(5)]
    df = spark.createDataFrame(rows, "k int, t long, id int")
    got = with_sequence(
        df, "k", F.col("t"), "id", previous=["id", "t"], number="n", fraction=0.1, chunks=8, min_rows=10
    ).select("k", "id", "n", "prev_id", "prev_t")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select(
        "k", "id", F.row_number().over(w).alias("n"),
        F.lag("id").over(w).alias("prev_id"), F.lag("t").over(w).alias("prev_t"),
    )
    assert multiset(got.collect()) == multiset(want.collect())


def test_hot_key_report_matches_a_pandas_count(spark, data_dir):
    from loanworks.operators.quality import SKEW_KEYS, hot_key_report

    folder = f"{data_dir}/sf0.01"
    got = hot_key_report(load_tables(spark, folder)).collect()
    want = []
    for table, column in SKEW_KEYS:
        values = pd.read_parquet(f"{folder}/{table}.parquet")[column].dropna()
        if values.dtype.kind == "f":
            values = values.astype("int64")
        counts = values.value_counts()
        total = len(values)
        for value, n in counts.items():
            if n > 0.01 * total:
                want.append((table, column, str(value), int(n), n / total))
    assert multiset(got) == multiset(want)
    assert any(row["table_name"] == "loan_history" and row["share_of_rows"] > 0.05 for row in got)


def test_skew_join_with_both_sides_hot_equals_plain_join(spark):
    from loanworks.operators.skew import hot_keys, skew_join

    left = spark.createDataFrame(
        [(1, i) for i in range(300)] + [(2, 0), (3, 0), (None, 0)], "k int, w int"
    )
    right = spark.createDataFrame(
        [(1, i) for i in range(200)] + [(2, 1), (2, 2), (4, 4), (None, 7)], "k int, v int"
    )
    for how in ("inner", "left"):
        salted = skew_join(
            left, right, "k", how=how,
            hot=hot_keys(right, "k", fraction=0.1, min_rows=10),
            small_hot=hot_keys(left, "k", fraction=0.1, min_rows=10),
            rows_per_bucket=40,
        )
        plain = left.join(right, "k", how)
        assert multiset(salted.select(*plain.columns).collect()) == multiset(plain.collect())
    # A key hot only on the small side with no partner keeps its rows in a left join.
    lonely = spark.createDataFrame([(9, i) for i in range(100)], "k int, w int")
    kept = skew_join(
        lonely, right, "k", how="left",
        hot=hot_keys(right, "k", fraction=0.1, min_rows=10),
        small_hot=hot_keys(lonely, "k", fraction=0.1, min_rows=10),
        rows_per_bucket=10,
    )
    assert kept.count() == 100


def test_frozen_hot_keys_are_reused_and_dropped_with_their_table(spark, small_dir):
    from loanworks.operators.skew import freeze_hot_keys, table_hot_keys

    tables = load_tables(spark, small_dir)
    frozen = freeze_hot_keys(tables, [("loan_history", "customer_id")])
    hot = table_hot_keys(frozen, "loan_history", "customer_id")
    assert hot is frozen.hot_sets[("loan_history", "customer_id")]
    plan = hot._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "HashAggregate" not in plan
    assert frozen.replace(loan_history=tables.loan_history).hot_sets == {}
    assert ("loan_history", "customer_id") in frozen.replace(credit_history=tables.credit_history).hot_sets


def test_orphan_rows_are_counted_without_a_join(spark):
    """Joining the counts of all ids took several times the memory in one task."""
    ids = {"loan_application": [1, 1, 2], "income_employment": [1, 3, 3, None], "assets_liabilities": [2, 3, None, None]}
    frames = {n: spark.createDataFrame([(i, *[None] * (len(s) - 1)) for i in ids.get(n, [])], T.StructType([T.StructField(f.name, f.dataType) for f in s])) for n, s in TABLE_SCHEMAS.items()}
    orphans = quality.orphan_detail_rows(LoanTables(**frames))
    assert {tuple(r) for r in orphans.collect()} == {
        ("income_employment", 3, 2), ("income_employment", None, 1), ("assets_liabilities", 3, 1), ("assets_liabilities", None, 2)
    }
    assert "Join" not in orphans._jdf.queryExecution().optimizedPlan().toString()
