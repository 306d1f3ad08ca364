"""Laws the queries must keep, whatever the data or its partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparison import multiset
from loanworks.operators import validation
from loanworks.plans import decisions as D
from loanworks.plans import lifecycle, underwrite
from loanworks.sources.tables import load_tables


def test_validation_is_idempotent(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    for name in validation.VALIDATED_TABLES:
        once = validation.required_fields_filter(dict(tables.items())[name], name)
        twice = validation.required_fields_filter(once, name)
        assert multiset(once.collect()) == multiset(twice.collect())


def test_quarantine_and_valid_rows_partition_the_raw_rows(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    for name in validation.VALIDATED_TABLES:
        raw = dict(tables.items())[name]
        valid = validation.required_fields_filter(raw, name).count()
        rejected = validation.invalid_rows(tables, name).count()
        assert valid + rejected == raw.count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    tables = load_tables(spark, small_dir)
    shuffled = tables.replace(
        **{name: df.repartition(7, F.rand(3)) for name, df in tables.items()}
    )
    assert multiset(D.loan_decisions(tables).collect()) == multiset(D.loan_decisions(shuffled).collect())
    a = underwrite.approved_totals(underwrite.approved_loans(tables)).first()
    b = underwrite.approved_totals(underwrite.approved_loans(shuffled)).first()
    assert a == b


def test_approved_rows_keep_their_laws(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    approved = underwrite.approved_loans(tables)
    bad = approved.where(
        (F.col("risk_category") != "LOW_RISK")
        | (F.col("interest_rate") != 0.05)
        | (F.col("approved_amount") != F.col("loan_amount"))
    )
    assert bad.count() == 0
    no_history = approved.join(
        tables.loan_history.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    assert no_history.count() == 0


def test_worst_history_keeps_the_same_outcomes(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    keys = ["application_id", "decision", "approved_amount"]
    each = {tuple(r) for r in D.loan_decisions(tables).select(*keys).distinct().collect()}
    worst = {tuple(r) for r in D.loan_decisions_worst_history(tables).select(*keys).distinct().collect()}
    assert each == worst


def test_totals_by_multiplicity_equal_counting_the_rows(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    literal = underwrite.approved_totals(underwrite.approved_loans(tables)).first()
    weighted = lifecycle.approved_totals_by_multiplicity(tables).first()
    assert tuple(literal) == tuple(weighted)


def test_lending_totals_never_exceed_run_totals(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    run = lifecycle.approved_totals_by_multiplicity(tables).first()
    lending = underwrite.approved_lending_totals(tables).first()
    assert lending["approved_rows"] <= run["approved_count"]
    assert lending["approved_total_amount"] <= run["approved_total_amount"]


def test_first_time_rows_reduce_to_worst_history(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    first = D.loan_decisions_with_first_time_borrowers(tables)
    reduced = first.where(F.col("worst_past_performance_score").isNotNull()).drop("credit_risk_level")
    assert multiset(reduced.collect()) == multiset(D.loan_decisions_worst_history(tables).collect())


def test_normalized_status_keeps_exact_labels(spark, odd_dir):
    tables = load_tables(spark, odd_dir)
    keys = ["application_id", "employment_status", "risk_score", "risk_category", "decision", "approved_amount"]
    norm = D.loan_decisions_normalized_status(tables).where(
        F.col("employment_status").isin("Full-time", "Self-employed")
    )
    worst = D.loan_decisions_worst_history(tables).where(
        F.col("employment_status").isin("Full-time", "Self-employed")
    )
    assert multiset(norm.select(*keys).collect()) == multiset(worst.select(*keys).collect())
    assert norm.where(F.col("status_label") != F.col("employment_status")).count() == 0


def test_missing_asset_score_column_fails_clearly(spark, tmp_path, small_dir):
    import shutil

    import pytest

    from loanworks.sources.tables import MissingColumnError

    for name in ("loan_application", "income_employment", "credit_history", "loan_history"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{small_dir}/assets_liabilities.parquet").drop("asset_risk_score").write.parquet(
        str(tmp_path / "assets_liabilities.parquet")
    )
    with pytest.raises(MissingColumnError, match="asset_risk_score"):
        load_tables(spark, str(tmp_path))


@pytest.mark.parametrize("job_name,sql_name", [
    ("loan_decisions", "LOAN_DECISIONS_SQL"),
    ("credit_history_assessment", "CREDIT_HISTORY_ASSESSMENT_SQL"),
    ("application_gaps", "APPLICATION_GAPS_SQL"),
    ("credit_pull_changes", "CREDIT_PULL_CHANGES_SQL"),
])
def test_salted_and_chunked_paths_match_the_reference(spark, data_dir, monkeypatch, job_name, sql_name):
    from comparison import assert_same_rows, duck_for
    from loanworks import jobs
    from loanworks.operators import reference_sql, skew
    from loanworks.plans import decisions_sql

    # Hot keys are split into buckets of 50 rows, so the house account and the busiest
    # customers take the split paths even at this small scale.
    monkeypatch.setattr(skew, "ROWS_PER_BUCKET", 50)
    folder = f"{data_dir}/sf0.01"
    sql = getattr(decisions_sql, sql_name, None) or getattr(reference_sql, sql_name)
    got = getattr(jobs, job_name)(spark, folder)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan or "_seq_chunk" in plan
    assert_same_rows(got.collect(), duck_for(folder).execute(sql).fetchall())


def test_policy_switch_matrix_matches_the_single_policy_queries(spark, odd_dir):
    from loanworks.functions import rules
    from loanworks.plans.whatif import SWITCH_COLUMNS, policy_switch_matrix
    from loanworks.policy import WORST_HISTORY_POLICY

    tables = load_tables(spark, odd_dir)
    policies = {
        "worst_history": WORST_HISTORY_POLICY,
        "with_first_time": WORST_HISTORY_POLICY.with_(keep_first_time=True),
        "scaled_credit": WORST_HISTORY_POLICY.with_(credit_scale=(300.0, 850.0)),
        "scaled_with_first_time": WORST_HISTORY_POLICY.with_(keep_first_time=True, credit_scale=(300.0, 850.0)),
    }
    expected = tables.loan_application.select("application_id").distinct()
    for name, policy in policies.items():
        per_app = D.decisions(tables, policy).groupBy("application_id").agg(
            F.max(rules.outcome_rank("decision")).alias(name)
        )
        expected = expected.join(per_app, "application_id", "left")
    profiled = D.applicant_profile(tables).select("application_id").distinct()
    expected = expected.join(profiled, "application_id").select(
        "application_id", *[rules.outcome_label(c, "NONE").alias(c) for c in SWITCH_COLUMNS]
    )
    assert multiset(policy_switch_matrix(tables).collect()) == multiset(expected.collect())


def test_unknown_table_name_filters_nothing(spark, small_dir):
    tables = load_tables(spark, small_dir)
    history = tables.loan_history
    assert validation.required_fields_filter(history, "loan_history").count() == history.count()
    assert validation.required_fields_filter(history, "no_such_table").count() == history.count()
