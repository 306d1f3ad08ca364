"""Writes: environment folders, exports, day partitions, keyed merges and daily batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, duck_for, multiset
from loanworks.functions.money import money_sum
from loanworks.plans import decisions as D
from loanworks.plans import incremental, underwrite
from loanworks.plans.reference_sql import INCREMENTAL_UNDERWRITING_SQL
from loanworks.schemas import APPROVED_COLUMNS
from loanworks.sources import keyed, sinks
from loanworks.sources.tables import load_tables


def test_unknown_environment_falls_back_to_local(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert sinks.resolve_environment("PROD") == "local"
    assert sinks.resolve_environment("staging") == "local"
    assert sinks.resolve_environment(None) == "local"
    path = sinks.write_approved_by_environment(df, str(tmp_path), "PROD")
    assert path.endswith("/local/approved_loans")
    assert spark.read.parquet(path).count() == 1


def test_environment_overwrite_replaces_only_its_folder(spark, tmp_path):
    root = str(tmp_path)
    first = spark.createDataFrame([(1,), (2,)], "k int")
    sinks.write_approved_by_environment(first, root, "dev")
    sinks.write_approved_by_environment(first, root, "prod")
    sinks.write_approved_by_environment(spark.createDataFrame([(3,)], "k int"), root, "dev")
    assert sorted(r[0] for r in spark.read.parquet(f"{root}/dev/approved_loans").collect()) == [3]
    assert sorted(r[0] for r in spark.read.parquet(f"{root}/prod/approved_loans").collect()) == [1, 2]


def test_export_twice_gives_one_copy(spark, tmp_path, small_dir):
    approved = underwrite.approved_loans(load_tables(spark, small_dir))
    sinks.export_copy(approved, str(tmp_path / "export"))
    sinks.export_copy(approved, str(tmp_path / "export"))
    assert multiset(spark.read.parquet(str(tmp_path / "export")).collect()) == multiset(approved.collect())


def test_empty_output_is_written_and_readable(spark, tmp_path):
    empty = spark.createDataFrame([], "application_id bigint, approved_amount double")
    path = sinks.write_approved_by_environment(empty, str(tmp_path), "local")
    totals = underwrite.approved_totals(spark.read.parquet(path)).first()
    assert (totals["approved_count"], totals["approved_total_amount"]) == (0, 0.0)


def test_run_writes_once_and_reports(spark, tmp_path, small_dir):
    tables = load_tables(spark, small_dir)
    report = underwrite.run_underwriting(
        spark, tables, str(tmp_path / "env"), env="qa", export_folder=str(tmp_path / "export")
    )
    written = spark.read.parquet(report.table_path)
    assert report.table_path.endswith("/local/approved_loans")
    assert report.approved_count == written.count() == spark.read.parquet(report.export_path).count()
    assert len(report.preview) == min(20, report.approved_count)


def test_day_partitions_replace_only_the_days_written(spark, tmp_path):
    folder = str(tmp_path / "days")
    df = spark.createDataFrame(
        [("2025-01-01", 1), ("2025-01-02", 2), ("2025-01-02", 3)], "d string, v int"
    ).withColumn("d", F.to_date("d"))
    sinks.write_partitioned_by_day(df, folder, "d")
    sinks.write_partitioned_by_day(df.where(F.col("v") == 3), folder, "d")
    got = sorted((str(r["d"]), r["v"]) for r in spark.read.parquet(folder).collect())
    assert got == [("2025-01-01", 1), ("2025-01-02", 3)]


def approved_by_latest_version(tables):
    """The approved rows of every application's latest version, by application."""
    latest = incremental.latest_version_decisions(tables, tables.loan_application, D.WORST_HISTORY_POLICY)
    rows = latest.where(F.col("decision") == "APPROVED").select(*APPROVED_COLUMNS).collect()
    found = {}
    for row in rows:
        found.setdefault(row["application_id"], set()).add(tuple(row))
    return found


def assert_one_approved_row_each(rows, tables):
    want = approved_by_latest_version(tables)
    assert sorted(r["application_id"] for r in rows) == sorted(want)
    assert all(tuple(r) in want[r["application_id"]] for r in rows)


def test_upsert_goes_on_after_a_stop_in_the_second_run(spark, tmp_path, small_dir, monkeypatch):
    tables = load_tables(spark, small_dir)
    path = str(tmp_path / "keyed")
    merge = incremental.merge_run

    def stops(spark, table, run, *args, **kwargs):
        if run == 2:
            raise RuntimeError("stopped")
        return merge(spark, table, run, *args, **kwargs)

    monkeypatch.setattr(incremental, "merge_run", stops)
    with pytest.raises(RuntimeError):
        incremental.upsert_approved_loans(spark, tables, path)
    assert incremental.read_approved(spark, path).count() > 0
    monkeypatch.setattr(incremental, "merge_run", merge)
    out = incremental.upsert_approved_loans(spark, tables, path)
    assert out.columns == list(APPROVED_COLUMNS)
    assert_one_approved_row_each(out.collect(), tables)


def test_keyed_table_replaces_deletes_and_keeps_rows(spark, tmp_path):
    table, schema = str(tmp_path / "keyed"), "k int, v string"
    assert keyed.read_keyed(spark, table, "k", schema).collect() == []

    def rows(*values):
        return spark.createDataFrame(list(values), schema)

    def current(path=table):
        return sorted(tuple(r) for r in keyed.read_keyed(spark, path, "k", schema).collect())

    assert keyed.merge_run(spark, table, 0, rows((1, "a"), (2, "b"), (3, None)), "k")
    assert keyed.merge_run(spark, table, 1, rows((1, "c")), "k", touched=rows((1, ""), (1, ""), (2, ""), (None, "")))
    assert current() == [(1, "c"), (3, None)]
    # A replayed run changes nothing, and entries that were never committed are not read.
    assert not keyed.merge_run(spark, table, 1, rows((3, "again")), "k")
    left = rows((3, "lost")).withColumns({"_live": F.lit(True), "_run": F.lit(2).cast("long")})
    left.write.parquet(f"{table}/entries/_attempt=run-2-stopped")
    assert current() == [(1, "c"), (3, None)]
    compacted = str(tmp_path / "compacted")
    keyed.compact_keyed(spark, table, compacted, "k", schema)
    assert not keyed.merge_run(spark, compacted, 1, rows((9, "old")), "k")
    assert keyed.merge_run(spark, compacted, 2, rows((2, "d")), "k")
    assert current(compacted) == [(1, "c"), (2, "d"), (3, None)]


def test_runs_without_decisions_give_no_rows(spark, tmp_path, small_dir):
    tables = load_tables(spark, small_dir)
    none = tables.replace(loan_history=tables.loan_history.where("false"))
    daily = incremental.daily_partitioned_decisions(spark, none, str(tmp_path / "daily"))
    batches = incremental.incremental_underwriting(spark, none, str(tmp_path / "batches"), days_per_job=1000)
    assert daily.columns == list(incremental.DAILY_COLUMNS) and daily.collect() == []
    assert batches.columns == list(incremental.INCREMENTAL_COLUMNS) and batches.collect() == []


def test_a_day_that_is_still_filling_stays_pending(spark, tmp_path, small_dir):
    tables = load_tables(spark, small_dir)
    folder = str(tmp_path / "batches")
    day = dt.date(2025, 3, 10)
    noon = F.lit(dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc))
    early = tables.replace(loan_application=tables.loan_application.where(F.col("received_at") < noon))
    incremental.incremental_underwriting(spark, early, folder, days_per_job=1000, through=day - dt.timedelta(1))
    assert max(incremental.committed_batches(spark, folder)) < day
    final = incremental.incremental_underwriting(spark, tables, folder, days_per_job=1000)
    assert_same_rows(final.collect(), duck_for(small_dir).execute(INCREMENTAL_UNDERWRITING_SQL).fetchall())


def test_a_total_fails_on_an_amount_that_is_no_number(spark):
    amounts = spark.createDataFrame([(1.0,), (float("nan"),)], "amount double")
    with pytest.raises(Exception, match="cannot total the amount NaN"):
        amounts.agg(money_sum("amount")).collect()


def test_incremental_run_resumes_without_loss_or_repeats(spark, tmp_path, small_dir):
    tables = load_tables(spark, small_dir)
    folder = str(tmp_path / "incremental")
    partial = incremental.incremental_underwriting(spark, tables, folder, days_per_job=40, max_jobs=2)
    done_before = incremental.committed_batches(spark, folder)
    written_days = {r[0] for r in partial.select("batch_date").distinct().collect()}
    assert len(done_before) == 80 and written_days <= done_before
    # A stop between a write and its commit: write the next days without committing them.
    pending_day = sorted(done_before)[-1]
    apps = tables.loan_application.where(F.to_date("received_at") > F.lit(pending_day))
    leftover = D.decisions(tables.replace(loan_application=apps)).withColumn(
        "batch_date", F.to_date("received_at")
    )
    sinks.write_partitioned_by_day(
        leftover.select(*incremental.INCREMENTAL_COLUMNS), f"{folder}/decisions", "batch_date"
    )
    final = incremental.incremental_underwriting(spark, tables, folder, days_per_job=400)
    assert_same_rows(final.collect(), duck_for(small_dir).execute(INCREMENTAL_UNDERWRITING_SQL).fetchall())
