"""Streaming queries: results equal the batch answers, across a stop and restart."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from comparison import assert_same_rows, duck_for
from loanworks.plans import incremental
from loanworks.plans.reference_sql import STREAMING_DAILY_VOLUMES_SQL, STREAMING_UNDERWRITING_SQL
from loanworks.policy import WORST_HISTORY_POLICY
from loanworks.schemas import APPROVED_COLUMNS
from loanworks.sources.tables import load_tables
from loanworks.streaming import underwriting as stream


def land(apps, landing: str, quarters: list[int]) -> None:
    """Appends one arrival file per quarter of received_at, oldest first."""
    for q in quarters:
        rows = apps.where(F.quarter("received_at") + (F.year("received_at") - 2025) * 4 == q)
        rows.orderBy("received_at").coalesce(1).write.mode("append").parquet(landing)


def test_underwriting_stream_resumes_without_loss_or_repeats(spark, tmp_path, small_dir):
    tables = load_tables(spark, small_dir)
    landing, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    land(tables.loan_application, landing, [1, 2])
    arrivals = stream.application_arrivals(spark, landing)
    stream.underwrite_arrivals(arrivals, tables, out, cp).awaitTermination()
    land(tables.loan_application, landing, [3, 4, 5])
    arrivals = stream.application_arrivals(spark, landing)
    stream.underwrite_arrivals(arrivals, tables, out, cp).awaitTermination()
    got = spark.read.parquet(out).select(*stream.STREAM_DECISION_COLUMNS).collect()
    assert_same_rows(got, duck_for(small_dir).execute(STREAMING_UNDERWRITING_SQL).fetchall())


def test_daily_volumes_match_whole_table_counts(spark, tmp_path, small_dir):
    tables = load_tables(spark, small_dir)
    landing, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    land(tables.loan_application, landing, [1, 2, 3])
    for q in stream.daily_volume_queries(stream.application_arrivals(spark, landing), out, cp):
        q.awaitTermination()
    land(tables.loan_application, landing, [4, 5])
    for q in stream.daily_volume_queries(stream.application_arrivals(spark, landing), out, cp):
        q.awaitTermination()
    got = stream.read_daily_volumes(spark, out).collect()
    assert_same_rows(got, duck_for(small_dir).execute(STREAMING_DAILY_VOLUMES_SQL).fetchall())


def test_approved_upsert_stream_resumes_after_a_stop_before_the_commit(spark, tmp_path, small_dir, monkeypatch):
    tables = load_tables(spark, small_dir)
    landing, table, cp = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "cp")
    land(tables.loan_application, landing, [1, 2, 3, 4, 5])
    upsert = stream.upsert_approved_run

    def stops(*args, run):
        upsert(*args, run=run)
        if run == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(stream, "upsert_approved_run", stops)
    with pytest.raises(StreamingQueryException):
        stream.approved_upsert_query(stream.application_arrivals(spark, landing), tables, table, cp).awaitTermination()
    monkeypatch.setattr(stream, "upsert_approved_run", upsert)
    stream.approved_upsert_query(stream.application_arrivals(spark, landing), tables, table, cp).awaitTermination()
    got = incremental.read_approved(spark, table).collect()
    latest = incremental.latest_version_decisions(tables, tables.loan_application, WORST_HISTORY_POLICY)
    approved = latest.where(F.col("decision") == "APPROVED").select(*APPROVED_COLUMNS).distinct().collect()
    assert sorted(r["application_id"] for r in got) == sorted({r["application_id"] for r in approved})
    assert set(got) <= set(approved)


def test_approved_upsert_stream_goes_through_past_loans_once(spark, tmp_path, small_dir):
    """Past loans are read to find each customer's worst loan, not for every micro-batch."""
    tables = load_tables(spark, small_dir)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    past = tables.loan_history
    watched = tables.replace(loan_history=past.mapInPandas(counted, past.schema))
    land(tables.loan_application, str(tmp_path / "in"), [1, 2, 3, 4])
    arrivals = stream.application_arrivals(spark, str(tmp_path / "in"))
    stream.approved_upsert_query(arrivals, watched, str(tmp_path / "table"), str(tmp_path / "cp")).awaitTermination()
    assert read.value == past.count()


def test_latest_versions_of_a_micro_batch_are_found_once(spark, small_dir):
    """Frequent customers are counted on the rows as they arrived, not on the latest versions again."""
    tables = load_tables(spark, small_dir)
    latest = incremental.latest_version_decisions(tables, tables.loan_application, WORST_HISTORY_POLICY)
    assert latest._jdf.queryExecution().optimizedPlan().toString().count("max_by(") == 1


def test_latest_version_counts_for_a_customer_frequent_only_in_older_versions(spark, small_dir):
    """An application moved from a frequent customer to another is decided for the other one."""
    tables = load_tables(spark, small_dir)
    decided = incremental.latest_version_decisions(tables, tables.loan_application, WORST_HISTORY_POLICY)
    one = decided.select("application_id", "customer_id").first()
    other = decided.where(F.col("customer_id") != one["customer_id"]).first()["customer_id"]
    last = tables.loan_application.where(F.col("application_id") == one["application_id"]).orderBy(F.desc("received_at")).limit(1)
    moved = last.withColumn("received_at", F.expr("received_at + interval 1 day")).withColumn("customer_id", F.lit(other))
    older = last.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("copy")
    got = incremental.latest_version_decisions(tables, older.union(moved), WORST_HISTORY_POLICY)
    assert {tuple(r) for r in got.select("application_id", "customer_id").collect()} == {(one["application_id"], other)}
