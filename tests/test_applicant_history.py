"""What was on record when an application was submitted, and nothing later."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from comparison import assert_same_rows, duck_for
from loanworks.operators.asof import known_at
from loanworks.operators.skew import spread
from loanworks.plans.applicant_history import application_history_features, on_record
from loanworks.plans.default_model import application_figures
from loanworks.operators.versions import current_applications
from loanworks.plans.servicing_sql import APPLICATION_HISTORY_FEATURES_SQL
from loanworks.schemas import TABLE_SCHEMAS
from loanworks.sources.tables import load_tables, read_table, table_path

DAY = 86_400_000_000


def test_totals_and_latest_values_match_a_scan_of_all_facts(spark):
    r = random.Random(2)
    moments = [0, 5, DAY - 1, DAY, DAY + 1, 3 * DAY, 9 * DAY]
    pick = lambda: (r.choice([1, 1, 1, 2, None]), r.choice(moments))
    questions = [(*pick(), i) for i in range(60)]
    counts = [(*pick(), r.randint(-3, 3)) for _ in range(50)]
    values = [(*pick(), r.choice([None, 1, 2, 3])) for _ in range(50)]
    found = known_at(
        spark.createDataFrame(questions, "k long, at long, id int"),
        [spark.createDataFrame(counts, "k long, at long, n long"), spark.createDataFrame(values, "k long, at long, v int")], "k", ["n"], "v",
    )
    want = []
    for k, at, i in questions:
        known = [(a, v) for key, a, v in values if key == k and k is not None and a <= at and v is not None]
        want.append((k, at, i, sum(n for key, a, n in counts if key == k and k is not None and a <= at), max(known)[1] if known else None))
    assert_same_rows(found.select("k", "at", "id", "n", "v").collect(), want)


def test_facts_without_a_moment_are_known_from_the_start(spark):
    questions = spark.createDataFrame([(1, 0, 10), (1, 2 * DAY, 11), (1, None, 12), (None, None, 13)], "k long, at long, id int")
    counts = spark.createDataFrame([(1, None, 5), (1, DAY, 2), (None, None, 9)], "k long, at long, n long")
    values = spark.createDataFrame([(1, None, 7), (1, DAY, 3), (1, DAY, None)], "k long, at long, v int")
    found = known_at(questions, [counts, values], "k", ["n"], "v").select("k", "at", "id", "n", "v")
    assert_same_rows(found.collect(), [(1, 0, 10, 5, 7), (1, 2 * DAY, 11, 7, 3), (None, None, 13, 0, None)])


def test_each_record_is_looked_up_in_one_pass(spark, small_dir):
    """Totals within a day and of whole days come from the same shuffled rows, so no record is read for each."""
    tables = load_tables(spark, small_dir)
    ledger = read_table(spark, table_path(small_dir, "loan_ledger"), "loan_ledger")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    pulls = tables.credit_history
    watched = tables.replace(credit_history=pulls.mapInPandas(counted, pulls.schema))
    assert len(application_history_features(watched, ledger).collect()) == current_applications(tables).count()
    assert read.value == pulls.count()


def test_applicant_records_match_the_reference(spark, odd_dir):
    ledger = read_table(spark, table_path(odd_dir, "loan_ledger"), "loan_ledger")
    found = application_history_features(load_tables(spark, odd_dir), ledger).collect()
    assert_same_rows(found, duck_for(odd_dir).execute(APPLICATION_HISTORY_FEATURES_SQL).fetchall())


def test_later_reports_change_no_feature(spark, small_dir):
    tables = load_tables(spark, small_dir)
    apps = current_applications(tables).where("submitted_at < '2025-09-01'")
    end = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    customers = [r[0] for r in apps.select("customer_id").distinct().collect() if r[0] is not None]
    pulls = spark.createDataFrame([(c, 300, 1e9, 3, 10, end) for c in customers], tables.credit_history.schema)
    loans = spark.createDataFrame([(-c, c, 700, end) for c in customers], tables.loan_history.schema)
    later = tables.replace(credit_history=tables.credit_history.union(pulls), loan_history=tables.loan_history.union(loans))
    assert_same_rows(application_figures(later, apps).collect(), application_figures(tables, apps).collect())
    assert on_record(tables, apps).count() == apps.count()


def test_each_task_drops_copies_of_a_bounded_number_of_past_loans(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    loans = spark.createDataFrame([(i // 2, i // 2 % 7, 0, at) for i in range(4000)], TABLE_SCHEMAS["loan_history"])
    spread_out = spread(loans, "history_id", rows_per_task=500)
    sizes = [r[0] for r in spread_out.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert len(sizes) == 8 and max(sizes) < 1000
    assert spread_out.dropDuplicates(["history_id"]).count() == 2000
