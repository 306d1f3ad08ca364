"""What was known at a given moment: running totals and latest values per key, asked for at points in time.

Facts and questions of a key are put in order of time together. A key's rows
are summed up day by day, and the days' totals are then carried forward, so no
task gets all rows of a key that holds a large share of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanworks.functions.timeparts import MICROS_PER_DAY

UNDATED = -(2**63)  # the day of facts without a moment, which are known from the start


def known_at(questions: DataFrame, facts: Sequence[DataFrame], key: str, sums: Sequence[str], latest: str) -> DataFrame:
    """Add to each question the sums, and the latest value, of its key's facts up to its moment.

    All tables have ``key`` and ``at``, a moment in microseconds; a fact counts for
    questions at its own moment or later. Each of ``facts`` has some of the
    numeric columns ``sums``, or the column ``latest``, of which the last one that is not null
    counts. Facts of one moment that differ in ``latest`` are ordered by it.
    Without any fact, sums are 0 and ``latest`` is null. Questions with a null ``key`` know nothing.
    Facts without a moment are known from the start; questions without one are left out.
    """
    own = [c for c in questions.columns if c not in (key, "at")]
    rows = questions.where(F.col(key).isNotNull() & F.col("at").isNotNull()).select(key, "at", F.struct(*own).alias("_asked"))
    for fact in facts:
        rows = rows.unionByName(fact.where(F.col(key).isNotNull()), allowMissingColumns=True)
    # Placed by day once, for the totals within each day and for those of whole days.
    rows = rows.withColumn("_day", F.coalesce(F.floor(F.col("at") / MICROS_PER_DAY), F.lit(UNDATED))).repartition(key, "_day")

    in_day = Window.partitionBy(key, "_day").orderBy("at", F.col("_asked").isNotNull(), latest).rowsBetween(Window.unboundedPreceding, 0)
    within = [F.sum(c).over(in_day).alias(c) for c in sums]
    asked = rows.select(key, "_day", "_asked", "at", *within, F.last(latest, ignorenulls=True).over(in_day).alias(latest)).where("_asked is not null")

    days = rows.groupBy(key, "_day").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.max(F.when(F.col(latest).isNotNull(), F.struct("at", latest)))[latest].alias(latest),
        F.count("_asked").alias("_questions"),
    )
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        key, "_day", "_questions", *[F.sum(c).over(earlier).alias(f"_{c}") for c in sums], F.last(latest, ignorenulls=True).over(earlier).alias("_latest")
    ).where("_questions > 0").drop("_questions")
    both = asked.join(carried, [key, "_day"])
    total = [(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_{c}"), F.lit(0))).alias(c) for c in sums]
    found = both.select(key, "at", "_asked.*", *total, F.coalesce(latest, "_latest").alias(latest))
    alone = questions.where(F.col(key).isNull()).select(key, "at", *own, *[F.lit(0).cast("long").alias(c) for c in sums])
    return found.unionByName(alone, allowMissingColumns=True)
