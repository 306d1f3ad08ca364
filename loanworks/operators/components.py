"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.session import work_dir


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum, to see whether a step changed anything."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node it is connected with.

    ``edges`` has long columns ``a`` and ``b``. Returns ``id`` and
    ``component`` for every node on an edge between two different nodes; other
    nodes stand for themselves and are left out. Edges with a null end are
    ignored; repeated edges and loops change nothing; no edges give no rows.

    Each step hangs every node's larger neighbours, then its smaller ones, on
    the smallest node in reach (large-star and small-star). The number of
    steps grows with the logarithm of the longest path. Minima are combined
    before the shuffle and hubs are split by adaptive skew joins.
    """
    base = work_dir(spark, "components")
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges.where("a != b").select(*pair).distinct().write.parquet(f"{base}/0")
    now, step = spark.read.schema("a long, b long").parquet(f"{base}/0"), 0
    state = _state(now)
    while state[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy(F.col("a").alias("k")).agg(F.least(F.min("b"), F.min("a")).alias("m"))
        up = both.where("b > a").join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = up.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m"))
        joined = up.join(least, F.col("a") == F.col("k"))
        down = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        down.union(least.select("k", "m")).distinct().write.parquet(f"{base}/{step}")
        now = spark.read.schema("a long, b long").parquet(f"{base}/{step}")
        before, state = state, _state(now)
        if before == state:
            break
    roots = now.select("b", F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
