"""Consecutive 1-based positions in a total order, without one-task windows.

``row_number()`` over an unpartitioned window moves every row into a single
task. Here the rows are range-partitioned and sorted by the order (a
distributed sort), each row is tagged with its partition and index inside
it, and the sorted, tagged rows are checkpointed so both uses below see the
same partitions. Per-partition sizes (one row per partition, a bounded set)
give each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanworks.session import checkpoint_dir

_PARTITION_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: 1-based, unique, gap-free positions of the rows in ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be repeatable.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumns(
        {
            "_part": F.shiftright("_mid", _PARTITION_BITS),
            "_idx": F.col("_mid").bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1)),
        }
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(
        name, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("int")
    ).drop("_mid", "_part", "_idx", "_offset")
