"""Row numbers and previous/next rows within a key, without one task per hot key.

A window partitioned by the key gathers all of a key's rows in one task. Here
only cold keys are handled that way. A key is hot when it holds more than a
fixed share of the rows, so at most ``1 / fraction`` keys are hot. A hot
key's rows are cut into ranges of the order column, one for about every
``ROWS_PER_BUCKET`` rows of the largest key, at approximate
quantiles computed per hot key (a bounded table, broadcast). Each
(key, chunk) is numbered by its own window. A per-chunk summary (row count
and last row, again bounded) then supplies each chunk's offset and the row
just before its first row. Every window therefore holds at most a cold key's
rows or about ``1 / chunks`` of a hot key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanworks.operators.skew import DEFAULT_FRACTION, ROWS_PER_BUCKET, hot_keys

_ORD, _CHUNK, _RN, _BOUNDS = "_seq_ord", "_seq_chunk", "_seq_rn", "_seq_bounds"


def with_sequence(
    df: DataFrame,
    key: str,
    order: Column,
    tie: str,
    previous: Sequence[str] = (),
    number: str | None = None,
    fraction: float = DEFAULT_FRACTION,
    chunks: int | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Adds ``prev_<c>`` for each ``c`` in ``previous`` and, if given, the 1-based ``number``.

    Rows are ordered within ``key`` by the numeric ``order`` expression, then
    by ``tie``; ``order`` and ``tie`` together must be unique within a key for
    the result to be repeatable. Rows with a NULL key are numbered together.
    """
    d = df.withColumn(_ORD, order)
    counted = hot_keys(d.select(key), key, fraction, min_rows)
    if chunks is None:
        largest = counted.agg(F.max("_n")).first()[0] or 0
        chunks = max(2, -(-largest // ROWS_PER_BUCKET))
    hot = counted.select(key)
    probs = [i / chunks for i in range(1, chunks)]
    bounds = (
        d.join(F.broadcast(hot), key)
        .groupBy(key)
        .agg(F.percentile_approx(F.col(_ORD), probs, 10000).alias(_BOUNDS))
    )
    chunk = F.when(F.col(_BOUNDS).isNull(), F.lit(0)).otherwise(
        F.size(F.filter(F.col(_BOUNDS), lambda b: b <= F.col(_ORD)))
    )
    chunked = d.join(F.broadcast(bounds), key, "left").withColumn(_CHUNK, chunk).drop(_BOUNDS)

    w = Window.partitionBy(key, _CHUNK).orderBy(F.col(_ORD), F.col(tie))
    within = chunked.select(
        "*",
        F.row_number().over(w).alias(_RN),
        *[F.lag(c).over(w).alias(f"_seq_lag_{c}") for c in previous],
    )

    # One summary row per chunk of a hot key: a bounded table.
    last = F.max_by(F.struct(*[F.col(c) for c in previous] or [F.lit(0)]), F.struct(F.col(_ORD), F.col(tie)))
    summary = (
        chunked.join(F.broadcast(hot), key)
        .groupBy(key, _CHUNK)
        .agg(F.count(F.lit(1)).alias("_seq_n"), last.alias("_seq_last"))
    )
    before = Window.partitionBy(key).orderBy(_CHUNK)
    summary = summary.select(
        key,
        _CHUNK,
        F.sum("_seq_n").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("_seq_offset"),
        F.lag("_seq_last").over(before).alias("_seq_prev"),
    )
    out = within.join(F.broadcast(summary), [key, _CHUNK], "left")
    first_in_chunk = F.col(_RN) == 1
    adds = {
        f"prev_{c}": F.when(first_in_chunk, F.col(f"_seq_prev.{c}")).otherwise(F.col(f"_seq_lag_{c}"))
        for c in previous
    }
    if number:
        adds[number] = (F.col(_RN) + F.coalesce(F.col("_seq_offset"), F.lit(0))).cast("int")
    out = out.withColumns(adds)
    drop = [_ORD, _CHUNK, _RN, "_seq_offset", "_seq_prev", *[f"_seq_lag_{c}" for c in previous]]
    return out.drop(*drop)
