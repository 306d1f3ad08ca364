"""Equi-joins that survive a key holding a large share of one side's rows.

A hash join sends every row of a key to one task. When one key holds a tenth
or a third of a large table (a house account in the history table, or the
common employment status in the applications), that task does a tenth or a
third of the work alone. Here the hot keys are found first, from a cheap count
of the skewed side. Each hot key's rows on the skewed side are spread over a
number of salt values that grows with its row count, and its rows on the other
side are copied once per salt value. When the other side can be hot too, both
sides are split and each key's rows meet on a grid of cells. Cold keys keep
salt 0 and join as usual.

The hot-key set is bounded by construction: a key is hot only if it holds more
than ``fraction`` of the counted rows, so there are at most ``1 / fraction``
hot keys, whatever the data size. That bound is what makes it safe to
broadcast. Adaptive skew-join handling stays enabled as a second line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

DEFAULT_FRACTION = 1.0 / 2000.0
# A hot key is split into about one bucket per this many rows; a key with fewer stays whole.
ROWS_PER_BUCKET = 200_000
# Tasks that hold their rows in memory get about this many.
ROWS_PER_TASK = 500_000
_HOT = "_hot_key"
_BUCKETS = "_buckets"
_SMALL_BUCKETS = "_small_buckets"
_SMALL_SALT = "_small_salt"
_SALT = "_salt"
_PRESENT = "_present"


def hot_keys(
    counted: DataFrame, key: str, fraction: float = DEFAULT_FRACTION, min_rows: int = 0
) -> DataFrame:
    """Keys of ``counted`` holding more than ``fraction`` of its non-NULL-key rows
    and more than ``min_rows`` rows, with their row count ``_n``.

    At most ``1 / fraction`` keys qualify, so the result has a proven size bound.
    The total is a scalar subquery over the same counts, so the table is counted once.
    """
    if not 0.0 < fraction < 1.0:
        raise ValueError("fraction must lie strictly between 0 and 1")
    keyed = counted.select(key).where(F.col(key).isNotNull())
    if keyed.isStreaming:
        # A stream has no total to compare with; its micro-batches are bounded
        # by the source's per-trigger limit, so no key is treated as hot.
        return keyed.sparkSession.createDataFrame([], keyed.schema.add("_n", LongType()))
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    hot = (F.col("_n") > total * F.lit(fraction)) & (F.col("_n") > F.lit(min_rows))
    return counts.where(hot).select(key, "_n")


def _bucket_count(rows_per_bucket: int) -> Column:
    """Salt buckets for a hot key: about one per ``rows_per_bucket`` of its rows."""
    return F.greatest(F.ceil(F.col("_n") / F.lit(rows_per_bucket)), F.lit(1)).cast("int")


def _grid(hot: DataFrame | None, key: str, name: str, rows_per_bucket: int) -> DataFrame | None:
    if hot is None:
        return None
    return hot.select(F.col(key), _bucket_count(rows_per_bucket).alias(name))


def skew_join(
    small: DataFrame,
    skewed: DataFrame,
    key: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    salt_columns: Sequence[str] | None = None,
    fraction: float = DEFAULT_FRACTION,
    rows_per_bucket: int | None = None,
    min_rows: int = 0,
    small_hot: DataFrame | None = None,
    small_salt_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Joins ``small`` to ``skewed`` on ``key``, splitting hot keys on either side.

    ``how`` is ``"inner"`` or ``"left"`` (keeping every ``small`` row). ``hot``
    are the hot keys of ``skewed`` with their row counts ``_n`` (as
    ``hot_keys`` returns them); by default they are counted on ``skewed``
    itself, but a cheaper source will do provided every hot key occurs in
    ``skewed``. ``small_hot`` are keys hot on the ``small`` side, when that
    side can be hot too (by default none are).

    Each key gets a grid of a x b cells: a buckets for its ``small`` rows and
    b for its ``skewed`` rows, about one per ``rows_per_bucket`` rows of that
    side (1 when the key is not hot there). A ``small`` row goes to bucket
    hash(row) mod a and is copied to all b cells of that bucket; a ``skewed``
    row likewise. Each pair of rows meets in exactly one cell. Cold keys have a
    single cell and join as usual. ``salt_columns`` and ``small_salt_columns``
    choose the columns hashed (default: all), so the split is deterministic.
    The result has the columns of a plain ``small.join(skewed, key, how)``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    if hot is None:
        hot = hot_keys(skewed, key, fraction, min_rows)
    skewed_grid = _grid(hot, key, _BUCKETS, rows_per_bucket).withColumn(
        _SMALL_BUCKETS, F.lit(1)
    )
    if small_hot is not None:
        small_grid = _grid(small_hot, key, _SMALL_BUCKETS, rows_per_bucket)
        both = skewed_grid.unionByName(small_grid.withColumn(_BUCKETS, F.lit(1)))
        skewed_grid = both.groupBy(key).agg(
            F.max(_BUCKETS).alias(_BUCKETS), F.max(_SMALL_BUCKETS).alias(_SMALL_BUCKETS)
        )
    grid = F.broadcast(skewed_grid)
    b = F.coalesce(F.col(_BUCKETS), F.lit(1))
    a = F.coalesce(F.col(_SMALL_BUCKETS), F.lit(1))

    def bucket(cols: Sequence[str], count: Column) -> Column:
        hashed = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), count)
        return F.when(count > 1, hashed).otherwise(F.lit(0)).cast("int")

    skewed_cols = list(salt_columns) if salt_columns else list(skewed.columns)
    small_cols = list(small_salt_columns) if small_salt_columns else list(small.columns)
    skewed_salted = (
        skewed.join(grid, key, "left")
        .withColumn(_SALT, bucket(skewed_cols, b))
        .withColumn(_SMALL_SALT, F.explode(F.sequence(F.lit(0), a - 1)))
        .drop(_BUCKETS, _SMALL_BUCKETS)
        .withColumn(_PRESENT, F.lit(True))
    )
    small_salted = (
        small.join(grid, key, "left")
        .withColumn(_SMALL_SALT, bucket(small_cols, a))
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), b - 1)))
        .withColumn(_HOT, b > 1)
        .drop(_BUCKETS, _SMALL_BUCKETS)
    )
    joined = small_salted.join(skewed_salted, on=[key, _SMALL_SALT, _SALT], how=how)
    if how == "left":
        # A small row copied to several skewed buckets keeps only the copies that
        # met a partner. Such keys are hot on the skewed side and so occur there,
        # which means at least one copy did.
        joined = joined.where(~(F.col(_HOT) & F.col(_PRESENT).isNull()))
    return joined.drop(_SALT, _SMALL_SALT, _HOT, _PRESENT)


def spread(rows: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The rows hashed by ``keys`` over tasks of about ``rows_per_task`` rows.

    Adaptive execution sizes tasks by compressed bytes. Rows of a few regular
    columns compress so well that such a task would hold many millions of them.
    """
    return rows.repartition(max(1, -(-rows.count() // rows_per_task)), *keys)


def table_hot_keys(tables, table: str, column: str) -> DataFrame:
    """Hot keys of one input table's column, precomputed on ``tables`` when available."""
    frozen = tables.hot_sets.get((table, column))
    if frozen is not None:
        return frozen
    return hot_keys(dict(tables.items())[table].select(column), column)


def freeze_hot_keys(tables, keys: Sequence[tuple[str, str]]):
    """Computes the hot keys of static tables once, as small local frames.

    Each set has at most ``1 / DEFAULT_FRACTION`` rows, so bringing it to the
    driver is bounded. Streaming tables are skipped. Long-running jobs, such as
    streams joining static tables, then reuse the sets in every micro-batch
    instead of counting the static tables again.
    """
    frozen = {}
    for table, column in keys:
        df = dict(tables.items())[table]
        if df.isStreaming:
            continue
        hot = hot_keys(df.select(column), column)
        frozen[(table, column)] = df.sparkSession.createDataFrame(hot.collect(), hot.schema)
    return tables.with_hot_sets(frozen)
