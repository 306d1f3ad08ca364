"""Remove boilerplate: lines that stand on many sites.

Each line's hash gets a HyperLogLog sketch of the sites it is found on.
Sketches merge while they are aggregated, so a line on millions of pages costs
one small sketch per task. Where the estimate is too close to the threshold to
tell, the distinct sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanworks.operators.skew import DEFAULT_FRACTION, skew_join
from loanworks.session import work_dir

SKETCH_BITS = 8  # 256 registers
MARGIN = 0.25  # over three standard errors of such a sketch
KNOWN = "hash long, first_id long, n long, sites long"


def line_hash(line: Column) -> Column:
    """Hash of a line without the spaces around it."""
    return F.xxhash64(F.trim(line))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: its document, which of the document's texts it is in, its place there and its hash."""
    lines = docs.where("doc_id is not null").select("doc_id", "source", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.trim("line") != "").select("doc_id", "source", "version", "place", line_hash(F.col("line")).alias("hash"))


def boilerplate_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Hashes of lines found on ``min_sites`` sites or more, each with the first document that has it and its number of lines ``n``."""
    path = f"{work_dir(docs.sparkSession, 'lines')}/met"
    lines = _lines(docs)
    met = lines.groupBy("hash").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n"), F.hll_sketch_agg("source", F.lit(SKETCH_BITS)).alias("sites")
    )
    estimated = met.where(F.col("n") >= min_sites).withColumn("sites", F.hll_sketch_estimate("sites"))
    estimated.where(F.col("sites") >= min_sites * (1 - MARGIN)).write.parquet(path)
    known = docs.sparkSession.read.schema(KNOWN).parquet(path)
    clear = F.col("sites") > min_sites * (1 + MARGIN)
    # Lines are reduced to one row per site before they meet the few hashes in question.
    sites = lines.select("hash", "source").distinct().join(known.where(~clear).select("hash"), "hash").groupBy("hash").agg(F.count("source").alias("exact"))
    close = known.where(~clear).join(sites.where(F.col("exact") >= min_sites).select("hash"), "hash")
    return known.where(clear).unionByName(close).drop("sites")


def _without(lines: str, places: str) -> Column:
    """The texts in column ``lines`` but for those at ``places``, given in order: the stretches before, between and after them.

    Both must be columns and not expressions, which would be worked out again for every stretch.
    """
    start = lambda i: F.coalesce(F.get(places, i - 1) + 2, F.lit(1))
    before = F.transform(places, lambda place, i: F.slice(lines, start(i), place + 1 - start(i)))
    return F.concat(F.flatten(before), F.slice(lines, F.element_at(places, -1) + 2, F.size(lines)))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Drop lines found on ``min_sites`` sites or more, except in the first document that has them.

    ``docs`` has ``doc_id``, ``source`` (the site) and ``text``. Returns all
    columns of ``docs`` with the new ``text``, and ``removed_lines``, the number
    of lines dropped; a column of that name in ``docs`` is replaced. Lines are
    compared without the spaces around them. Lines without any other character
    stay, and so does the order of lines.

    A null text stays null. Rows with a null ``source`` count for no site, and
    rows with a null ``doc_id`` keep their lines. Rows that share a ``doc_id``
    lose the same lines. Empty tables give no rows.
    """
    path = f"{work_dir(docs.sparkSession, 'lines')}/known"
    boilerplate_lines(docs, min_sites).write.parquet(path)
    known = docs.sparkSession.read.schema("hash long, first_id long, n long").parquet(path)
    hot = known.where(F.col("n") > known.agg(F.sum("n")).scalar() * DEFAULT_FRACTION).select("hash", F.col("n").alias("_n"))
    found = skew_join(known.drop("n"), _lines(docs).drop("source"), "hash", hot=hot).where("doc_id > first_id")
    drop = found.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.sort_array(F.collect_set("place")).alias("_drop"))
    columns = [c for c in docs.columns if c != "removed_lines"]
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version"))
    joined = docs.select(*columns).join(drop, same, "left").withColumn("_lines", F.when(F.col("_drop").isNotNull(), F.split("text", "\n")))
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(_without("_lines", "_drop"), "\n"))
    removed = F.when(F.col("_drop").isNull(), 0).otherwise(F.size("_drop"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in columns], removed.cast("long").alias("removed_lines"))
