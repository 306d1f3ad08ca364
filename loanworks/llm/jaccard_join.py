"""Similarity join on word shingles, exact, with adaptive multi-match prefixes.

A document's set holds its distinct five-word shingles. Two documents link
when their sets' Jaccard similarity reaches the threshold. The join returns
which documents are connected by links, not every pair.

How it works:

1. Shingles found in many documents are counted, and put last in the order in
   which every set lists its shingles. The order only steers the cost: the
   result is the same for any order.
2. A set of n shingles must share at least t = threshold * n of them with any
   partner, so two partners share at least l shingles among the first
   n - t + l of each. Every document picks its own l from {1, 2, 4, 8}: where
   its shingles are common, a longer prefix with more required matches leaves
   fewer candidates to verify. Once both sizes are known, a pair must have more
   matches yet: what it still lacks has to fit in the rest of either set.
3. Documents with very common shingles in their prefix are tied to the first
   document that has the same shingle, which takes one row each instead of one
   per pair. A common shingle that was not counted as one is noticed when its
   documents are paired, and they are tied in chains instead.
4. All links lie within the groups that candidates form. Exact copies are
   reduced to one document, and each group's sets are compared with a matrix
   product; a large group is cut into blocks, compared two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.llm.hashing import chunks, hash_words, mix, text_array, window_hashes
from loanworks.operators.components import connected_components
from loanworks.session import work_dir

COMMON = 32  # documents that make a shingle very common
LONG_RUN = 64  # documents with a shingle that is very common, but was not known to be, before they are tied in chains
FREQUENT = 4  # documents from which on a shingle's count is used
MATCHES = (1, 2, 4, 8)
FREQUENCIES = 1_000_000  # most frequent shingles whose counts steer the order; 16 MB to broadcast
BUCKET_CHARS = 12_000_000  # text whose shingles are counted in one bucket, about 2 million
BLOCK = 512  # documents compared in one task


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 63-bit hashes; a text of fewer words is one shingle."""
    for start, end in chunks(texts):
        hashes, bounds = hash_words(texts.slice(start, end - start), lower=True)
        windows = window_hashes(hashes, width)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                found = windows[a : b - width + 1]
            elif b > a:
                found = window_hashes(hashes[a:b], b - a) ^ np.uint64(b - a)
            else:
                found = hashes[:0]
            yield np.unique(found >> np.uint64(1)).astype(np.int64)


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high = [], [], []
            for shingles in shingle_sets(text_array(batch.column("text")), width):
                sizes.append(len(shingles))
                x = shingles.view(np.uint64)
                low.append(int(mix(x).sum(dtype=np.uint64).view(np.int64)))
                high.append(int(mix(x ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64())],
                ["doc_id", "n_shingles", "low", "high"],
            )

    return run


def shingle_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Short names for shingles in counts: the bucket and 32 more bits. A rare clash only misleads the order."""
    return ((shingles >> 32) % buckets) << 32 | (shingles & 0xFFFFFFFF)


def _dealt_counts(width: int, buckets: int, hold: int = 4_000_000):
    """Counts of some millions of shingles at a time, packed into a row for each bucket."""

    def dealt(sets: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(shingle_keys(np.concatenate(sets), buckets), return_counts=True)
        cuts = np.searchsorted(keys, np.arange(buckets + 1) << 32)
        rows = [
            (bucket, (keys[a:b] & 0xFFFFFFFF).astype(np.uint32).tobytes(), counts[a:b].astype(np.int32).tobytes())
            for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if a < b
        ]
        columns = list(zip(*rows, strict=True)) or [()] * 3
        kinds = (pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for shingles in shingle_sets(text_array(batch.column("text")), width):
                held.append(shingles)
                size += len(shingles)
                if size >= hold:
                    yield dealt(held)
                    held, size = [], 0
        if held:
            yield dealt(held)

    return run


def _frequent(key: tuple, table: pa.Table) -> pa.Table:
    """The shingles of a bucket that at least FREQUENT documents have."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    total = np.add.reduceat(counts, heads, dtype=np.int64)
    often = total >= FREQUENT
    return pa.table({"shingle": (key[0].as_py() << 32) | keys[heads[often]].astype(np.int64), "n": total[often]})


def choose_prefix(counts: np.ndarray, needed: int) -> tuple[int, int]:
    """The cheapest (matches, prefix length) for a set whose shingles, in order, occur ``counts`` times.

    The cost of a choice is the entries read for its prefix, plus the sets
    compared: each of those takes ``matches`` of the entries and costs as much
    as reading the whole set.
    """
    n = len(counts)
    read = np.cumsum(counts - 1)
    options = [(m, n - needed + m) for m in MATCHES if m <= needed]
    return min(options, key=lambda o: o[1] + read[o[1] - 1] * (1 + n / o[0]))


def _postings(width: int, threshold: float, buckets: int, shingles, counts):
    """Every document's prefix: rows with its shingles, the set's size and the part of it that is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = shingles.value, counts.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            out: list[tuple] = []
            size = 0
            for doc, found in zip(ids, shingle_sets(text_array(batch.column("text")), width), strict=True):
                if not len(found):
                    continue
                n = np.ones(len(found), dtype=np.int64)
                if len(known):
                    keys = shingle_keys(found, buckets)
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    n = np.where(known[at] == keys, often[at], 1)
                order = np.lexsort((found, np.where(n >= COMMON, n, 0)))
                found, n = found[order], n[order]
                length = choose_prefix(n, max(1, ceil(threshold * len(found))))[1]
                out.append((found[:length], n[:length] >= COMMON, doc, len(found), len(found) - length))
                size += length
                if size > 500_000:
                    yield _posting_rows(out)
                    out, size = [], 0
            if out:
                yield _posting_rows(out)

    return run


def _posting_rows(rows: list[tuple]) -> pa.RecordBatch:
    lengths = [len(r[0]) for r in rows]
    columns = [
        np.concatenate([r[0] for r in rows]),
        np.repeat(np.array([r[2] for r in rows], dtype=np.int64), lengths),
        np.repeat(np.array([r[3] for r in rows], dtype=np.int32), lengths),
        np.repeat(np.array([r[4] for r in rows], dtype=np.int32), lengths),
        np.concatenate([r[1] for r in rows]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "doc_id", "size", "rest", "common"])


def _pairs(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of documents with a shingle in common, from rows sorted by shingle, and the matches they need."""
        names = ("shingle", "doc_id", "size", "rest")
        rest = None
        for batch in batches:
            now = [batch.column(c).to_numpy(zero_copy_only=False) for c in names]
            held = 0
            if rest is not None:
                held = len(rest[0])
                now = [np.concatenate(x) for x in zip(rest, now, strict=True)]
            shingle, doc, size, left = now
            # Documents further apart than LONG_RUN in a long run of one shingle are tied to each other in chains.
            far = np.arange(max(LONG_RUN, held), len(shingle))
            far = far[shingle[far] == shingle[far - LONG_RUN]]
            if len(far):
                ties = np.concatenate([doc[far - LONG_RUN], doc[far - 1]])
                both = np.concatenate([doc[far], doc[far]])
                columns = (np.maximum(both, ties), np.minimum(both, ties), np.zeros(len(ties), np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "needed"])
            apart = 1
            while apart < min(len(shingle), LONG_RUN):
                # Pairs whose later row is new; those within the rows held over were given before.
                later = np.arange(max(apart, held), len(shingle))
                later = later[shingle[later] == shingle[later - apart]]
                if not len(later):
                    break
                first = later - apart
                apart += 1
                small, large = np.minimum(size[first], size[later]), np.maximum(size[first], size[later])
                near = (small >= threshold * large) & (doc[first] != doc[later])
                first, later, both = first[near], later[near], (small + large)[near]
                needed = np.ceil(threshold * both / (1 + threshold) - 1e-9).astype(np.int32) - np.maximum(left[first], left[later])
                columns = (np.maximum(doc[first], doc[later]), np.minimum(doc[first], doc[later]), needed)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "needed"])
            keep = max(int(np.searchsorted(shingle, shingle[-1])), len(shingle) - LONG_RUN) if len(shingle) else 0
            rest = [x[keep:] for x in now]

    return run


def linked_in_block(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set the smallest index of a set it is connected with by links."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    shingles, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[inverse]
    row = np.repeat(np.arange(n), sizes)
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n), dtype=np.float64)
    width = 8192
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (at, at + width))
        part = np.zeros((n, width), dtype=np.float32)
        part[row[a:b], column[a:b] - at] = 1
        shared += part @ part.T
    union = sizes[:, None] + sizes[None, :] - shared
    link = (100 * shared >= round(100 * threshold) * union) | np.eye(n, dtype=bool)
    label = np.arange(n)
    while True:
        least = np.where(link, label[None, :], n).min(axis=1)
        if (least == label).all():
            return label
        label = least


def _verified(width: int, threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        sets = list(shingle_sets(text_array(table.column("text")), width))
        return pa.table({"a": ids, "b": ids[linked_in_block(sets, threshold)]})

    return run


def jaccard_components(spark: SparkSession, docs: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """Group documents that similarity links connect.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links. ``threshold`` is taken to whole
    hundredths. Words are compared with A-Z in lower case.

    A null or wordless text has an empty set, and is linked with nothing. Rows
    that share a ``doc_id`` count as one document with several texts. A null
    ``doc_id`` is linked with nothing, and its component is null. An empty table gives
    an empty result. Sets are compared by 63-bit hashes of their shingles.
    """
    base = work_dir(spark, "jaccard")
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    given.mapInArrow(_profiles(width), "doc_id long, n_shingles long, low long, high long").write.parquet(f"{base}/profiles")
    profiles = spark.read.schema("doc_id long, n_shingles long, low long, high long").parquet(f"{base}/profiles")
    copies = profiles.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("first_id"))

    texts = given.where("doc_id is not null")
    buckets = int((texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_CHARS) + 1
    counts = (
        texts.select("text").mapInArrow(_dealt_counts(width, buckets), "bucket long, keys binary, counts binary")
        .groupBy("bucket").applyInArrow(_frequent, "shingle long, n long").orderBy(F.desc("n"), "shingle").limit(FREQUENCIES).toArrow()
    ).sort_by("shingle")
    known = spark.sparkContext.broadcast(counts.column("shingle").to_numpy())
    often = spark.sparkContext.broadcast(counts.column("n").to_numpy())

    # Prefixes are made twice, because keeping the rare shingles would take more disk than it saves time.
    postings = texts.mapInArrow(
        _postings(width, threshold, buckets, known, often), "shingle long, doc_id long, size int, rest int, common boolean"
    )
    postings.where("common").select("shingle", F.col("doc_id").alias("a")).write.parquet(f"{base}/common")
    common = spark.read.schema("shingle long, a long").parquet(f"{base}/common")
    rare = postings.where("not common").select("shingle", "doc_id", "size", "rest").repartition("shingle").sortWithinPartitions("shingle")
    candidates = (
        rare.mapInArrow(_pairs(threshold), "a long, b long, needed int")
        .groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("needed").alias("needed")).where("shared >= needed").select("a", "b")
    )
    first = common.groupBy("shingle").agg(F.min("a").alias("b"))
    groups = connected_components(spark, candidates.union(common.join(first, "shingle").select("a", "b")))

    # One document of each group of exact copies, with the number of blocks its candidate group needs.
    group = groups.join(copies.select(F.col("first_id").alias("id")).distinct(), "id")
    blocks = group.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cells = (
        group.join(blocks, "component").withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("id", "component", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
    )
    links = (
        texts.join(cells, texts.doc_id == cells.id).select("component", "i", "j", "doc_id", "text")
        .groupBy("component", "i", "j").applyInArrow(_verified(width, threshold), "a long, b long")
    )
    same = profiles.where("n_shingles > 0").join(copies, ["n_shingles", "low", "high"]).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    found = connected_components(spark, links.union(same))
    return profiles.join(found, profiles.doc_id == found.id, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
