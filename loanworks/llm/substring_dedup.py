"""Removal of passages that an earlier document already has.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. Spark
deals the hashes out by value, and each task finds the first document that
has each window. Windows that also start in an earlier document merge into
removal intervals, and the words they cover go.

Hashes travel packed, a row for each pair of a bucket of windows and a group of
documents, because a row per window would take several times the space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanworks.llm.hashing import chunks, hash_words, text_array, window_hashes, window_mask

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BATCH_WINDOWS = 3_000_000  # windows gathered before they are dealt out
BUCKET_CHARS = 12_000_000  # text for each bucket of windows and each group of documents, about 2 million words


PACKED = "hashes binary, docs binary, counts binary"


def _pack(keys: np.ndarray, hashes: np.ndarray, docs: np.ndarray, name: str) -> pa.RecordBatch:
    """One row per key: its hashes by document, the documents, and the number of hashes of each."""
    order = np.lexsort((docs, keys))
    keys, hashes, docs = keys[order], hashes[order], docs[order]
    new_doc = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]))[: len(keys)]
    runs = np.append(np.flatnonzero(new_doc), len(keys))
    cuts = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)]), len(keys))
    first_run = np.searchsorted(runs, cuts)
    counts = np.diff(runs).astype(np.int32)
    rows = [
        (int(keys[a]), hashes[a:b].tobytes(), docs[runs[i:j]].tobytes(), counts[i:j].tobytes())
        for a, b, i, j in zip(cuts[:-1], cuts[1:], first_run[:-1], first_run[1:], strict=True)
    ]
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [name, "hashes", "docs", "counts"])


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and their documents from packed rows."""
    parts = {name: b"".join(table.column(name).to_pylist()) for name in ("hashes", "docs", "counts")}
    docs = np.repeat(np.frombuffer(parts["docs"], np.int64), np.frombuffer(parts["counts"], np.int32))
    return np.frombuffer(parts["hashes"], np.uint64), docs


def _first_docs(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and documents sorted, with the smallest document that has each hash."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    head = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    return hashes, docs, docs[np.maximum.accumulate(np.where(head, np.arange(len(docs)), 0))]


def _dealt(held: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> pa.RecordBatch:
    """Packed windows of one bunch of documents, by bucket.

    Bucket b >= 0 gets each of its windows once, for the bunch's first document
    that has it. So a passage that very many documents share costs a few
    entries per bunch. The bunch's later documents are known to repeat the
    window; they go to the buckets below 0, which hold settled cases.
    """
    hashes, docs, first = _first_docs(np.concatenate([h for h, _ in held]), np.concatenate([d for _, d in held]))
    keep = np.append(True, (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1]))
    hashes, docs, first = hashes[keep], docs[keep], first[keep]
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    return _pack(np.where(docs != first, -1 - docs % buckets, bucket), hashes, docs, "bucket")


def _windows(width: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            texts = text_array(batch.column("text"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, end in chunks(texts):
                words, bounds = hash_words(texts.slice(start, end - start))
                found = window_hashes(words, width)
                inside = window_mask(bounds, len(found), width)
                docs = np.repeat(ids[start:end], np.diff(bounds))[: len(found)]
                if inside.any():
                    held.append((found[inside], docs[inside]))
                    size += int(inside.sum())
                if size >= BATCH_WINDOWS:
                    yield _dealt(held, buckets)
                    held, size = [], 0
        if held:
            yield _dealt(held, buckets)

    return run


def _repeats(groups: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """A bucket's windows that an earlier document has too, packed by group of documents."""
        hashes, docs = _unpack(table)
        if key[0].as_py() >= 0:
            hashes, docs, first = _first_docs(hashes, docs)
            hashes, docs = hashes[docs != first], docs[docs != first]
        return pa.Table.from_batches([_pack(docs % groups, hashes, docs, "group")])

    return run


def _kept(width: int):
    def run(key: tuple, given: pa.Table, repeated: pa.Table) -> pa.Table:
        hashes, docs = _unpack(repeated)
        order = np.argsort(docs, kind="stable")
        hashes, docs = hashes[order], docs[order]
        texts, ids = text_array(given.column("text")), given.column("doc_id").to_pylist()
        n_words, n_removed, kept = [], [], []
        for i, doc in enumerate(ids):
            words = WORD.findall(texts[i].as_py())
            n_words.append(len(words))
            a, b = (0, 0) if doc is None else np.searchsorted(docs, (doc, doc + 1))
            if a < b:
                at = np.isin(window_hashes(hash_words(texts.slice(i, 1)).hashes, width), hashes[a:b])
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                edges[: len(at)] += at
                edges[width : width + len(at)] -= at
                words = [w for w, covered in zip(words, np.cumsum(edges)[:-1] > 0, strict=True) if not covered]
            n_removed.append(n_words[-1] - len(words))
            kept.append(" ".join(words))
        columns = {"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        return pa.table(columns | {"kept_text": pa.array(kept, pa.string())})

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Drop every word that lies in a window which also starts in a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by single spaces.

    Windows are judged on the input, not on what is left of it. Null texts and
    texts of fewer than ``width`` words lose nothing. Rows that share a
    ``doc_id`` count as one document, so they do not remove each other's
    words. Rows with a null ``doc_id`` neither lose words nor cause others to.
    Two different windows are taken for the same one with a probability of
    2**-64.
    """
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chars = given.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = int(chars // BUCKET_CHARS) + 1
    while buckets > 1 and (buckets % 2 == 0 or buckets % 5 == 0):  # ids in round steps still spread over all groups
        buckets += 1
    repeats = (
        given.where("doc_id is not null")
        .mapInArrow(_windows(width, buckets), f"bucket long, {PACKED}")
        .groupBy("bucket").applyInArrow(_repeats(buckets), f"group long, {PACKED}")
    )
    grouped = given.withColumn("group", F.coalesce(F.pmod("doc_id", F.lit(buckets)), F.lit(0)).cast("long"))
    return (
        grouped.groupBy("group").cogroup(repeats.groupBy("group"))
        .applyInArrow(_kept(width), "doc_id long, n_words long, n_removed long, kept_text string")
    )
