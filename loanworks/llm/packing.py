"""Pack documents into training sequences of a fixed length.

Documents are dealt into random groups, and each group is packed on its own by
first-fit decreasing: the longest piece first, each into the first sequence that
still has room. A tournament tree over the room left finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.llm.hashing import text_array
from loanworks.llm.tokens import word_encoder
from loanworks.session import work_dir

LENGTH = 2048
END = 1  # id put after each document
GROUP = 50_000  # pieces packed together
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its bin, and its offset there. No length may exceed ``capacity``."""
    size = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * size)  # room[1] is the root; each node has the most room of its two children
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        node = 1
        while node < size:
            node *= 2
            if room[node] < need:
                node += 1
        bins[piece], offsets[piece] = node - size, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def _pieces(tokenizer: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([END], np.uint32)
        for batch in batches:
            rows = []
            for doc, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(text_array(batch.column("text"))), strict=True):
                found = np.append(found, end)
                for start in range(0, len(found), length):
                    piece = found[start : start + length]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(found)))
            names = [c.split()[0] for c in PIECES.split(", ")]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def _packed(length: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), length)
        table = table.drop_columns(["group"]).append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
        return table.append_column("offset", pa.array(offsets))

    return run


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a tokenizer file on every executor. A document
    is its ids and then END; one longer than a sequence is cut into pieces.

    Returns one row per piece: ``doc_id``, ``start`` (its place in the document),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A null or
    empty text is END alone. Repeated rows and null ids are packed like others.
    An empty table gives no rows.
    """
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = f"{work_dir(spark, 'packing')}/pieces"
    given.mapInArrow(_pieces(tokenizer, length), PIECES).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    groups = pieces.count() // GROUP + 1
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).alias("group")
    return pieces.select("*", group).groupBy("group").applyInArrow(_packed(length), f"{PIECES}, sequence_id long, offset long")
