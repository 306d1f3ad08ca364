"""Count the tokens of each document in flat token files that have no index.

A flat token file is one long run of token ids in which an end-of-document id
closes each document. The file is read in blocks of any size, so a document
can begin in one block and end in a later one. Each block is searched for the
end id at once, as an array. A prefix scan over the blocks then tells each
block how many documents ended before it, and where the last one did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanworks.llm.hashing import text_array
from loanworks.llm.tokens import word_encoder
from loanworks.session import work_dir

STRETCH = 1024  # consecutive blocks scanned together; their totals are scanned in turn
END = 65_535  # closes a document in files of 16-bit ids; vocabularies are smaller than that
BLOCK_BYTES = 1 << 17
FILES = "file string, block long, content binary, doc_ids array<long>"
BLOCKS = "file string, block long, n_tokens long, ends array<int>"


def _flat(tokenizer: str, end_id: int, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One file for each task: blocks of 16-bit ids, and in its last row the order of the documents."""
        encoder, file = word_encoder(tokenizer), f"tokens-{TaskContext.get().partitionId()}"
        end = np.array([end_id], "<u2").tobytes()
        kinds = [pa.string(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        names = [c.split()[0] for c in FILES.split(", ")]
        row = lambda *values: pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)
        held, block, order = bytearray(), 0, []
        for batch in batches:
            for ids in encoder.encode(text_array(batch.column("text"))):
                held += ids.astype("<u2").tobytes() + end
                while len(held) >= block_bytes:
                    yield row(file, block, bytes(held[:block_bytes]), None)
                    del held[:block_bytes]
                    block += 1
            order += batch.column("doc_id").to_pylist()
        if order:
            yield row(file, block, bytes(held), order)

    return run


def flat_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = END, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write documents as flat token files: runs of 16-bit ids, in which ``end_id`` closes each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of a
    tokenizer file on every executor, with fewer than ``end_id`` ids. Returns ``file``, ``block``, ``content``
    and ``doc_ids``: a file's last row lists its documents in order. A null text is an empty document.
    """
    path = f"{work_dir(spark, 'token-files')}/blocks"
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    given.mapInArrow(_flat(tokenizer, end_id, block_bytes), FILES).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(FILES).parquet(path)


def _searched(end_id: int, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for content in batch.column("content"):
                ids = np.frombuffer(content.as_buffer() or b"", dtype=dtype) if content.is_valid else np.zeros(0, dtype)
                sizes.append(len(ids))
                ends.append(np.flatnonzero(ids == end_id).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int32()))],
                ["file", "block", "n_tokens", "ends"],
            )

    return run


def document_token_counts(spark: SparkSession, blocks: DataFrame, end_id: int, dtype: str = "<u2") -> DataFrame:
    """Find the documents of flat token files.

    ``blocks`` has ``file``, ``block`` (its number in the file; gaps are allowed) and
    ``content``, the block's ids as ``dtype`` numbers. Blocks may differ in size, but hold
    whole ids. Other columns are ignored.

    Returns ``file``, ``document`` (its number in the file, from 0), ``start`` (the
    tokens before it) and ``n_tokens``, with its end id. What follows the last end
    id of a file is an unfinished document and is left out. Null or empty blocks hold nothing.
    Each block number must occur once per file. No blocks give no rows.
    """
    path = f"{work_dir(spark, 'token-counts')}/blocks"
    given = blocks.select("file", F.col("block").cast("long").alias("block"), "content")
    given.mapInArrow(_searched(end_id, dtype), BLOCKS).write.parquet(path)
    searched = spark.read.schema(BLOCKS).parquet(path)

    stretch = F.floor(F.col("block") / STRETCH).alias("stretch")
    sums = searched.select("file", stretch, "block", "n_tokens", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    # Place of the last end id, counted from the start of the stretch or file; null where there is none.
    inner = Window.partitionBy("file", "stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("tokens_before", F.coalesce(F.sum("n_tokens").over(inner), F.lit(0)))
    sums = sums.withColumn("last", F.col("tokens_before") + F.when(F.col("n") > 0, F.col("last")))
    sums = sums.withColumn("docs_before", F.coalesce(F.sum("n").over(inner), F.lit(0))).withColumn("last_before", F.max("last").over(inner))
    outer = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = sums.groupBy("file", "stretch").agg(F.sum("n_tokens").alias("tokens"), F.sum("n").alias("docs"), F.max("last").alias("last"))
    totals = totals.withColumn("tokens_ahead", F.coalesce(F.sum("tokens").over(outer), F.lit(0)))
    totals = totals.withColumn("docs_ahead", F.coalesce(F.sum("docs").over(outer), F.lit(0)))
    totals = totals.withColumn("last_ahead", F.max(F.col("tokens_ahead") + F.col("last")).over(outer))
    carried = sums.join(totals.select("file", "stretch", "tokens_ahead", "docs_ahead", "last_ahead"), ["file", "stretch"]).select(
        "file", "block",
        (F.col("tokens_ahead") + F.col("tokens_before")).alias("at"),
        (F.col("docs_ahead") + F.col("docs_before")).alias("documents"),
        (F.coalesce(F.col("tokens_ahead") + F.col("last_before"), F.col("last_ahead"), F.lit(-1)) + 1).alias("open"),
    )
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(F.col("at") + F.try_element_at("ends", F.col("i")) + 1)
    ends = searched.where(F.size("ends") > 0).join(carried, ["file", "block"]).select("*", F.posexplode("ends").alias("i", "end"))
    return ends.select(
        "file", (F.col("documents") + F.col("i")).alias("document"), start.alias("start"), (F.col("at") + F.col("end") + 1 - start).alias("n_tokens")
    )
