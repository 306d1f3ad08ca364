"""Tables of marked spans in texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]  # kind, start, end: code points, end exclusive
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_SQL = "spans array<struct<kind:string,start:long,end:long>>"


def mark_spans(docs: DataFrame, find: Callable[[str], list[Span]], kinds: Sequence[str]) -> DataFrame:
    """Columns ``doc_id`` and ``spans``: what ``find`` marks in each text, by start and then in the order of ``kinds``."""
    rank = {kind: i for i, kind in enumerate(kinds)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = sorted(find(text.as_py() or ""), key=lambda s: (s[1], rank[s[0]], s[2]))
                rows.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, SPANS)], ["doc_id", "spans"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return given.mapInArrow(run, f"doc_id long, {SPANS_SQL}")


def of_kinds(kinds: Sequence[str]) -> Column:
    """The spans of these kinds."""
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
