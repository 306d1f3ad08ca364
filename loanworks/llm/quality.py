"""Quality rules on word and line statistics, with an isolation forest for what fixed rules miss.

Every tree of the forest splits a sample of good documents at random places in
the range that all statistics have. A document with unusual statistics is alone
after few splits, so short paths mark anomalies. How short is too short is read
off labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanworks.llm.hashing import BREAKS, chunks, hash_words, text_array, window_hashes

MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of words in repeated three-word windows
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_lines")
SAMPLE = 5_000  # labelled documents that the forest and its threshold are fitted on
MAX_LOST = 0.002  # share of good labelled documents that the threshold may reject
TREES, TREE_ROWS, DEPTH = 100, 256, 12
LEAST_SHARE = 1e-4  # shares far below this count as none


class Forest(NamedTuple):
    """Trees as arrays: a node splits ``feature`` at ``cut`` into nodes ``child`` and ``child + 1``; leaves have feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    length: np.ndarray
    threshold: float


def _table(chars: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(chars)] = True
    return found


CLASSES = {
    "n_symbols": _table(SYMBOLS),
    "n_upper": _table(bytes(range(65, 91))),
    "n_digits": _table(bytes(range(48, 58))),
    "n_marks": _table(b"!?.,;:"),
}
WORD_STARTS = ~BREAKS & ((np.arange(256) & 0xC0) != 0x80)  # bytes that begin a character within a word


def _repeated_words(hashes: np.ndarray) -> int:
    windows = window_hashes(hashes, 3)
    if not len(windows):
        return 0
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def text_counts(texts: pa.Array) -> np.ndarray:
    """One row of COUNTS for each text."""
    out = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
    for start, end in chunks(texts):
        hashes, bounds = hash_words(texts.slice(start, end - start))
        for i in range(start, end):
            text = texts[i].as_py()
            if not text:
                continue
            words = hashes[bounds[i - start] : bounds[i - start + 1]]
            seen = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
            lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
            row = {"n_words": len(words), "word_chars": seen[WORD_STARTS].sum(), "n_lines": len(lines)}
            row |= {name: seen[chars].sum() for name, chars in CLASSES.items()}
            row |= {"n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": _repeated_words(words)}
            out[i] = [row[c] for c in COUNTS]
    return out


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and rates from COUNTS, which do not depend on a text's length.

    Shares are on a log scale: documents full of symbols would otherwise stretch
    the range so far that a tree hardly ever splits between few symbols and none.
    """
    words, chars, symbols, dup_lines, repeated, upper, digits, marks, lines = counts.T.astype(np.float64)
    n, c = np.maximum(words, 1), np.maximum(chars, 1)
    shares = np.stack([symbols / n, dup_lines / np.maximum(lines, 1), repeated / n, upper / c, digits / c, marks / n], axis=1)
    return np.column_stack([chars / n, np.log(shares + LEAST_SHARE), np.log1p(n / np.maximum(lines, 1))])


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Documents that are too short or mostly repeat themselves."""
    words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED * words)


def _usual_length(n: int) -> float:
    """Mean path length in a random tree over n rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 0) -> Forest:
    """Grow a forest on ``rows``, with splits between ``low`` and ``high``; its threshold accepts everything.

    The range has to go beyond ``rows``: a statistic that all of them share
    would otherwise never be split, and a row that differs there would not stand out.
    """
    rng = np.random.default_rng(seed)
    trees = []
    for _ in range(TREES):
        nodes = [[-1, 0.0, 0, 0.0]]
        todo = [(0, rows[rng.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False)], low, high, 0)]
        while todo:
            at, part, least, most, depth = todo.pop()
            free = np.flatnonzero(most > least)
            if depth >= DEPTH or len(part) < 2 or not len(free):
                nodes[at][3] = depth + _usual_length(len(part))
                continue
            f = int(rng.choice(free))
            cut = rng.uniform(least[f], most[f])
            nodes[at][:3] = [f, cut, len(nodes)]
            below = part[:, f] <= cut
            upto, above = most.copy(), least.copy()
            upto[f] = above[f] = cut
            todo += [(len(nodes), part[below], least, upto, depth + 1), (len(nodes) + 1, part[~below], above, most, depth + 1)]
            nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
        trees.append(np.array(nodes))
    size = max(map(len, trees))
    whole = np.stack([np.pad(t, ((0, size - len(t)), (0, 0))) for t in trees])
    return Forest(whole[:, :, 0].astype(int), whole[:, :, 1], whole[:, :, 2].astype(int), whole[:, :, 3], 0.0)


def path_lengths(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Mean path length of each row; short paths are anomalies."""
    total = np.zeros(len(rows))
    every = np.arange(len(rows))
    for feature, cut, child, length in zip(*forest[:4], strict=True):
        at = np.zeros(len(rows), dtype=int)
        for _ in range(DEPTH):
            f = feature[at]
            inner = f >= 0
            if not inner.any():
                break
            at = np.where(inner, child[at] + (rows[every, np.maximum(f, 0)] > cut[at]), at)
        total += length[at]
    return total / len(forest.feature)


def fit(counts: np.ndarray, quality: np.ndarray) -> Forest | None:
    """Fit on labelled documents that pass the fixed rules; None if none of them is good.

    The threshold is the path length that separates the labels best, among
    those that reject at most MAX_LOST of the good documents.
    """
    use = ~base_failed(counts)
    rows, good = features(counts[use]), quality[use] == 1
    if not good.any():
        return None
    forest = grow(rows[good], rows.min(axis=0), rows.max(axis=0))
    lengths = path_lengths(forest, rows)
    kept, bad = np.sort(lengths[good]), np.sort(lengths[~good])
    options = kept[: int(MAX_LOST * len(kept)) + 1]
    caught = np.searchsorted(bad, options) / max(len(bad), 1) - np.arange(len(options)) / len(kept)
    return forest._replace(threshold=float(options[int(np.argmax(caught))]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = text_counts(text_array(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("quality"), *map(pa.array, counts.T)], ["quality", *COUNTS])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Forest | None:
    """Fit on at most ``sample`` labelled documents, chosen by hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are left out.
    """
    some = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    some = some.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(some), "doc_id").select("quality", "text")
    table = rows.mapInArrow(_counted, "quality int, " + ", ".join(f"{c} long" for c in COUNTS)).toArrow()
    if not table.num_rows:
        return None
    counts = np.stack([table.column(c).to_numpy() for c in COUNTS], axis=1)
    return fit(counts, table.column("quality").to_numpy())


def _judge(texts: pa.Array, forest: Forest | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """COUNTS of each text, whether it fails the fixed rules, and whether it is kept."""
    counts = text_counts(texts)
    failed = base_failed(counts)
    kept = ~failed
    if forest is not None:
        kept &= path_lengths(forest, features(counts)) >= forest.threshold
    return counts, failed, kept


def judge_quality(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """Judge every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, the COUNTS, ``base_failed`` (fewer than
    MIN_WORDS words, or mostly repeated ones) and ``kept``: neither that nor an anomaly of the
    forest. Without a forest only the fixed rules decide. Null and empty
    texts have no words and fail. Repeated rows and null ids are judged row by row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, kept = _judge(text_array(batch.column("text")), forest)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts.T), pa.array(failed), pa.array(kept)],
                ["doc_id", *COUNTS, "base_failed", "kept"],
            )

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return given.mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judge(text_array(batch.column("text")), forest)[2]))

    return docs.mapInArrow(run, docs.schema)
