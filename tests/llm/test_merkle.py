"""The dataset manifest, against a recursive version of the tree."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanworks.llm import merkle

ROWS = "part string, id long, leaf string, changed_leaf string, tree string, block string"


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """The top of a tree, and for each leaf what stands left and right of its path on every level."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            start = k // 8 * 8
            paths[i].append(("".join(nodes[start:k]), "".join(nodes[k + 1 : start + 8])))
        nodes = [h("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at = [k // 8 for k in at]
    return nodes[0], paths


def brute_force(rows: list[tuple]) -> Counter:
    parts = defaultdict(list)
    for part, row, leaf, changed, *_ in rows:
        parts[part].append((row is not None, row or 0, leaf, changed or "", row))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    tops = {part: climb([leaf[2] for leaf in sorted(parts[part])]) for part in names}
    root, outer = climb([tops[part][0] for part in names])
    found = Counter()
    for part, upper in zip(names, outer, strict=True):
        for (_, _, leaf, changed, row), path in zip(sorted(parts[part]), tops[part][1], strict=True):
            node = changed or leaf
            for left, right in path + upper:
                node = h(left + node + right)
            found[(row, leaf, tops[part][0], root, h("".join(a + b for a, b in path + upper)), node)] += 1
    return found


@pytest.mark.parametrize("storey", [1, 2, 4])
def test_manifest_matches_a_recursive_tree(spark, storey):
    sizes = {"en": 700, "de": 65, "fr": 64, "": 9, None: 1, "é": 8, "z": 1, "=": 2, "a": 1, "b": 1, "c": 1}
    rows = [(part, i * 3, h(f"{part}{i}"), h(f"new{i}") if i % 3 == 0 else None, None, "x") for part, n in sizes.items() for i in range(n)]
    rows += [("de", None, h("null"), None, None, None), ("de", 3, h("again"), None, None, None), rows[5], rows[5]]
    found = merkle.merkle_versions(spark, spark.createDataFrame(rows, ROWS).repartition(7), storey).collect()
    assert Counter(tuple(r)[:6] for r in found) == brute_force(rows)
    assert all((r.copies is None) == (r.version_root == r.root) for r in found)
    assert all(r.copies[-1] == r.version_root and len(r.copies) > 1 for r in found if r.copies)


def test_one_and_no_rows(spark):
    assert merkle.merkle_versions(spark, spark.createDataFrame([], ROWS)).count() == 0
    (row,) = merkle.merkle_versions(spark, spark.createDataFrame([("en", 1, h("a"), h("b"), None, None)], ROWS)).collect()
    assert (row.subroot, row.root, row.proof, row.version_root) == (h("a"), h("a"), h(""), h("b"))


def test_row_hashes_keep_values_apart(spark):
    rows = [("a", "b1:c"), ("ab1:", "c"), (None, "é"), ("-", None), (None, None)]
    found = spark.createDataFrame(rows, "a string, b string").select(merkle.record_hash(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in found] == [h("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in row)) for row in rows]
