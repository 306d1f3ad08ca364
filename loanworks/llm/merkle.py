"""A tamper-proof manifest of a dataset: a tree of hashes with a version for every changed row.

Rows are leaves, in trees of their own for each part of the dataset, and the
trees' tops make the last tree. Eight neighbours have one parent. A changed leaf
makes a new version of the whole tree, but copies only its own ancestors: all
other nodes are shared with the first version. Blocks of 4,096 leaves, aligned
to the tree, are hashed in one task each. Their tops are the leaves of the next
storey, which is cut into blocks again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanworks.session import work_dir

RUN = 8  # children of a node
STOREY = 4  # levels of the tree that a block spans
PATH = "array<struct<left:string,right:string>>"
NODES = "tree string, position long, n long, node string"
PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def record_hash(*values: Column) -> Column:
    """SHA-256 of a row's values in lowercase hex: each as its UTF-8 length, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def node_hash(text: str) -> str:
    """Hash of nodes or siblings that are written one after the other."""
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], n: int, storey: int) -> list[list[str]]:
    """The levels of a block, from its own nodes up, in a tree with ``n`` nodes on the block's lowest level."""
    levels = [nodes]
    while n > 1 and len(levels) <= storey:
        last = levels[-1]
        levels.append([node_hash("".join(last[i : i + RUN])) for i in range(0, len(last), RUN)])
        n = -(-n // RUN)
    return levels


def _siblings(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    """For each level below the top, what stands left and right of node ``i`` or its ancestor."""
    found = []
    for level in levels[:-1]:
        start = i - i % RUN
        found.append(("".join(level[start:i]), "".join(level[i + 1 : start + RUN])))
        i //= RUN
    return found


def path_copy(leaf: str, path: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with another leaf has for itself: the leaf and its ancestors up to the top."""
    copies = [leaf]
    for left, right in path:
        copies.append(node_hash(f"{left}{copies[-1]}{right}"))
    return copies


def _top(storey: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        n, block = table["n"][0].as_py(), RUN**storey
        top = _levels(table["leaf"].to_pylist(), n, storey)[-1]
        return pa.table({"tree": table["tree"].slice(0, 1), "position": [table["position"][0].as_py() // block], "n": [-(-n // block)], "node": top})

    return run


def _block_paths(storey: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        levels = _levels(table["node"].to_pylist(), table["n"][0].as_py(), storey)
        paths = [[{"left": a, "right": b} for a, b in _siblings(levels, i)] for i in range(len(table))]
        table = table.drop_columns(["node"]).append_column("path", pa.array(paths, PATH_TYPE))
        return table.append_column("node", pa.array(levels[-1] * len(table)))

    return run


def _versions(storey: int):
    return lambda leaves, above: _block_versions(leaves.sort_by("position"), above.to_pylist()[0], storey)


def _block_versions(leaves: pa.Table, row: dict, storey: int) -> pa.Table:
    """Proof and version of each leaf of a block; ``row`` has the way from the block's top to the root."""
    levels = _levels(leaves["leaf"].to_pylist(), leaves["n"][0].as_py(), storey)
    upper = [(p["left"], p["right"]) for p in row["path"]]
    higher = "".join(a + b for a, b in upper)
    proofs, copies, roots = [], [], []
    for i, (leaf, changed) in enumerate(zip(levels[0], leaves["changed_leaf"].to_pylist(), strict=True)):
        path = _siblings(levels, i)
        proofs.append(node_hash("".join(a + b for a, b in path) + higher))
        version = path_copy(changed or leaf, path + upper)
        copies.append(version if changed else None)
        roots.append(version[-1])
    same = lambda value: pa.array([value] * len(leaves), pa.string())
    return pa.table(
        {
            "id": leaves["id"], "leaf": leaves["leaf"], "subroot": same(row["subroot"]), "root": same(row["root"]),
            "proof": pa.array(proofs, pa.string()), "version_root": pa.array(roots, pa.string()), "copies": pa.array(copies, pa.list_(pa.string())),
        }
    )


def _placed(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` from 0, and the tree's number of rows ``n``.

    Rows are sorted over all tasks. A task's rows of one tree are consecutive,
    so it is enough to know how many rows of that tree earlier tasks have.
    """
    spark = rows.sparkSession
    rows.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.schema(rows.schema.add("at", "long")).parquet(path).withColumn("task", F.shiftright("at", 33))
    tasks = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = tasks.select("tree", "task", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("n"))
    return rows.join(tasks, ["tree", "task"]).withColumn("position", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _paths(nodes: DataFrame, base: str, storey: int) -> DataFrame:
    """Each node's way to the top of its tree, and the top; one call for each storey of the tree."""
    spark = nodes.sparkSession
    if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
        return nodes.select("tree", "position", F.array().cast(PATH).alias("path"), "node")
    block = F.floor(F.col("position") / RUN**storey).alias("block")
    schema = f"tree string, position long, n long, block long, path {PATH}, node string"
    nodes.select("tree", "position", "n", block, "node").groupBy("tree", "block").applyInArrow(_block_paths(storey), schema).write.parquet(f"{base}-1")
    here = spark.read.schema(schema).parquet(f"{base}-1")
    up = here.select("tree", F.col("block").alias("position"), F.ceil(F.col("n") / RUN**storey).alias("n"), "node").distinct()
    above = _paths(up, f"{base}-1", storey).select("tree", F.col("position").alias("block"), F.col("path").alias("rest"), "node")
    return here.drop("node").join(above, ["tree", "block"]).select("tree", "position", F.concat("path", "rest").alias("path"), "node")


def merkle_versions(spark: SparkSession, rows: DataFrame, storey: int = STOREY) -> DataFrame:
    """Hash a dataset into one root, and give every row its proof and its version of the tree.

    ``rows`` has ``part`` (rows of equal part have a tree of their own), ``id``,
    ``leaf`` (the row's hash, as ``record_hash`` gives it) and ``changed_leaf`` (its hash
    after a change, or null). Leaves stand in order of ``id``. Every eight neighbours
    are hashed into their parent, the last ones also if they are fewer, until one
    node remains: the subroot. Subroots stand in order of ``part``, null first,
    and are hashed in the same way into the root.

    Returns one row per input row: ``id``, ``leaf``, ``subroot``, ``root``, ``proof`` (hash of
    all siblings on the way to the root), ``version_root`` (the root with the changed
    leaf, recomputed from the leaf and its siblings) and ``copies`` (the nodes that
    only this version has, from the leaf up; null without a change). A row is unchanged
    if ``version_root`` equals ``root``. Null and repeated ids are leaves like others; equal ids
    stand in order of their hashes. No rows give no rows.
    """
    base = work_dir(spark, "merkle")
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit("-")).alias("tree")  # "-" sorts before "="
    given = rows.select(tree, F.col("id").cast("long").alias("id"), "leaf", "changed_leaf")
    leaves = _placed(given, ["id", "leaf", "changed_leaf"], f"{base}/leaves")
    leaves = leaves.withColumn("block", F.floor(F.col("position") / RUN**storey))
    leaves.groupBy("tree", "block").applyInArrow(_top(storey), NODES).write.parquet(f"{base}/tops")
    inner = _paths(spark.read.schema(NODES).parquet(f"{base}/tops"), f"{base}/inner", storey)

    subroots = inner.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("part"), F.col("node").alias("subroot"))
    subroots = _placed(subroots, ["part"], f"{base}/subroots")
    outer = _paths(subroots.select("tree", "position", "n", F.col("subroot").alias("node")), f"{base}/outer", storey)
    outer = outer.select("position", F.col("path").alias("rest"), F.col("node").alias("root"))
    outer = subroots.select(F.col("part").alias("tree"), "position", "subroot").join(outer, "position").drop("position")
    above = inner.join(outer, "tree").select("tree", F.col("position").alias("block"), F.concat("path", "rest").alias("path"), "subroot", "root")
    schema = "id long, leaf string, subroot string, root string, proof string, version_root string, copies array<string>"
    return leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_versions(storey), schema)
