"""The tree of shared conversation prefixes: what a prefix cache could save, and where.

Two conversations that begin with the same turns share the nodes of those turns.
Sequences of turns are sorted and cut into shards, so that nearly all nodes lie
within one shard, however many conversations begin alike. Each shard packs its
trie into two arrays, BASE and CHECK: the child of node ``s`` for turn ``t`` is at
``BASE[s] + t``, and exists if ``CHECK`` there names ``s`` as its parent. Only the
nodes on a shard's first and last sequence can go on in another shard; their
figures are merged over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanworks.session import work_dir

TURN = 20  # bytes of a turn in a sequence: 16 of its digest, 4 of its length
END = b"\xff" * TURN  # closes a sequence, and so sorts it after those that go on
SHARD_TURNS = 200_000
ID_BLOCK = 1_024  # ids of conversations with equal turns travel in rows of so many
FREE, ROOT = -1, -2
NO_IDS = hashlib.sha256(b"").hexdigest()
SEQUENCES = "path binary, block long, n long, conv_id long, ids string"
NODES = (
    "shard long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "all_tokens long, own_tokens long, ends_sha256 string, first boolean, before long, tokens long, first_depth long"
)


def pack_trie(sequences: list[list[int]]) -> tuple[list[int], list[int]]:
    """BASE and CHECK of the trie of some sequences of numbers; node 0 is the root.

    The sequences are distinct and sorted, each after those that go on from it.
    """
    base, check = [0], [ROOT]
    low = wide = 1  # where to look for room for one child, and for several at once
    several: list[tuple] = []
    single: list[tuple] = []

    def found(slot: int, start: int, end: int, depth: int) -> None:
        """Note the children of a node that sequences ``start`` to ``end`` pass through."""
        end -= len(sequences[end - 1]) == depth
        turns, starts = [], []
        for i in range(start, end):
            turn = sequences[i][depth]
            if not turns or turn != turns[-1]:
                turns.append(turn)
                starts.append(i)
        if turns:
            (several if len(turns) > 1 else single).append((slot, turns, [*starts, end], depth + 1))

    if sequences:
        found(0, 0, len(sequences), 0)
    while several or single:
        slot, turns, starts, depth = (several or single).pop()
        if len(turns) == 1:
            while low < len(check) and check[low] != FREE:
                low += 1
            at = low - turns[0]
        else:
            while any(wide - turns[0] + t < len(check) and check[wide - turns[0] + t] != FREE for t in turns):
                wide += 1
            at = wide - turns[0]
        grow = at + turns[-1] + 1 - len(check)
        check += [FREE] * grow
        base += [0] * grow
        base[slot] = at
        for turn in turns:
            check[at + turn] = slot
        for turn, a, b in zip(turns, starts, starts[1:], strict=False):
            found(at + turn, a, b, depth)
    return base, check


def _shard_nodes(shard: int, paths: list[bytes], counts: list[int], ids: list[int], ends: list[str]) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard's sorted sequences, with the figures that the shard knows."""
    lengths = np.array([len(p) // TURN - 1 for p in paths])
    flat = np.frombuffer(b"".join(p[:-TURN] for p in paths), dtype=f"S{TURN}")
    # Bytes end in digits of a length; a trailing zero would be lost in a byte string, so compare as void.
    turns, dense = np.unique(flat.view(f"V{TURN}"), return_inverse=True) if len(flat) else (flat, np.zeros(0, np.int64))
    sizes = [int.from_bytes(t.tobytes()[16:], "big") for t in turns]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    dense = dense.tolist()
    sequences = [dense[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    base, check = pack_trie(sequences)

    n, least, depth, own = [0] * len(check), [0] * len(check), [0] * len(check), [0] * len(check)
    ended: dict[int, str] = {}
    visited = []
    for sequence, count, conv, end in zip(sequences, counts, ids, ends, strict=True):
        slot = 0
        for level, turn in enumerate([-1, *sequence]):
            if level:
                parent, slot = slot, base[slot] + turn
                assert check[slot] == parent
            if not n[slot]:
                visited.append(slot)
                least[slot], depth[slot], own[slot] = conv, level, sizes[turn] if level else 0
            n[slot] += count
            if conv < least[slot]:
                least[slot] = conv
        ended[slot] = end

    children, leaves, single, every = [0] * len(check), [0] * len(check), own.copy(), [a * b for a, b in zip(n, own, strict=True)]
    for slot in reversed(visited):
        leaves[slot] += not children[slot]
        if slot:
            parent = check[slot]
            children[parent] += 1
            for figure in (leaves, single, every):
                figure[parent] += figure[slot]

    keys, first, before = {}, set(), {}
    for path, sequence in ((paths[0], sequences[0]), (paths[-1], sequences[-1])):
        slot, key, tokens = 0, bytes(16), 0
        for level, turn in enumerate([-1, *sequence]):
            if level:
                slot = base[slot] + turn
                key = hashlib.md5(key + path[(level - 1) * TURN : level * TURN]).digest()
            keys[slot], before[slot] = key, tokens
            tokens += own[slot]
            if path is paths[0]:
                first.add(slot)

    for at in range(0, len(visited), 20_000):
        some = visited[at : at + 20_000]
        pick = lambda values: pa.array([values[s] for s in some], pa.int64())
        parents = [check[s] if s else None for s in some]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([shard] * len(some), pa.int64()),
                pa.array([keys.get(s) for s in some], pa.binary()),
                pa.array([keys.get(p) for p in parents], pa.binary()),
                pick(least),
                pick(depth),
                pa.array([None if p is None else least[p] for p in parents], pa.int64()),
                pick(n),
                pick(children),
                pick(leaves),
                pick(every),
                pick(single),
                pa.array([ended.get(s) for s in some], pa.string()),
                pa.array([s in first for s in some], pa.bool_()),
                pa.array([before.get(s) for s in some], pa.int64()),
                pick(own),
                pa.array([len(sequences[0])] * len(some), pa.int64()),
            ],
            [c.split()[0] for c in NODES.split(", ")],
        )


def _tries(shard_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tries of consecutive sequences, from rows sorted by sequence and block of ids."""
        shard = TaskContext.get().partitionId() << 33
        paths, counts, ids, ends = [], [], [], []
        size, digest = 0, None
        for batch in batches:
            for path, n, conv, text in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "conv_id", "ids")), strict=True):
                if paths and path == paths[-1]:
                    counts[-1] += n
                    ids[-1] = min(ids[-1], conv)
                    digest.update(f",{text}".encode())
                    continue
                if paths:
                    ends.append(digest.hexdigest())
                if size >= shard_turns:
                    yield from _shard_nodes(shard, paths, counts, ids, ends)
                    shard += 1
                    paths, counts, ids, ends, size = [], [], [], [], 0
                paths.append(path)
                counts.append(n)
                ids.append(conv)
                size += len(path) // TURN
                digest = hashlib.sha256(text.encode())
        if paths:
            ends.append(digest.hexdigest())
            yield from _shard_nodes(shard, paths, counts, ids, ends)

    return run


def _path(turns: Column) -> Column:
    """A conversation's turns as bytes that sort and compare like the turns themselves."""

    def turn(t: Column) -> Column:
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        return F.concat(F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")), F.lpad(F.hex(F.length(text)), 8, "0"))

    return F.unhex(F.concat(F.array_join(F.transform(F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")), turn), ""), F.lit(END.hex())))


def _merged(shared: DataFrame) -> DataFrame:
    """Figures of the nodes that can lie in several shards, over all shards.

    Such a node belongs to the first shard that has it. A later shard has it on
    its first sequence, and there leaves out what the nodes above the point
    where the two shards part have counted already.
    """
    again = F.col("first") & (F.col("shard") > F.min("shard").over(Window.partitionBy("key")))
    parted = F.max(F.when(F.col("again"), F.struct("depth", (F.col("before") + F.col("tokens")).alias("tokens")))).over(Window.partitionBy("shard"))
    d = shared.withColumn("again", again).withColumn("parted", parted)
    less = lambda value: F.when(F.col("again"), value).otherwise(0)
    return d.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent_key").alias("parent_key"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - less((F.col("depth") < F.col("parted.depth")).cast("int"))).alias("n_children"),
        F.sum(F.col("n_leaves") - less((F.col("parted.depth") == F.col("first_depth")).cast("int"))).alias("n_leaves"),
        F.sum("all_tokens").alias("all_tokens"),
        F.sum(F.col("own_tokens") - less(F.col("parted.tokens") - F.col("before"))).alias("own_tokens"),
        F.max("ends_sha256").alias("ends_sha256"),
    )


def prefix_trie(spark: SparkSession, conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``conversations`` has ``conv_id`` and ``turns``, a list of structs with ``role`` and
    ``text``; other columns are ignored. Returns ``conv_id`` (the smallest that begins so),
    ``depth`` (turns), ``parent_conv_id`` (that of the node one turn up; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children from here down),
    ``saved_tokens`` and ``ends_sha256``. ``saved_tokens`` are the characters of turns that
    conversations from here down repeat: each node's last text, times all its
    conversations but one. ``ends_sha256`` is the digest of the ids of the conversations
    that end here, ascending and joined by commas.

    A null role or text counts as empty, null turns as none, and a null turn as an empty one. Rows with a null
    ``conv_id`` are left out; repeated ids count as several conversations. No
    conversations give no rows. Turns are compared by 128-bit digests, and a
    conversation's digests must fit in one row (20 bytes a turn).
    """
    base = work_dir(spark, "prefix-trie")
    rows = conversations.where("conv_id is not null").select(_path(F.col("turns")).alias("path"), F.col("conv_id").cast("long").alias("conv_id"))
    # Ids are hashed in order, so equal conversations are gathered, but as blocks of ids and not one by one.
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    blocks = rows.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), ids.alias("ids")
    )
    blocks.write.parquet(f"{base}/sequences")
    sequences = spark.read.schema(SEQUENCES).parquet(f"{base}/sequences")
    sequences.repartitionByRange("path").sortWithinPartitions("path", "block").mapInArrow(_tries(shard_turns), NODES).write.parquet(f"{base}/nodes")
    nodes = spark.read.schema(NODES).parquet(f"{base}/nodes")

    shared = nodes.where("key is not null")
    _merged(shared).write.parquet(f"{base}/merged")
    merged = spark.read.parquet(f"{base}/merged")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # Parents' ids go to the shards first: a shard has few of them, and the root may have any number of children.
    by_shard = shared.select("shard", F.col("key").alias("parent_key")).join(parents, "parent_key")
    inner = nodes.where("key is null")
    below = inner.where("parent_key is not null").drop("parent_conv_id").join(by_shard, ["shard", "parent_key"])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "all_tokens", "own_tokens", "ends_sha256"]
    found = inner.where("parent_key is null").select(columns).union(below.select(columns)).union(merged.join(parents, "parent_key", "left").select(columns))
    return found.select(
        *columns[:6], (F.col("all_tokens") - F.col("own_tokens")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")
    )
