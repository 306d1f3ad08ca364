"""The tree of conversation prefixes, against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from loanworks.llm.prefix_trie import pack_trie, prefix_trie

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, path string, depth string"


def made_up_conversations(seed: int, n: int) -> list[tuple]:
    """Random conversations over few turns, so that many begin alike; made up for the test."""
    r = random.Random(seed)
    said = [("user", "hello"), ("user", "héllo 😀"), ("bot", "hello"), ("bot", ""), (None, None), ("us", "erhello"), ("bot", "x" * 300)]
    rows = [(r.randrange(10**6), r.choices(said, k=r.choice([0, 1, 2, 3, 5, 9]))) for _ in range(n)]
    rows += [(10**7 + i, [said[0], said[2], said[1]]) for i in range(n // 2)]
    rows += [(5, None), (6, [said[1]] * 200), (None, [said[0]]), (7, [said[1]] * 199)]
    return [(c, t, "x", None) for c, t in rows]


def brute_force(rows: list[tuple]) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns, *_ in rows:
        if conv is None:
            continue
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return Counter(
        (
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path], leaves[path], saved[path],
            hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest(),
        )
        for path, convs in members.items()
    )


@pytest.mark.parametrize(("shard_turns", "seed"), [(200_000, 1), (40, 2), (1, 3), (7, 4)])
def test_nodes_match_a_dictionary_of_prefixes(spark, shard_turns, seed):
    rows = made_up_conversations(seed, 150)
    table = spark.createDataFrame(rows, CONVERSATIONS).repartition(5)
    assert Counter(map(tuple, prefix_trie(spark, table, shard_turns).collect())) == brute_force(rows)


def test_few_and_no_conversations(spark):
    assert prefix_trie(spark, spark.createDataFrame([], CONVERSATIONS)).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie(spark, spark.createDataFrame([(3, [], None, None)], CONVERSATIONS)).collect()] == [(3, 0, None, 1, 0, 1, 0)]


def test_packed_arrays_hold_exactly_the_sequences():
    r = random.Random(4)
    sequences = sorted({tuple(r.choices(range(50), k=r.randint(0, 4))) for _ in range(3_000)}, key=lambda s: (*s, 99))
    base, check = pack_trie([list(s) for s in sequences])
    reached = set()
    for sequence in sequences:
        slot = 0
        for turn in sequence:
            slot, parent = base[slot] + turn, slot
            assert check[slot] == parent
            reached.add(slot)
    assert len(reached) == len({s[:d] for s in sequences for d in range(1, len(s) + 1)}) == sum(c >= 0 for c in check)
    assert len(check) < 2 * len(reached)
