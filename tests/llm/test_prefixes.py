"""The tree of first turns equals one built from all prefixes of all conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from hirelake.llm.prefixes import DoubleArrayTrie, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, n string"


def plainly(conversations):
    """Nodes by all prefixes, from conversations as lists of (role, text)."""
    nodes = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv_id)
    children = {node: [other for other in nodes if other[:-1] == node and other] for node in nodes}
    found = set()
    for node, members in nodes.items():
        below = [other for other in nodes if other[:len(node)] == node]
        ends = ",".join(str(i) for i in members if len(conversations[i]) == len(node))
        found.add((members[0], len(node), nodes[node[:-1]][0] if node else None, len(members), len(children[node]),
                   sum(not children[other] for other in below),
                   sum((len(nodes[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_up(count):
    """Invented turns: most conversations begin alike, many are equal, some end early."""
    random.seed(count)
    start = [("system", "be kind"), ("user", "hé"), ("assistant", "")]
    conversations = {i: [] for i in range(3)}
    for i in range(3, count):
        more = [(random.choice(["user", "assistant"]), random.choice("abé")) for _ in range(random.randrange(6))]
        conversations[i] = start[:random.choice([0, 1, 3, 3])] + more
    return conversations


@pytest.mark.parametrize("shard_turns", [200_000, 40])
def test_nodes_equal_all_prefixes(spark, shard_turns):
    conversations = made_up(150)
    rows = [(i, None if not place else place, role, text or None, "own") for i, turns in conversations.items()
            for place, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA), ids, shard_turns=shard_turns)
    assert {tuple(r) for r in found.collect()} == plainly(conversations)
    assert found.count() == len(plainly(conversations))


def test_no_conversations_and_one_long_one(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(none).count() == 0
    one = spark.range(3000).selectExpr("7L AS conv_id", "id AS turn", "'user' AS role", "repeat('x', 9) AS text")
    found = prefix_tree(one, shard_turns=100)
    assert found.count() == 3001 and found.agg({"n_leaves": "max", "n_convs": "max"}).first() == (1, 1)


def test_every_sequence_is_found_in_the_arrays():
    random = np.random.default_rng(3)
    sequences = [random.integers(1, 300, random.integers(0, 6)) for _ in range(2000)]
    trie = DoubleArrayTrie(sequences)
    prefixes = {tuple(s[:depth].tolist()) for s in sequences for depth in range(len(s) + 1)}
    places = set()
    for sequence in prefixes:
        node = np.array([1])
        for turn in sequence:
            node = trie.step(node, np.array([turn]))
        assert node[0]
        places.add(int(node[0]))
        missing = next(turn for turn in range(1, 400) if (*sequence, turn) not in prefixes)
        assert trie.step(node, np.array([missing]))[0] == 0
    assert len(places) == len(prefixes)
