"""The conversation trie against a direct construction, on invented chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from skillstat.llm.prefix_trie import prefix_trie

TURN_TYPE = "conv_id long, turn int, role string, text string, depth int"


def direct_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, some in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(some) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    return sorted((min(some), len(node), min(members[node[:-1]]) if node else None, len(some), children[node],
                   leaves[node], saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, some in members.items())


def found(spark, conversations, **options) -> list[tuple]:
    rows = [(conv_id, turn, role, text, 1) for conv_id, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, TURN_TYPE), members, **options).collect()))


@pytest.mark.parametrize("shard_size", [1, 3, 1024])
def test_trie_equals_direct_construction(spark, shard_size):
    # Few different turns, so that beginnings, whole conversations and ends repeat, also across shards.
    rng = random.Random(shard_size)
    turns = [("user", "é"), ("user", "b"), ("assistant", "b"), ("assistant", "")]
    conversations = {i: rng.choices(turns, (6, 2, 1, 1), k=rng.choice([0, 1, 2, 3, 3, 8])) for i in range(120)}
    conversations |= {i: [turns[0]] * 3 for i in range(200, 260)}
    conversations[300] = [("user", str(i)) for i in range(500)]
    assert found(spark, conversations, shard_size=shard_size) == direct_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None, 0), (1, 2, "user", "b", 0), (1, 2, "user", "a", 0), (2, 5, "", "", 0),
            (3, 0, "user", "a", 0), (3, 0, "user", "a", 0), (None, 1, "user", "a", 0)]
    got = sorted((r.depth, r.conv_id, r.n_convs) for r in prefix_trie(spark.createDataFrame(rows, TURN_TYPE)).collect())
    # A null turn comes first and equals an empty one; repeated turns count twice; rows without an id are left out.
    assert got == [(0, 1, 3), (1, 1, 2), (1, 3, 1), (2, 1, 1), (2, 3, 1), (3, 1, 1)]


def test_no_conversation_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURN_TYPE)).count() == 0
