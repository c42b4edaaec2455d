"""The tree of shared openings against a tree built from tuples."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from equilens.llm import prefix_tree as pt

SCHEMA = "conv_id long, turn long, role string, text string, depth string, leaf int"


def brute_force(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) if below else 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out[members[node][0], len(node)] = (parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return out


def made_up_chats():
    """Made-up turns from few words, so that many conversations share openings."""
    rng = np.random.default_rng(3)
    chats = {int(c): [("user" if i % 2 else "bot", str(rng.choice(["yes", "nö", "", "1 2 x"]))) for i in range(rng.integers(1, 12))] for c in range(-3, 120)}
    chats |= {500 + i: [("user", "again and again")] * 9 for i in range(40)}
    chats[999] = []
    return chats


@pytest.mark.parametrize(("segment", "shard"), [(4096, 1_000_000), (3, 50)])
def test_tree_equals_brute_force(spark, monkeypatch, segment, shard):
    monkeypatch.setattr(pt, "SEGMENT", segment)  # long conversations continue in other shards
    monkeypatch.setattr(pt, "SHARD_ROWS", shard)
    chats = made_up_chats()
    rows = [(c, None if not i else i, role, text or None, "clash", 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "clash", 1)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*chats, 999, None]], "conv_id long")
    got = {(r[0], r[1]): tuple(r[2:]) for r in pt.prefix_tree(turns, ids).collect()}
    assert got == brute_force(chats)


def test_no_conversations_have_no_tree(spark):
    assert pt.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_tell_strangers_apart():
    rng = np.random.default_rng(8)
    keys = rng.integers(-(2**63), 2**63 - 1, (2, 5000))
    table = pt.SlotTable(*keys)
    assert sorted(table.slots(*keys)) == list(range(5000))
    assert (table.slots(keys[0], keys[1] + 1) == -1).all()
