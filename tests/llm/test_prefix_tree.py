"""The tree of conversation beginnings against one built from whole conversations; the turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from leadlake.llm import prefix_tree


def brute(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def _conversations():
    rng = random.Random(4)
    turns = [("user", "a b"), ("user", "a  b"), ("bot", "a b"), ("", ""), ("user", "")]
    out = {0: []}
    for i in range(1, 60):
        shared = out[rng.randrange(i)]
        out[i] = shared[: rng.randint(0, len(shared))] + [rng.choice(turns) for _ in range(rng.randint(0, 4))]
    long = [("user", f"turn {i}") for i in range(300)]
    return out | {100: long, 101: long[:200] + [("bot", "other")] * 90, 102: long, 103: []}


@pytest.mark.parametrize("task_nodes", [50_000, 25])
def test_shared_beginnings(spark, task_nodes):
    conversations = _conversations()
    rows = [
        (c, None if place == 0 else place, role or None, text or None, 1, "x")
        for c, turns in conversations.items() for place, (role, text) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", 1, "x"))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, node string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = prefix_tree.shared_beginnings(frame, ids, task_nodes).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute(conversations)


def test_empty_table_and_turns_that_tie(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_tree.shared_beginnings(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, 1, "user", "a"), (1, 1, "bot", "b"), (2, 1, "bot", "b"), (2, 1, "user", "a"), (3, 1, "user", "a"), (3, 1, "user", "a")]
    got = prefix_tree.shared_beginnings(spark.createDataFrame(rows, schema)).collect()
    assert max(r.n_convs for r in got if r.depth == 2) == 2
    assert sorted(r.n_convs for r in got if r.depth == 0) == [3]


def test_forest_totals():
    rng = np.random.default_rng(3)
    for n in (1, 2, 50, 400):
        parent = np.array([-1 if i == 0 or rng.random() < 0.05 else rng.integers(max(0, i - 3), i) for i in range(n)])
        values = rng.integers(0, 9, (n, 2))
        expected, weight = values.copy(), np.ones(n, np.int64)
        for i in range(n - 1, 0, -1):
            if parent[i] >= 0:
                expected[parent[i]] += expected[i]
                weight[parent[i]] += weight[i]
        assert (prefix_tree.forest_totals(parent, weight, values) == expected).all()
