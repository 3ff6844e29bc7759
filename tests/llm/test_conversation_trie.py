"""The prefix trie of conversations against plain loops over all beginnings."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from clinicflow.llm.conversation_trie import prefix_trie, roll_up

TURNS = "conv_id long, turn long, role string, text string, depth string, node long"


def _expected(conversations):
    """All nodes from a dict of turn lists, by comparing every beginning."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, depth == len(turns)))
    nodes = set()
    for start, found in members.items():
        below = [s for s in members if s[: len(start)] == start]
        saved = sum((len(members[s]) - 1) * len(s[-1][1].split()) for s in below if s)
        leaves = sum(not any(len(t) == len(s) + 1 and t[:-1] == s for t in below) for s in below)
        ends = ",".join(str(c) for c, ended in found if ended)
        nodes.add((
            found[0][0], len(start), members[start[:-1]][0][0] if start else None, len(found),
            sum(len(s) == len(start) + 1 for s in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return nodes


@pytest.mark.parametrize("task_nodes", [30, 50_000])
def test_nodes_equal_those_of_plain_loops(spark, task_nodes):
    # Made-up chat turns; few different ones, so that many conversations begin alike.
    rng = random.Random(5)
    words = ["yes", "no thanks", "", "tell  me more"]
    talks = {c: [("user", rng.choice(words)) for _ in range(rng.randint(1, 6))] for c in range(-3, 40)}
    talks |= {c: [("user", "the same")] * 12 for c in range(100, 120)} | {200: [("user", f"turn {i}") for i in range(30)]}
    rows = [(c, turn, role, text, "x", 0) for c, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    # Odd rows: null role, text and turn, a repeated row, a row of no conversation.
    rows += [(300, None, None, None, "x", 0), (300, 1, "user", "yes", "x", 0), (300, 1, "user", "yes", "x", 0), (None, 1, "user", "yes", "x", 0)]
    talks[300] = [("", ""), ("user", "yes"), ("user", "yes")]
    talks[400] = []
    rng.shuffle(rows)
    nodes = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(400,), (300,)], "conv_id long"), task_nodes)
    assert sorted(map(tuple, nodes.collect()), key=str) == sorted(_expected(talks), key=str)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("shape", ["path", "star", "random", "forest"])
def test_sums_over_subtrees(shape):
    rng = random.Random(1)
    parent = {"path": lambda i: i - 1, "star": lambda i: 0, "random": lambda i: rng.randrange(i), "forest": lambda i: rng.randrange(-1, i)}[shape]
    parents = [-1] + [parent(i) for i in range(1, 300)]
    values = np.array([[rng.randint(-5, 9), 1] for _ in parents])
    expected = values.copy()
    for node in range(len(parents) - 1, 0, -1):
        if parents[node] >= 0:
            expected[parents[node]] += expected[node]
    assert (roll_up(parents, values) == expected).all()
