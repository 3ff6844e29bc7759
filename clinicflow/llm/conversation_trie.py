"""Prefix trie of conversations, with totals per subtree by centroid decomposition.

Conversations that begin with the same turns share nodes.  A node is known by its smallest
conversation and its depth, and the edges are kept as a table of parents.  Totals of subtrees
are found without walking the trie level by level, whatever its depth:

1. A component that is too large for a task is split at its centroid, a node whose subtree
   holds half of it or more while none of its children's does.  The subtree's total is added
   to all nodes on the path from there to the component's top.  What remains above, and the
   subtree of each child, are components of their own.
2. Small components are dealt to tasks, which go on in the same way down to single nodes.

Each split at least halves a component, so their number of rounds is logarithmic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import checkpointed
from clinicflow.llm.ordered_runs import with_running

#: Nodes of a component that one task works on.
TASK_NODES = 50_000

WORD = r"[^\x20\x09-\x0D]+"

_NODE = ["conv_id", "depth"]
_VALUES = ["n_leaves", "saved_tokens"]


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node that each conversation reaches at each depth: conv_id, depth, node, n_words.

    node is the smallest conversation that begins with the same turns.  Equal beginnings are
    recognised by 128 bits that combine a hash of each turn and its place.
    """
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(F.lit(1), *content).alias("a"),
        F.xxhash64(F.lit(2), *content).alias("b"),
        F.regexp_count(content[1], F.lit(WORD)).cast("long").alias("n_words"),
    )
    numbered = with_running(hashed, ["conv_id"], ["turn", "a", "b"])
    placed = numbered.select(
        "conv_id", F.col("place").alias("depth"), F.xxhash64("place", "a").alias("a"), F.xxhash64("b", "place").alias("b"), "n_words"
    )
    starts = with_running(placed, ["conv_id"], ["depth"], ["a", "b"]).drop("place")
    shared = starts.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("node"))
    below = starts.join(shared, ["depth", "a", "b"]).select("conv_id", "depth", "node", "n_words")
    first = conversations.agg(F.min("conv_id").alias("node"))
    roots = conversations.crossJoin(F.broadcast(first)).select("conv_id", F.lit(0).cast("long").alias("depth"), "node", F.lit(0).cast("long").alias("n_words"))
    return checkpointed(below.unionByName(roots))


def _ends(paths: DataFrame, lengths: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at a node, joined by commas.

    The ids of a node can be many.  Each task joins the ones it has, and the parts are fed to the
    hash one by one.
    """
    last = lengths.select("conv_id", F.col("length").alias("depth"))
    ends = paths.join(last, _NODE).select("node", "depth", "conv_id")

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for node, rows in groupby(zip(*(column.to_pylist() for column in batch.columns), strict=True), key=itemgetter(0, 1)):
                ids = [conv_id for _, _, conv_id in rows]
                parts.append((*node, ids[0], ",".join(map(str, ids)).encode()))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts, strict=True)], ["node", "depth", "first", "ids"])

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *found, _, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if found == node:
                    state.update(b"," + ids)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = found, hashlib.sha256(ids)
            yield from _digests(done)
        yield from _digests([(*node, state.hexdigest())] if node else [])

    order = ["node", "depth", "conv_id"]
    parts = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(joined, "node long, depth long, first long, ids binary")
    dealt = parts.repartition("node", "depth").sortWithinPartitions("node", "depth", "first")
    return dealt.mapInArrow(hashed, "conv_id long, depth long, ends_sha256 string")


def _digests(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], [*_NODE, "ends_sha256"])


def roll_up(parents: Sequence[int], values: np.ndarray) -> np.ndarray:
    """Sums of values over the subtree of each node of a forest, by centroid decomposition.

    parents holds the position of each node's parent, -1 for tops, and parents come first.
    """
    size = np.ones(len(parents), "int64")
    children: list[list[int]] = [[] for _ in parents]
    total = values.copy()
    for node in range(len(parents) - 1, -1, -1):
        if parents[node] >= 0:
            children[parents[node]].append(node)
            size[parents[node]] += size[node]
    sums, removed = np.zeros_like(values), np.zeros(len(parents), bool)
    size, tops = size.tolist(), [node for node, parent in enumerate(parents) if parent < 0]
    while tops:
        top = centroid = tops.pop()
        half = size[top] / 2
        while (heavy := next((c for c in children[centroid] if not removed[c] and size[c] >= half), None)) is not None:
            centroid = heavy
        below, stack = values[centroid].copy(), [c for c in children[centroid] if not removed[c]]
        tops += stack
        while stack:
            node = stack.pop()
            below += values[node]
            stack += [c for c in children[node] if not removed[c]]
        removed[centroid] = True
        sums[centroid] += below
        node = centroid
        while node != top:
            node = parents[node]
            sums[node] += below
            size[node] -= size[centroid]
        if centroid != top:
            tops.append(top)
    return sums


def _split_large(nodes: DataFrame, paths: DataFrame, task_nodes: int) -> tuple[DataFrame, list[DataFrame]]:
    """Split components until each has task_nodes nodes at most; finished nodes are returned apart.

    nodes has conv_id, depth, parent, top and top_depth (the component), size (nodes of the subtree
    within the component), the own values, and sums gathered so far.
    """
    done = []
    on_path = paths.select(F.col("conv_id").alias("via"), F.col("depth").alias("at"), "node", F.col("parent").alias("above"))
    while True:
        is_top = "conv_id = top and depth = top_depth"
        large = nodes.where(is_top).where(F.col("size") > task_nodes).select("top", "top_depth", F.col("size").alias("whole"))
        # One row at most for every task_nodes nodes.
        large = checkpointed(large)
        if large.isEmpty():
            return nodes, done
        component = ["top", "top_depth"]
        centroids = checkpointed(
            nodes.join(F.broadcast(large), component)
            .where("size * 2 >= whole")
            .groupBy(*component)
            .agg(F.max(F.struct("depth", "conv_id", "size")).alias("c"))
            .select(*component, F.col("c.conv_id").alias("c_id"), F.col("c.depth").alias("c_depth"), F.col("c.size").alias("c_size"))
        )
        # A node lies below the centroid if its conversation passes through it.
        next_turn = on_path.select("via", "at", F.col("node").alias("child"), "above")
        held = nodes.join(F.broadcast(centroids), component, "left")
        reached = held.join(next_turn, (F.col("conv_id") == F.col("via")) & (F.col("c_depth") + 1 == F.col("at")), "left")
        is_centroid = F.coalesce((F.col("conv_id") == F.col("c_id")) & (F.col("depth") == F.col("c_depth")), F.lit(False))
        is_below = F.coalesce((F.col("above") == F.col("c_id")) & (F.col("depth") > F.col("c_depth")), F.lit(False))
        labelled = checkpointed(reached.withColumns({"is_centroid": is_centroid, "is_below": is_below}))
        totals = (
            labelled.where("is_centroid or is_below")
            .groupBy("c_id", "c_depth")
            .agg(*[F.sum(v).alias(f"total_{v}") for v in _VALUES])
        )
        found = checkpointed(centroids.join(totals, ["c_id", "c_depth"]))
        upward = on_path.join(F.broadcast(found), (F.col("via") == F.col("c_id")) & F.col("at").between(F.col("top_depth"), F.col("c_depth") - 1))
        gains = upward.select(
            F.col("node").alias("conv_id"), F.col("at").alias("depth"), F.col("c_size").alias("less"), *[F.col(f"total_{v}").alias(f"gain_{v}") for v in _VALUES]
        )
        kept = labelled.where("not is_centroid").join(gains, _NODE, "left")
        own = labelled.where("is_centroid").join(F.broadcast(found.drop(*component, "c_size")), ["c_id", "c_depth"])
        done.append(own.select(*_NODE, *[(F.col(f"sum_{v}") + F.col(f"total_{v}")).alias(v) for v in _VALUES]))
        nodes = checkpointed(
            kept.select(
                *_NODE,
                "parent",
                F.when(F.col("is_below"), F.col("child")).otherwise(F.col("top")).alias("top"),
                F.when(F.col("is_below"), F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
                (F.col("size") - F.coalesce("less", F.lit(0))).alias("size"),
                *_VALUES,
                *[(F.col(f"sum_{v}") + F.coalesce(f"gain_{v}", F.lit(0))).alias(f"sum_{v}") for v in _VALUES],
            )
        )


def _sum_components(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Subtree sums of the nodes of whole components."""
    rows = rows.sort_values(["depth", "conv_id"], ignore_index=True)
    numbers = {node: i for i, node in enumerate(zip(rows["conv_id"], rows["depth"], strict=True))}
    tops = (rows["conv_id"] == rows["top"]) & (rows["depth"] == rows["top_depth"])
    parents = [
        -1 if top else numbers[parent, depth - 1] for top, parent, depth in zip(tops, rows["parent"], rows["depth"], strict=True)
    ]
    sums = roll_up(parents, rows[_VALUES].to_numpy("int64")) + rows[[f"sum_{v}" for v in _VALUES]].to_numpy("int64")
    return rows[_NODE].assign(n_leaves=sums[:, 0], saved_tokens=sums[:, 1])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row per node of the trie of all conversations.

    turns has conv_id, turn, role and text.  Turns are ordered by turn, nulls first, equal ones by a
    hash of their content; null roles and texts are empty; repeated rows stay.  conversations may
    name further ones, which have no turns.  Rows without a conv_id belong to none.

    Returns conv_id (the smallest that begins with the node's turns), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens and ends_sha256.  saved_tokens are the words that
    need not be stored again, over the subtree.  Without conversations there is no node.
    """
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    everyone = checkpointed(known.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct())
    reached = _paths(turns, everyone)
    above = reached.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    paths = checkpointed(reached.join(above, _NODE, "left"))

    own = F.when(F.col("conv_id") == F.col("node"), F.col("depth"))
    lengths = checkpointed(paths.groupBy("conv_id").agg(F.max("depth").alias("length"), F.min(own).alias("first_own")))
    # Nodes from here on that only this conversation accounts for.
    remaining = F.greatest(F.lit(0), F.col("length") + 1 - F.greatest("depth", "first_own"))
    counted = (
        paths.join(lengths, "conv_id")
        .groupBy(F.col("node").alias("conv_id"), "depth")
        .agg(
            F.count("*").alias("n_convs"),
            F.sum(F.when(F.col("first_own").isNotNull(), remaining).otherwise(0)).alias("size"),
            F.max("n_words").alias("n_words"),
            F.max("parent").alias("parent"),
        )
    )
    children = paths.where("conv_id = node and depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = checkpointed(counted.join(children, _NODE, "left").fillna(0, "n_children"))

    root = everyone.agg(F.min("conv_id").alias("top"))
    whole = nodes.crossJoin(F.broadcast(root)).select(
        *_NODE,
        "parent",
        "top",
        F.lit(0).cast("long").alias("top_depth"),
        "size",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"),
        *[F.lit(0).cast("long").alias(f"sum_{v}") for v in _VALUES],
    )
    small, done = _split_large(whole, paths, task_nodes)
    tasks = nodes.count() // task_nodes + 1
    schema = "conv_id long, depth long, n_leaves long, saved_tokens long"
    sums = small.groupBy(F.pmod(F.xxhash64("top", "top_depth"), F.lit(tasks)).alias("task")).applyInPandas(_sum_components, schema)
    for part in done:
        sums = sums.unionByName(part)
    ends = _ends(paths, lengths)
    return (
        nodes.join(sums, _NODE)
        .join(ends, _NODE, "left")
        .select(
            *_NODE,
            F.col("parent").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            *_VALUES,
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
