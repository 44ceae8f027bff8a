"""The tree of all conversation beginnings, and totals over its subtrees.

Each distinct sequence of first turns is a node; the root is the beginning without turns. What
conversations share is thus stored, and counted, once.

Subtree totals are rolled up by centroid decomposition. Every part of the tree is split at its
centroid, a node that leaves no piece of more than half the part's weight. What lies at or below the
centroid is added up and counts for all nodes on the way from there to the part's top; then the
pieces are split in the same way. So the number of steps grows with the logarithm of the tree's
size, however long a conversation or popular a beginning is. A node weighs as many
conversations as pass through it, because the weight below a node then follows from the lengths of
its conversations, without a rollup of its own.

Parts with many nodes are split by joins of whole tables. The others are finished in tasks that
take a bounded number of nodes each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.tables import saved
from leadlake.llm.texts import WORD, block_of
from leadlake.operators.ranges import stored_in_ranges


class PrefixTree(NamedTuple):
    """``nodes``: node, parent, conv_id, depth, parent_conv_id, n_convs, n_children, n_words, weight.

    A node's ``conv_id`` is its smallest member: its turns are the first ``depth`` turns of that
    conversation. ``n_words`` counts the words of its last turn.

    ``paths``: conv_id, depth, node, parent, is_last for every conversation and each of its beginnings.
    """

    nodes: DataFrame
    paths: DataFrame


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation with two hashes of its turns and of those before the last.

    A conversation may hold a large share of all turns, so turns are put in order within ranges, and each
    range takes over what the ranges before it add up to.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("h1"),
        F.xxhash64(text, F.lit(1), role).alias("h2"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
    )
    order = ["turn", "h1", "h2"]
    ranged = stored_in_ranges(rows, ["conv_id", *order], "turn-ranges")
    part = ["conv_id", "range"]
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*part).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)

    counts = ranged.groupBy(*part).agg(F.count("*").alias("n"))
    n_before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    counts = counts.select(*part, n_before.alias("n_before"), F.sum("n").over(whole).alias("n_turns"))
    placed = ranged.withColumn("place", F.row_number().over(within)).join(counts, part)
    depth = F.col("n_before") + F.col("place")
    # A turn's hashes depend on its place, so combining them in any order tells sequences apart.
    placed = placed.select(*part, *order, "n_words", "n_turns", depth.alias("depth"))
    placed = placed.withColumns({"t1": F.xxhash64("depth", "h1", "h2"), "t2": F.xxhash64("h2", "depth", "h1")})
    sums = placed.groupBy(*part).agg(F.bit_xor("t1").alias("s1"), F.bit_xor("t2").alias("s2"))
    before = [F.coalesce(F.bit_xor(s).over(earlier), F.lit(0)).alias(f"before_{s}") for s in ("s1", "s2")]
    placed = placed.join(sums.select(*part, *before), part)
    hashes = {f"p{i}": F.bit_xor(f"t{i}").over(so_far).bitwiseXOR(F.col(f"before_s{i}")) for i in (1, 2)}
    placed = placed.withColumns(hashes)
    parents = [F.col(f"p{i}").bitwiseXOR(F.col(f"t{i}")).alias(f"q{i}") for i in (1, 2)]
    started = placed.select("conv_id", "depth", "n_turns", "n_words", "p1", "p2", *parents)

    lengths = counts.groupBy("conv_id").agg(F.first("n_turns").alias("n_turns"))
    every = conversations.filter("conv_id IS NOT NULL").select("conv_id").union(lengths.select("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    empty = every.join(lengths, "conv_id", "left").select(
        "conv_id", zero, F.coalesce("n_turns", zero), zero, zero, zero, F.lit(None), F.lit(None)
    )
    return started.union(empty)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of the conversations' beginnings.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are taken by ``turn``, null first; turns
    that tie are put in an order that depends on their content only, and repeated rows are turns each. A null
    role or text is empty. Turns without a conv_id are left out. ``conversations`` names conversations by
    conv_id that may have no turns; they are members of the root. Without any conversation there are no nodes.
    """
    known = turns.select("conv_id") if conversations is None else conversations
    beginnings = saved(_beginnings(turns, known), "beginnings")
    keys = ["depth", "p1", "p2"]
    below = F.sum(F.col("n_turns") - F.col("depth") + 1)
    nodes = beginnings.groupBy(*keys, "q1", "q2").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_words").alias("n_words"), below.alias("weight")
    )
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = nodes.join(parents, ["depth", "q1", "q2"], "left")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = saved(nodes, "tree")
    paths = beginnings.join(nodes.select(*keys, "node", "parent"), keys)
    is_last = (F.col("depth") == F.col("n_turns")).alias("is_last")
    return PrefixTree(
        nodes.select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_words", "weight"),
        saved(paths.select("conv_id", "depth", "node", "parent", is_last), "paths"),
    )


def forest_totals(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node of a forest, the sum of the rows of ``values`` over its subtree.

    ``parent`` is a place in the arrays, or -1 for a top. ``weight`` is that of the whole subtree.
    """
    parent, weight, totals = parent.copy(), weight.copy(), np.zeros_like(values)
    nodes = np.arange(len(parent))
    live = np.ones(len(parent), bool)

    def tops() -> np.ndarray:
        top = np.where(parent < 0, nodes, parent)
        while (top[top] != top).any():
            top = top[top]
        return top

    top = tops()
    while live.any():
        half = np.flatnonzero(live & (2 * weight >= weight[top]))
        half = half[np.lexsort((weight[half], top[half]))]
        centroid = half[np.flatnonzero(np.diff(top[half], prepend=-1))]
        gone = np.zeros(len(parent), bool)
        gone[centroid] = True
        live[centroid] = False
        children = np.flatnonzero(live & (parent >= 0) & gone[parent])
        above, held_by = parent[centroid], parent[children]
        parent[children] = parent[centroid] = -1
        top = tops()
        # What the centroids' children hold is what lies at or below the centroids, but for these themselves.
        in_part = np.zeros_like(values)
        np.add.at(in_part, top[live], values[live])
        sums = values.copy()
        np.add.at(sums, held_by, in_part[children])
        totals[centroid] += sums[centroid]
        while (up := above >= 0).any():
            centroid, above = centroid[up], above[up]
            totals[above] += sums[centroid]
            weight[above] -= weight[centroid]
            above = parent[above]
    return totals


def _split(parts: DataFrame, paths: DataFrame, values: list[str], task_nodes: int) -> tuple[DataFrame, DataFrame] | None:
    """Split every part of more than ``task_nodes`` nodes at its centroid; null if there is none.

    Returns the pieces, and what nodes on the centroids' ways to the tops gain.
    """
    sizes = parts.groupBy("top", "top_depth").agg(F.count("*").alias("n"), F.max("weight").alias("whole"))
    sizes = sizes.filter(F.col("n") > task_nodes)
    heavy = parts.join(sizes.select("top", "whole"), "top").filter("2 * weight >= whole")
    least = F.max_by(F.struct("node", "depth", "conv_id", "weight"), F.struct(-F.col("weight"), "depth", "node"))
    centroids = saved(heavy.groupBy("top", "top_depth").agg(least.alias("c")), "centroids")
    if centroids.isEmpty():
        return None
    # A node below the centroid passes through it and one of its children, the top of the node's new part.
    step = paths.select("conv_id", F.col("depth").alias("step"), F.col("node").alias("child"), F.col("parent").alias("passed"))
    rows = parts.join(centroids.select("top", "c"), "top", "left")
    rows = rows.withColumn("step", F.when(F.col("depth") > F.col("c.depth"), F.col("c.depth") + 1))
    rows = rows.join(step, ["conv_id", "step"], "left")
    is_below = F.coalesce(F.col("passed") == F.col("c.node"), F.lit(False))
    is_centroid = F.coalesce(F.col("node") == F.col("c.node"), F.lit(False))
    rows = saved(rows.withColumns({"is_below": is_below, "is_centroid": is_centroid}).drop("passed"), "split")

    sums = rows.filter("is_below OR is_centroid").groupBy("top").agg(*[F.sum(v).alias(v) for v in values])
    ways = centroids.join(sums, "top").select("top_depth", F.col("c.conv_id"), F.col("c.depth").alias("last"), F.col("c.weight").alias("lost"), *values)
    ways = ways.join(paths, "conv_id").filter("depth BETWEEN top_depth AND last")
    gains = saved(ways.select("node", "lost", *values), "gains")

    pieces = rows.filter("NOT is_centroid").join(gains.select("node", "lost"), "node", "left")
    pieces = pieces.select(
        "node", "parent", "conv_id", "depth", *values,
        (F.col("weight") - F.coalesce("lost", F.lit(0))).alias("weight"),
        F.when(F.col("is_below"), F.col("child")).otherwise(F.col("top")).alias("top"),
        F.when(F.col("is_below"), F.col("step")).otherwise(F.col("top_depth")).alias("top_depth"),
    )
    return saved(pieces, "parts"), gains.select("node", *values)


def subtree_totals(tree: PrefixTree, nodes: DataFrame, values: list[str], task_nodes: int = 50_000) -> DataFrame:
    """The sum of each of the long columns ``values`` over every node's subtree, the node included.

    ``nodes`` are the tree's nodes with these columns added. Returns node and the sums. A task takes
    about ``task_nodes`` nodes.
    """
    root = nodes.filter("depth = 0").select("node").first()
    top = [F.lit(root and root["node"]).cast("long").alias("top"), F.lit(0).cast("long").alias("top_depth")]
    parts = saved(nodes.select("node", "parent", "conv_id", "depth", "weight", *values, *top), "parts")
    gained = []
    while (split := _split(parts, tree.paths, values, task_nodes)) is not None:
        parts = split[0]
        gained.append(split[1])

    def finish(table: pa.Table) -> pa.Table:
        node, parent = table["node"].to_numpy(), table["parent"].fill_null(-1).to_numpy()
        order = np.argsort(node)
        place = order[np.minimum(np.searchsorted(node, parent, sorter=order), len(node) - 1)]
        # A top's parent belongs to another part.
        place = np.where(node == table["top"].to_numpy(), -1, place)
        sums = forest_totals(place, table["weight"].to_numpy(), np.stack([table[v].to_numpy() for v in values], axis=1))
        return pa.table([table["node"], *sums.T], ["node", *values])

    n_tasks = max(1, parts.count() // task_nodes)
    schema = ", ".join(f"{c} long" for c in ["node", *values])
    columns = parts.select(block_of(n_tasks, "top").alias("task"), "node", "parent", "top", "weight", *values)
    rest = columns.groupBy("task").applyInArrow(finish, schema)
    return reduce(DataFrame.union, gained, rest).groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def member_digests(members: DataFrame) -> DataFrame:
    """The SHA-256 of each node's conv_ids, ascending and joined by commas: node, sha256.

    The ids of a node are read one after the other, so that a node may have any number of them.
    """
    rows = members.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha = None, None
        for batch in batches:
            nodes, digests = [], []
            node = batch.column("node").to_numpy()
            ids = batch.column("conv_id").cast(pa.string()).to_pylist()
            first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])[: len(node)]).tolist()
            for start, end in zip(first, [*first[1:], len(node)], strict=True):
                joined = ",".join(ids[start:end]).encode()
                if node[start] == last:
                    sha.update(b"," + joined)
                    continue
                if sha:
                    nodes.append(last)
                    digests.append(sha.hexdigest())
                last, sha = node[start], hashlib.sha256(joined)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())], ["node", "sha256"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.int64()), pa.array([sha.hexdigest()])], ["node", "sha256"])

    return rows.mapInArrow(digest, "node long, sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = 50_000) -> DataFrame:
    """What sharing beginnings saves: one row per node of the tree, see :func:`prefix_tree`.

    conv_id, depth, parent_conv_id, n_convs, n_children; n_leaves, the childless nodes in its subtree; saved_tokens,
    the words that its subtree's nodes would store again for every further member; and ends_sha256, a digest of
    the conversations that end at the node.
    """
    tree = prefix_tree(turns, conversations)
    again = (F.col("n_convs") - 1) * F.col("n_words")
    nodes = tree.nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": again})
    totals = subtree_totals(tree, nodes, ["n_leaves", "saved_tokens"], task_nodes)
    ends = member_digests(tree.paths.filter("is_last"))
    rows = tree.nodes.join(totals, "node").join(ends, "node", "left")
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
