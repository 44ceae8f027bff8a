"""Approximate nearest neighbours by inner product: a neighbour graph and greedy search in it.

Vectors are dealt into shards of bounded size by a hash of their ids, and every shard has a graph of
its own. NN-descent improves a random graph in rounds: a Spark join gathers the neighbours of
each node's neighbours, and the best of them become its new neighbours. A search starts at a few
nodes of every shard and always goes on from the best nodes found so far. The best finds of all
shards together are the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.tables import saved

SHARD_ROWS = 4096
QUERY_ROWS = 512
GROUPS_IN_TASK = 32
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows whose vector is neither null, empty nor zero and has finite components."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & ~broken & some)


def _pack(key: str):
    """A function that packs the ids and vectors of a group into one row."""

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        values = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return pa.table(
            {
                key: rows[key].slice(0, 1),
                "ids": pa.array([rows["vec_id"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
                "vectors": pa.array([values.tobytes()], pa.binary()),
            }
        )

    return pack


def _matrix(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)


def _products(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of rows ``i`` of ``left`` with rows ``j`` of ``right``, a piece at a time so that it stays in the cache."""
    scores = np.empty(len(i))
    for start in range(0, len(i), 4096):
        piece = slice(start, start + 4096)
        np.einsum("ij,ij->i", left[i[piece]], right[j[piece]], out=scores[piece])
    return scores


def _best_links(vectors: np.ndarray, node: np.ndarray, other: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the given links, the ``degree`` with the largest inner products for each node."""
    n = len(vectors)
    linked = np.zeros((n, n), bool)
    linked[node, other] = True
    np.fill_diagonal(linked, False)
    degree, nodes, others = min(degree, n), [], []
    for start in range(0, n, 512):
        some = linked[start : start + 512]
        scores = np.where(some, vectors[start : start + 512] @ vectors.T, -np.inf)
        best = np.argpartition(-scores, degree - 1, axis=1)[:, :degree]
        row, place = np.nonzero(np.take_along_axis(some, best, axis=1))
        nodes.append(row + start)
        others.append(best[row, place])
    return np.concatenate(nodes), np.concatenate(others)


def neighbour_graph(shards: DataFrame, degree: int = 16, settled: float = 0.02, seed: int = 0) -> DataFrame:
    """Links (shard, node, near) of each vector to its nearest ones found, by place within the shard.

    Rounds end when fewer than ``settled`` of all links are new.
    """
    links_schema = "shard int, node int, near array<int>, fresh int"

    def table(shard: int, node: np.ndarray, near: np.ndarray, n: int, old: np.ndarray) -> pa.Table:
        ends = np.searchsorted(node, np.arange(n + 1)).astype(np.int32)
        fresh = np.bincount(node, ~np.isin(node * n + near, old), n).astype(np.int32)
        return pa.table(
            {
                "shard": pa.array(np.full(n, shard, np.int32)),
                "node": pa.array(np.arange(n, dtype=np.int32)),
                "near": pa.ListArray.from_arrays(pa.array(ends), pa.array(near.astype(np.int32))),
                "fresh": pa.array(fresh),
            }
        )

    def begin(rows: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        ids, vectors = _matrix(row)
        random = np.random.default_rng([seed, row["shard"]])
        node = np.repeat(np.arange(len(ids)), degree)
        node, near = _best_links(vectors, node, random.integers(0, len(ids), len(node)), degree)
        return table(row["shard"], node, near, len(ids), np.zeros(0, np.int64))

    def improve(found: pa.Table, rows: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        ids, vectors = _matrix(row)
        lists = found["near"].combine_chunks()
        node = np.repeat(found["node"].to_numpy(), np.diff(lists.offsets.to_numpy()))
        near = lists.flatten().to_numpy()
        own = np.repeat(found["own"].to_numpy(), np.diff(lists.offsets.to_numpy()))
        old = node[own].astype(np.int64) * len(ids) + near[own]
        node, near = _best_links(vectors, node, near, degree)
        return table(row["shard"], node, near, len(ids), old)

    graph = saved(shards.groupBy("shard").applyInArrow(begin, links_schema), "graph")
    while True:
        links = graph.select("shard", "node", F.explode("near").alias("near"))
        both = links.union(links.select("shard", F.col("near").alias("node"), F.col("node").alias("near"))).distinct()
        lists = both.groupBy("shard", "node").agg(F.collect_list("near").alias("near"))
        lists = lists.select("shard", F.col("node").alias("middle"), F.col("near").alias("far"))
        further = both.withColumnRenamed("near", "middle").join(lists, ["shard", "middle"])
        further = further.select("shard", "node", F.col("far").alias("near"), F.lit(False).alias("own"))
        found = further.union(graph.select("shard", "node", "near", F.lit(True)))
        graph = found.groupBy("shard").cogroup(shards.groupBy("shard")).applyInArrow(improve, links_schema)
        graph = saved(graph, "graph")
        state = graph.agg(F.sum("fresh").alias("fresh"), F.sum(F.size("near")).alias("all")).first()
        if (state["fresh"] or 0) <= settled * (state["all"] or 0):
            return graph.select("shard", "node", "near")


def greedy_search(
    vectors: np.ndarray, ends: np.ndarray, near: np.ndarray, queries: np.ndarray, width: int,
    entries: int = 1024, step: int = 16, seed: int = 0,
) -> np.ndarray:
    """The ``width`` best nodes found for each query, in any order.

    The neighbours of node ``i`` are ``near[ends[i] : ends[i + 1]]``. A search begins at the best of ``entries`` random
    nodes. Each step goes on from the ``step`` best nodes of every query that it has not yet gone on from, until all of
    the ``width`` best are used.
    """
    n, n_queries = len(vectors), len(queries)
    width = min(width, n)
    rows = np.arange(n_queries)[:, None]
    entry = np.random.default_rng(seed).permutation(n)[: max(width, entries)]
    scores = queries @ vectors[entry].T
    best = np.argpartition(-scores, width - 1, axis=1)[:, :width]
    pool, scores = entry[best], scores[rows, best]
    waiting = np.ones(pool.shape, bool)
    seen = np.zeros((n_queries, n), bool)
    seen[:, entry] = True
    last = np.zeros((n_queries, n), np.int32)
    while waiting.any():
        chosen = np.argpartition(np.where(waiting, -scores, np.inf), min(step, width) - 1, axis=1)[:, :step]
        query, place = np.nonzero(waiting[rows, chosen])
        nodes = pool[query, chosen[query, place]]
        waiting[rows, chosen] = False
        counts = ends[nodes + 1] - ends[nodes]
        before = np.cumsum(counts) - counts
        new = near[np.repeat(ends[nodes] - before, counts) + np.arange(counts.sum())]
        query = np.repeat(query, counts)
        unseen = ~seen[query, new]
        query, new = query[unseen], new[unseen]
        # Of a node reached from several others, one is kept.
        number = np.arange(len(new), dtype=np.int32)
        last[query, new] = number
        once = last[query, new] == number
        query, new = query[once], new[once]
        seen[query, new] = True
        found = _products(queries, query, vectors, new)
        better = found > scores.min(axis=1)[query]
        query, new, found = query[better], new[better], found[better]
        if not len(new):
            continue
        place = width + np.arange(len(query)) - np.searchsorted(query, query)
        more = ((0, 0), (0, int(place.max()) + 1 - width))
        pool, waiting = np.pad(pool, more), np.pad(waiting, more)
        scores = np.pad(scores, more, constant_values=-np.inf)
        pool[query, place], scores[query, place], waiting[query, place] = new, found, True
        best = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        pool, scores, waiting = pool[rows, best], scores[rows, best], waiting[rows, best]
    return pool


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, width: int = 320) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest vectors found for every query.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; a query is not its own neighbour. The score
    is the inner product in double precision, and ties go to the smaller vec_id. Vectors that are null, empty or
    zero, or that have a null or non-finite component, take no part; the others must have one length. ``width``
    is how many nodes a search keeps in sight in a single shard: more find more. Of several shards each holds
    fewer of the nearest vectors, so that fewer nodes are kept in sight there, but at least a quarter.
    """
    usable = usable_vectors(vectors)
    n_shards = max(1, -(-usable.count() // SHARD_ROWS))
    width = max(k + 1, -(-width // min(4, n_shards)))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    packed = "ids binary, vectors binary"
    shards = usable.withColumn("shard", shard).groupBy("shard").applyInArrow(_pack("shard"), f"shard int, {packed}")
    shards = saved(shards, "shards")
    graph = neighbour_graph(shards)
    links = graph.select("shard", "node", F.explode("near").alias("near"))
    both = links.union(links.select("shard", "near", "node")).distinct()
    whole = both.groupBy("shard").agg(F.collect_list(F.struct("node", "near")).alias("links"))
    index = saved(shards.join(whole, "shard", "left"), "index")

    queries = usable.filter(is_query)
    n_groups = max(1, -(-queries.count() // QUERY_ROWS))
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_groups)).cast("int")
    queries = queries.withColumn("part", group).groupBy("part").applyInArrow(_pack("part"), f"part int, {packed}")
    # A task searches one shard for a bounded number of query groups, so that it prepares the shard's graph once for them.
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard")
    asked = saved(queries, "queries").select(every_shard, F.floor(F.col("part") / GROUPS_IN_TASK).cast("int").alias("block"), "ids", "vectors")
    every_block = F.explode(F.sequence(F.lit(0), F.lit((n_groups - 1) // GROUPS_IN_TASK))).alias("block")
    searched = index.select("*", every_block)

    def search(asked: pa.Table, searched: pa.Table) -> pa.Table:
        found = []
        for row in searched.select(["ids", "vectors"]).to_pylist():
            ids, matrix = _matrix(row)
            links = searched["links"].combine_chunks().flatten()
            node, near = links.field("node").to_numpy(), links.field("near").to_numpy()
            order = np.lexsort((near, node))
            near, ends = near[order], np.searchsorted(node[order], np.arange(len(ids) + 1))
            for query_ids, wanted in map(_matrix, asked.select(["ids", "vectors"]).to_pylist()):
                places = greedy_search(matrix, ends, near, wanted, width)
                # Scored again in one way, equal vectors have equal scores, and their ids decide.
                scores = np.array([(matrix[own] * query).sum(axis=1) for own, query in zip(places, wanted, strict=True)])
                found_ids = ids[places]
                scores = np.where(found_ids == query_ids[:, None], -np.inf, scores)
                best = np.lexsort((found_ids, -scores), axis=1)[:, :k]
                rows = np.arange(len(best))[:, None]
                some = np.isfinite(scores[rows, best])
                columns = (np.broadcast_to(query_ids[:, None], best.shape), found_ids[rows, best], scores[rows, best])
                found.append(pa.table([pa.array(np.ascontiguousarray(c[some])) for c in columns], ["query_id", "vec_id", "score"]))
        return pa.concat_tables(found) if found else FOUND.empty_table()

    key = ["shard", "block"]
    pairs = asked.groupBy(*key).cogroup(searched.groupBy(*key))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").filter(F.col("rank") <= k)
