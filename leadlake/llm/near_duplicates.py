"""Groups of documents whose sets of word n-grams overlap by at least a given Jaccard similarity.

1. Every n-gram's number of documents is counted over the whole corpus. It defines a global
   order, rare n-grams first. N-grams of a single document count for a set's size only.
2. Documents with equal sets form one node.
3. Two sets can only be similar if the first few n-grams of both, in the global order, share one.
   Nodes that share such an n-gram are candidates. Instead of all pairs of such a list, the
   first round compares its nodes with its most typical one, which links most of them.
4. The second round compares the nodes that are still apart from their list's main component
   with all nodes of the list outside their own component. Pairs within one component need no comparison,
   nor do pairs whose overlaps with the typical node show that they are too different.
5. To compare a pair, n-grams are cut into fragments by range of their hashes. Partial overlaps are counted
   by fragment and summed per pair, so no task needs the whole of a long document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.components import connected_components
from leadlake.llm.shared_keys import PACKED_SCHEMA, key_totals, pack, unpack
from leadlake.llm.tables import saved
from leadlake.llm.texts import WORD, block_of, count_blocks, find_words, mix, slices, string_bytes, word_hashes

FRAGMENTS = 4


def ngram_hashes(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each document as (document, hash), sorted by both.

    Words are lower-cased in A-Z. A document with fewer than n words has its whole sequence of
    words as its only n-gram.
    """
    words = find_words(data, offsets)
    hashes, document = word_hashes(words), words.document
    counts = np.bincount(document, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    left = counts[document] - (np.arange(len(document)) - first[document])
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        # A word's place within the n-gram changes its value, so that order counts.
        moved = np.zeros(len(hashes), np.uint64)
        moved[: len(hashes) - k] = mix(hashes[k:] + np.uint64(k + 1))
        grams += np.where(left > k, moved, np.uint64(0))
    whole = (left >= n) | ((left == counts[document]) & (left > 0))
    grams, document = mix(grams[whole]), document[whole]
    order = np.lexsort((grams, document))
    grams, document = grams[order], document[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (document[1:] != document[:-1])
    return document[new], grams[new]


def _all_ngrams(texts: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = string_bytes(texts)
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for first, last in slices(offsets):
        places = offsets[first : last + 1]
        document, grams = ngram_hashes(data[places[0] : places[-1]], places - places[0], n)
        parts.append((document + first, grams))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def ngram_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """One row per document with its set of n-grams, without those that no other document has.

    Columns: doc_id; text_hash; n_grams, the size of the whole set; node, a hash of the whole set, null when it is
    empty; ``shared``, the n-grams found in several documents, rare ones first; and n_first, how
    many of them lie among the first n-grams that a similar set must share one of.
    """
    n_blocks = count_blocks(docs)
    text_hash = F.xxhash64("text")
    blocks = docs.select("doc_id", "text", text_hash.alias("text_hash"), block_of(n_blocks, "doc_id", text_hash).alias("block"))

    def send(rows: pa.Table) -> pa.Table:
        # Five bytes per n-gram: a total that is too high only makes an n-gram look less rare.
        return pack(rows["block"][0].as_py(), _all_ngrams(rows["text"], n)[1], n_blocks, width=5)

    def describe(rows: pa.Table, totals: pa.Table) -> pa.Table:
        document, grams = _all_ngrams(rows["text"], n)
        keys, counts = unpack(grams, totals)
        frequency = counts[np.searchsorted(keys, grams)]
        size = np.bincount(document, minlength=len(rows))
        starts = np.cumsum(size) - size
        some = np.flatnonzero(size)
        node = np.zeros(len(rows), np.uint64)
        if len(some):
            node[some] = mix(np.add.reduceat(mix(grams + np.uint64(7)), starts[some]) + size[some].astype(np.uint64))
        shared = frequency > 1
        grams, document, frequency = grams[shared], document[shared], frequency[shared]
        order = np.lexsort((grams, frequency, document))
        n_shared = np.bincount(document, minlength=len(rows))
        n_first = size + 1 + (-size * percent) // 100 - (size - n_shared)
        ends = np.concatenate([[0], np.cumsum(n_shared)]).astype(np.int32)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "text_hash": rows["text_hash"],
                "n_grams": pa.array(size.astype(np.int64)),
                "node": pa.array(node.view(np.int64), mask=size == 0),
                "shared": pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[order].view(np.int64))),
                "n_first": pa.array(np.maximum(n_first, 0).astype(np.int32)),
            }
        )

    totals = key_totals(blocks.groupBy("block").applyInArrow(send, PACKED_SCHEMA))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, n_grams long, node long, shared array<long>, n_first int"
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(describe, schema)


def overlaps(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The number of n-grams that the sets of each pair (a, b) of nodes share, if any, as ``overlap``."""
    width = (1 << 64) // FRAGMENTS
    cuts = [-(1 << 63) + i * width for i in range(FRAGMENTS + 1)]
    parts = F.array(
        *(
            F.struct(F.lit(i).alias("fragment"), F.filter("shared", lambda x: (x >= low) & (x <= high - 1)).alias("grams"))
            for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
        )
    )
    fragments = nodes.select("node", F.explode(parts).alias("part")).select("node", "part.*").filter("size(grams) > 0")
    partial = (
        pairs.select("a", "b", "size_a", "size_b")
        .join(fragments.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("grams_a")), "a")
        .join(fragments.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("grams_b")), ["b", "fragment"])
        .select("a", "b", "size_a", "size_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap"))
    )
    return partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum("overlap").alias("overlap"))


def _links(compared: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap is at least ``percent`` of their union."""
    union = F.col("size_a") + F.col("size_b") - F.col("overlap")
    return compared.filter(100 * F.col("overlap") >= percent * union).select("a", "b")


def _may_link(percent: int, most=None):
    """Whether two sets' sizes, and the most n-grams that they can share, allow the similarity."""
    most = F.least("shared_a", "shared_b") if most is None else most
    return (percent * (F.col("size_a") + F.col("size_b")) <= (100 + percent) * most) & (F.col("a") != F.col("b"))


def _grouped_nodes(docs: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents' n-gram sets, and each node with the label of its group and its first row.

    ``first_row`` has the node's smallest doc_id, then the smallest text_hash; null ids come last.
    """
    sets = saved(ngram_sets(docs, n, percent), "ngram-sets")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    classes = sets.filter("node is not null").groupBy("node").agg(F.min(row).alias("first_row"))
    # Documents of a node have the same set, so any of their rows describes it.
    nodes = sets.filter("n_first > 0").dropDuplicates(["node"]).select("node", "n_grams", "shared", "n_first")
    nodes = saved(nodes, "nodes")
    first = nodes.select(
        "node",
        F.col("n_grams").alias("size"),
        F.size("shared").alias("n_shared"),
        F.explode(F.slice("shared", F.lit(1), F.col("n_first"))).alias("gram"),
    )

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        return rows.select(
            "gram",
            F.col("node").alias(name),
            F.col("size").alias(f"size_{name}"),
            F.col("n_shared").alias(f"shared_{name}"),
            *(F.col(x).alias(f"{x}_{name}") for x in more),
        )

    own = (F.col("size") - F.col("n_shared")).alias("own")
    typical = first.groupBy("gram").agg(
        F.min(F.struct(own, "node", "size", "n_shared")).alias("typical"), F.count("*").alias("n")
    )
    typical = side(typical.filter("n > 1").select("gram", "typical.*"), "a")
    columns = ["a", "b", "size_a", "size_b"]
    pairs = typical.join(side(first, "b"), "gram").filter(_may_link(percent)).select(*columns).distinct()
    compared = saved(overlaps(pairs, nodes), "compared")
    links = _links(compared, percent)

    labels = connected_components(links)
    known = compared.select("a", F.col("b").alias("node"), F.col("overlap").alias("near"))
    labelled = (
        first.join(typical.select("gram", "a"), "gram")
        .join(known, ["a", "node"], "left")
        .join(labels, "node", "left")
        .withColumn("label", F.coalesce("component", "node"))
    )
    labelled = saved(labelled.drop("component", "a"), "lists")
    sizes = labelled.groupBy("gram", "label").agg(F.count("*").alias("n"))
    main = sizes.groupBy("gram").agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.count("*").alias("n"))
    # A pair that meets in several lists is compared in the first one only. Very long documents, whose
    # first n-grams are many, go without this and may be compared more than once.
    firsts = F.when(F.col("n_first") <= 256, F.slice("shared", F.lit(1), F.col("n_first"))).alias("firsts")
    mixed = labelled.join(main.filter("n > 1"), "gram").join(nodes.select("node", firsts), "node")
    apart = side(mixed.filter("label != main"), "a", "label", "near", "firsts")
    rest = apart.join(side(mixed, "b", "label", "near", "firsts"), "gram")
    # What both share lies inside the typical node's set or outside of it, and both parts are bounded.
    outside = F.least(F.col("shared_a") - F.col("near_a"), F.col("shared_b") - F.col("near_b"))
    most = F.least("shared_a", "shared_b", F.least("near_a", "near_b") + outside)
    rest = rest.filter(_may_link(percent, most) & (F.col("label_a") != F.col("label_b")))
    rest = rest.filter(F.coalesce(F.get(F.array_intersect("firsts_a", "firsts_b"), F.lit(0)) == F.col("gram"), F.lit(True)))
    rest = rest.select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        F.when(F.col("a") < F.col("b"), F.col("size_a")).otherwise(F.col("size_b")).alias("size_a"),
        F.when(F.col("a") < F.col("b"), F.col("size_b")).otherwise(F.col("size_a")).alias("size_b"),
    ).distinct()
    links = links.union(_links(overlaps(rest, nodes), percent))

    labels = connected_components(links)
    grouped = classes.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node"))
    return sets, saved(grouped.select("node", "label", "first_row"), "classes")


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_grams and component_id of every document.

    Documents link when 100 * overlap >= percent * union of their sets of n-grams.
    ``component_id`` is the smallest id among all documents that links lead to, the document
    itself included. Null, empty and blank texts have no n-grams and no links. Rows that share a
    document id are compared like others.
    """
    sets, grouped = _grouped_nodes(docs, n, percent)
    groups = grouped.groupBy("label").agg(F.min("first_row")["doc_id"].alias("component_id"))
    members = grouped.join(groups, "label").select("node", "component_id")
    return (
        sets.select("doc_id", "n_grams", "node")
        .join(members, "node", "left")
        .select("doc_id", "n_grams", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of every group of near duplicates, and every row without a word, with all their columns.

    The row with the smallest id stays, and among rows that share it the one with the smallest hash of its text.
    Ids may be null or shared: rows are told apart by id and text.
    """
    _, grouped = _grouped_nodes(docs, n, percent)
    kept = grouped.groupBy("label").agg(F.min("first_row").alias("row")).select(F.struct("row.doc_id", "row.text_hash").alias("key"))
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike(WORD)
    rows = docs.filter(has_words).select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), F.struct("*").alias("document")
    )
    # Rows with the same id and text are copies, of which the first stays.
    first = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    rows = rows.join(kept, "key").withColumn("nth", first).filter("nth = 1")
    return rows.select("document.*").union(docs.filter(~has_words))
