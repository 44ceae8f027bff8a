"""Ranked search against scoring every document for every item."""

import math
import random
from collections import Counter

import pytest

from leadlake.llm import search

SCHEMA = "doc_id long, text string, score long, item string"


def scored(docs, items, k):
    held = [(i, Counter(search.terms_of(text))) for i, text, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in set(items):
        found = []
        for doc, counts in held:
            length = 75 + 25 * counts.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * length))
                for t in search.terms_of(text) if t in counts
            )
            if score > 0:
                found.append((-score, doc is None, doc))
        best = sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:k]
        rows += [(item, place, doc, -score) for place, (score, _, doc) in enumerate(best, 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    common, rare = [f"w{i}" for i in range(12)], [f"é{i}" for i in range(400)]
    texts = [None, "", " .,\n", "W1", "w1", "x" * 5000 + " w2", "w3 " * 70_000, "É1 é1"]
    for _ in range(900):
        n = rng.choice([1, 5, 40, 300])
        texts.append("-".join(rng.choice(common if rng.random() < 0.8 else rare) for _ in range(n)))
    rows = [(i, text, 1, "x") for i, text in enumerate(texts + texts[8:40])]
    return [*rows, rows[20], (None, "w1 é5", 1, "x")]


@pytest.mark.parametrize("block, postings", [(4096, 4_000_000), (16, 500)])
def test_ranked_documents(spark, monkeypatch, docs, block, postings):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(search, "SHARD_POSTINGS", postings)
    items = [(1, "w1 w1 é5 é7"), (2, "w3, É1 unknown"), (3, None), (4, "..."), (5, " ".join(f"é{i} w{i % 12}" for i in range(90))), (5, "w2"), (5, "w2")]
    frame = spark.createDataFrame([(*i, "y") for i in items], "item_id int, text string, rank string")
    got = search.ranked_documents(spark.createDataFrame(docs, SCHEMA).repartition(2), frame, k=7, block_bytes=400)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == scored(docs, items, 7)


def test_lists_that_cannot_matter_stay_packed(docs):
    """A query with one telling word reads few blocks of its frequent words."""
    import numpy as np
    import pyarrow as pa

    held = [Counter(search.terms_of(text)) for _, text, *_ in docs]
    terms = ["w1", "w2", "w4", "é5"]
    postings = [(t, d, c[term]) for t, term in enumerate(terms) for d, c in enumerate(held) if term in c]
    row = search._shard(pa.array(range(len(docs))), np.array([c.total() for c in held]), np.array(postings))
    shard, read = search._Shard(row, row["n_documents"], row["n_terms"]), []
    one_block = shard.read
    shard.read = lambda number: read.append(number) or one_block(number)
    places, _ = search.best_in_shard(shard, {0: 1, 1: 1, 2: 1, 3: 10_000}, 3)
    assert len(places) == 3
    assert len(read) <= 4


def test_empty_tables(spark, docs):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "w1")], "item_id int, text string")
    some = spark.createDataFrame(docs[:9], SCHEMA)
    assert search.ranked_documents(none, items).count() == 0
    assert search.ranked_documents(some, items.limit(0)).count() == 0
