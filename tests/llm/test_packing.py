"""Packing against the tokenizer's own ids and the best possible packings of few pieces."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlake.llm import packing

TEXTS = [
    None, "", "a", " \n\t ", "It's 12 o'clock,\r\n  isn't it?", "é ü ß 漢字 😀" * 40, "<|endoftext|> x",
    "word " * 3000, "x1" * 2000, "  ".join(["many", "words"] * 700), "tab\t\tend  ", "It's 12 o'clock",
]


@pytest.fixture(scope="module")
def pieces(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(0, None, "y", 2)], "doc_id long, text string, ids string, length int")
    return packing.document_pieces(docs.repartition(2), packing.tokenizer_ranks(), 2)


def test_ids_are_those_of_the_tokenizer(pieces):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    documents = defaultdict(list)
    for r in pieces.filter("doc_id > 0").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 1024
        documents[r.doc_id].append((r.piece, r.start, ids))
    for doc, parts in documents.items():
        parts.sort()
        whole = [i for _, _, ids in parts for i in ids]
        assert whole == [*tokenizer.encode(TEXTS[doc] or "", add_special_tokens=False).ids, 2]
        assert [start for _, start, _ in parts] == [sum(len(p[2]) for p in parts[:i]) for i in range(len(parts))]
        assert [piece for piece, _, _ in parts] == list(range(len(parts)))
        assert all(len(ids) == 1024 for _, _, ids in parts[1:])
    assert len(documents) == len(TEXTS) - 1


def test_long_runs_of_space_are_encoded():
    ranks = packing.tokenizer_ranks()
    ids = packing.token_ids("a" + " " * 1_500_000 + "b\n" + "\n" * 1_200_000, ranks)
    assert packing._encoder(ranks, packing.SPLIT_PATTERN).decode(ids.tolist()) == "a" + " " * 1_500_000 + "b\n" + "\n" * 1_200_000
    short = "a" + " " * 25_000 + "b" + "\n" * 25_000
    assert packing.token_ids(short, ranks).tolist() == packing._encoder(ranks, packing.SPLIT_PATTERN).encode_ordinary(short)


def test_sequences_hold_the_pieces(spark, pieces):
    packed = packing.pack(pieces.withColumn("offset", F.lit("x")).withColumn("range", F.lit("y")))
    rows, whole = packed.collect(), {r.sequence_id: r for r in packing.token_sequences(packed).collect()}
    assert len(rows) == pieces.count()
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        assert whole[r.sequence_id].ids[4 * r.offset : 4 * ends[r.sequence_id]] == r.ids
    assert max(ends.values()) <= 1024
    assert {s: r.length for s, r in whole.items()} == ends
    assert packing.pack(pieces.limit(0)).count() == 0
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack(pieces, 1000)


def _fewest(lengths, capacity):
    """The fewest sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in {room: j for j, room in enumerate(rooms) if room >= lengths[i]}.values():
            place(i + 1, [*rooms[:j], rooms[j] - lengths[i], *rooms[j + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_plans_need_the_fewest_sequences():
    rng = random.Random(2)
    better = 0
    for _ in range(150):
        capacity = rng.choice([10, 30, 100])
        lengths = sorted((rng.randint(capacity // 10, capacity * 2 // 3) for _ in range(rng.randint(1, 11))), reverse=True)
        counts = np.bincount(lengths, minlength=capacity + 1)
        plan = packing.plan_packing(counts, capacity)
        assert all(sum(filling) <= capacity for filling, _ in plan)
        assert sorted((x for filling, n in plan for x in filling * n), reverse=True) == lengths
        used = sum(n for _, n in plan)
        assert packing.fewest_sequences(counts, capacity) <= used == _fewest(lengths, capacity)
        better += used < sum(n for _, n in packing.best_fit(counts, capacity))
    assert better
