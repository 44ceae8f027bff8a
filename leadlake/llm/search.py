"""The best documents for each of many queries, ranked by the words that they share.

Documents are indexed in shards: for every term of the queries, the documents that hold it, in
blocks that each cover a range of documents. A block is compressed, and its peaks beside it bound
what any of its documents can score. A query searches a shard as follows. Its lists are ordered
by their highest scores. Those whose scores together can't reach the worst result so far are not
essential: no document with their terms alone can be a result. Only essential lists are read
whole. The blocks of the others are read while some candidate could still reach the results
with the maxima of the blocks not yet read.

The shards' results are merged by rank. Scores are whole numbers, so they don't depend on the
order in which documents are read.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.tables import saved
from leadlake.llm.texts import block_of, count_blocks, find_words, sliced, string_bytes, word_column

#: A term is a longest run of ASCII letters and digits and of any characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: A block covers this many documents; a shard is closed at one of the other two numbers.
BLOCK_DOCUMENTS = 4096
SHARD_DOCUMENTS = 16 * BLOCK_DOCUMENTS
SHARD_POSTINGS = 4_000_000

_TO_WORDS = np.array([ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 0x20 for i in range(128)] + [*range(128, 256)], np.uint8)
_BLOCK = np.dtype([("term", "<i4"), ("range", "<i4"), ("count", "<i4"), ("width", "<i4"), ("start", "<i8"), ("size", "<i8")])
_PEAK = np.dtype([("block", "<i4"), ("count", "<i8"), ("length", "<i8")])


def terms_of(text: str | None) -> list[str]:
    """A text's terms, in order; only A to Z are lower-cased."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    return TERM.findall((text or "").translate(lower))


def _shard(ids: pa.Array, lengths: np.ndarray, postings: np.ndarray) -> dict:
    """A shard's row; ``postings`` has a column each for term, document and count."""
    order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    term, document, count = postings[:, 0], place[postings[:, 1]], postings[:, 2]
    lengths = lengths[order]
    by_place = np.lexsort((document, term))
    term, document, count = term[by_place], document[by_place], count[by_place]
    within, span = document % BLOCK_DOCUMENTS, document // BLOCK_DOCUMENTS
    first = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (span[1:] != span[:-1])])[: len(term)])
    sizes = np.diff(np.append(first, len(term)))
    # A document scores highest in its block only if no shorter one holds the term as often.
    block = np.repeat(np.arange(len(first)), sizes)
    shortest = np.lexsort((-count, lengths[document], block))
    most = np.maximum.accumulate(block[shortest] << 40 | count[shortest])
    rising = shortest[np.concatenate([[True], most[1:] > most[:-1]])[: len(most)]]
    peaks = np.zeros(len(rising), _PEAK)
    peaks["block"], peaks["count"], peaks["length"] = block[rising], count[rising], lengths[document[rising]]

    blocks, packed = np.zeros(len(first), _BLOCK), []
    blocks["term"], blocks["range"], blocks["count"] = term[first], span[first], sizes
    within = within.astype("<u2")
    for i, (start, n) in enumerate(zip(first.tolist(), sizes.tolist(), strict=True)):
        some = count[start : start + n]
        width = 1 if some.max() < 256 else 8
        raw = within[start : start + n].tobytes() + some.astype(f"<u{width}").tobytes()
        packed.append(pa.compress(raw, "lz4_raw", asbytes=True))
        blocks["width"][i] = width
    blocks["size"] = [len(x) for x in packed]
    blocks["start"] = np.cumsum(blocks["size"]) - blocks["size"]
    held, frequencies = np.unique(term, return_counts=True)
    return {
        "doc_ids": ids.take(pa.array(order)),
        "n_documents": int(np.count_nonzero(lengths)),
        "n_terms": int(lengths.sum()),
        "terms": held,
        "frequencies": frequencies,
        "lengths": lengths.tobytes(),
        "blocks": blocks.tobytes(),
        "peaks": peaks.tobytes(),
        "packed": b"".join(packed),
    }


def document_index(docs: DataFrame, terms: list[str], text: str = "text") -> DataFrame:
    """The documents in shards, each a row with the places of the given terms and the documents' lengths.

    A shard holds documents that a task reads one after the other, so nothing is shuffled, and its size is bounded.
    """
    narrow = docs.select("doc_id", F.col(text).alias("text"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_ids array<{id_type}>, n_documents long, n_terms long, terms array<int>, frequencies array<long>, "
        "lengths binary, blocks binary, peaks binary, packed binary"
    )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.large_string())
        ids, lengths, postings = [], [], []

        def row() -> pa.RecordBatch:
            shard = _shard(pa.concat_arrays(ids), np.concatenate(lengths), np.concatenate(postings))
            ids.clear(), lengths.clear(), postings.clear()
            types = [pa.list_(shard["doc_ids"].type), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            types += [pa.binary()] * 4
            columns = [pa.array([x], t) for x, t in zip(shard.values(), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, list(shard))

        for batch in batches:
            for part in sliced(batch, "text", 4 << 20):
                data, offsets = string_bytes(part.column("text"))
                words = find_words(_TO_WORDS[data], offsets, lower=False)
                column = word_column(words).dictionary_encode()
                term = pc.fill_null(pc.index_in(column.dictionary, value_set=known), -1).to_numpy(zero_copy_only=False)
                term = term[column.indices.to_numpy()].astype(np.int64)
                pairs = words.document[term >= 0] * len(terms) + term[term >= 0]
                pairs, counts = np.unique(pairs, return_counts=True)
                document, term = np.divmod(pairs, max(len(terms), 1))
                postings.append(np.stack([term, document + sum(map(len, ids)), counts], axis=1))
                lengths.append(np.bincount(words.document, minlength=len(part)))
                ids.append(part.column("doc_id"))
                if sum(map(len, ids)) >= SHARD_DOCUMENTS or sum(map(len, postings)) >= SHARD_POSTINGS:
                    yield row()
        if ids:
            yield row()

    return narrow.mapInArrow(index, schema)


class _Shard:
    """A shard opened for searching with the statistics of all documents."""

    def __init__(self, row: dict, n_documents: int, n_terms: int):
        self._lengths = 75 + 25 * np.frombuffer(row["lengths"], np.int64) * n_documents // max(n_terms, 1)
        self._blocks = np.frombuffer(row["blocks"], _BLOCK)
        self._packed = memoryview(row["packed"])
        self.n_ranges = -(-len(self._lengths) // BLOCK_DOCUMENTS)
        peaks = np.frombuffer(row["peaks"], _PEAK)
        lengths = 75 + 25 * peaks["length"] * n_documents // max(n_terms, 1)
        first = np.flatnonzero(np.diff(peaks["block"], prepend=-1))
        self._highest = np.maximum.reduceat(_share(peaks["count"], lengths), first) if len(first) else np.zeros(0, np.int64)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """For each range of documents, the term's block there (-1 if none) and the highest share in it."""
        first, last = np.searchsorted(self._blocks["term"], [term, term + 1])
        number, highest = np.full(self.n_ranges, -1), np.zeros(self.n_ranges, np.int64)
        number[self._blocks["range"][first:last]] = np.arange(first, last)
        highest[self._blocks["range"][first:last]] = self._highest[first:last]
        return number, highest

    def read(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """A block's documents, counted from the start of its range, and the term's share of each one's score."""
        _, span, n, width, start, size = self._blocks[number].tolist()
        raw = pa.decompress(self._packed[start : start + size], n * (2 + width), "lz4_raw", asbytes=True)
        documents, counts = np.frombuffer(raw, "<u2", n), np.frombuffer(raw, f"<u{width}", n, 2 * n)
        return documents, _share(counts.astype(np.int64), self._lengths[span * BLOCK_DOCUMENTS + documents.astype(np.int64)])


def _share(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight: more the more often it occurs, but levelling off."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * lengths)


def best_in_shard(shard: _Shard, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and scores of a shard's ``k`` best documents for the weights of a query's terms."""
    terms = [(weight, *shard.blocks(term)) for term, weight in query.items() if weight]
    terms.sort(key=lambda t: t[0] * int(t[2].max(initial=0)))
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not terms:
        return found, scores
    bounds = np.stack([weight * highest for weight, _, highest in terms])
    reach = np.cumsum(bounds.max(axis=1))
    in_range = bounds.sum(axis=0)
    for span in np.argsort(-in_range, kind="stable"):
        worst = int(scores[-1]) if len(scores) == k else 1
        if in_range[span] < worst:
            break
        essential = int(np.searchsorted(reach, worst))
        total = np.zeros(BLOCK_DOCUMENTS, np.int64)
        for weight, number, _ in terms[essential:]:
            if number[span] >= 0:
                documents, shares = shard.read(number[span])
                total[documents] += weight * shares
        open_ = int(bounds[:essential, span].sum())
        candidates = np.flatnonzero((total > 0) & (total + open_ >= worst))
        for i in np.argsort(-bounds[:essential, span], kind="stable"):
            weight, number, _ = terms[i]
            if not len(candidates) or number[span] < 0:
                break
            documents, shares = shard.read(number[span])
            total[documents] += weight * shares
            open_ -= int(bounds[i, span])
            candidates = candidates[total[candidates] + open_ >= worst]
        found = np.concatenate([found, span * BLOCK_DOCUMENTS + candidates])
        scores = np.concatenate([scores, total[candidates]])
        best = np.lexsort((found, -scores))[:k]
        found, scores = found[best], scores[best]
    return found, scores


def _search(index: DataFrame, items: list, terms: list[str], k: int, id_type: str) -> DataFrame:
    """The ``k`` best documents of each shard for each item: item, doc_id, score."""
    totals = index.agg(F.sum("n_documents").alias("documents"), F.sum("n_terms").alias("terms")).first()
    n_documents, n_terms = totals["documents"] or 0, totals["terms"] or 0
    held = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("held")).select("held.*")
    frequency = dict(held.groupBy("terms").agg(F.sum("frequencies")).collect())
    weight = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for t, df in frequency.items()}
    number = {term: i for i, term in enumerate(terms)}
    queries = {}
    for item in items:
        counts = Counter(number[t] for t in terms_of(item["text"]))
        queries[item["item"]] = {t: n * weight[t] for t, n in counts.items() if t in weight}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in ("lengths", "blocks", "peaks", "packed")}
                shard, ids = _Shard(row, n_documents, n_terms), batch.column("doc_ids")[i].values
                results = [(item, *best_in_shard(shard, query, k)) for item, query in queries.items()]
                asked = np.repeat([item for item, _, _ in results], [len(found) for _, found, _ in results])
                found, scores = (np.concatenate([r[column] for r in results]) for column in (1, 2))
                columns = [pa.array(asked, pa.int64()), ids.take(pa.array(found)), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return index.mapInArrow(search, f"item long, doc_id {id_type}, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = 8 << 20) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank from 1, doc_id, score.

    Documents have ``doc_id`` and ``text``, items ``item_id`` and ``text``; other columns are left out. Only
    scores above 0 count, and equal ones are ranked by ascending doc_id, null last. A null or empty text has no terms:
    such an item gets no rows, such a document is never found. Repeated documents are ranked each,
    repeated items once. Items that share an id but not a text are ranked each for itself.

    Items are searched in blocks of about ``block_bytes`` of text, which bounds what the tasks are sent. The
    documents are indexed anew for each block, for its terms only.
    """
    items = items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id())
    items = saved(items, "items")
    n_blocks = count_blocks(items, block_bytes=block_bytes)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = []
    for block in range(n_blocks):
        asked = items.filter(block_of(n_blocks, "item") == block).collect()
        if asked:
            terms = sorted({term for item in asked for term in terms_of(item["text"])})
            index = saved(document_index(docs, terms), "document-index")
            found.append(_search(index, asked, terms, k, id_type))
    if not found:
        return items.join(docs.select("doc_id"), F.lit(False)).selectExpr("item_id", "0 AS rank", "doc_id", "0L AS score")
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(items, "item").select("item_id", "rank", "doc_id", "score")
