"""Removal of long byte strings that occur more than once in a corpus.

A suffix array would put all suffixes in order, so that repeats are neighbours with a long
common prefix. Only neighbours with at least ``length`` common bytes matter here, so suffixes are named
by bounded prefixes, and names that occur once are dropped as early as possible:

1. A difference cover is a set of residues modulo v in which every distance occurs as a
   difference. Suffixes at such places are sampled, about one in thirteen for v = 183. Two equal strings always
   have two sampled suffixes at the same distance from their starts, fewer than v bytes in.
2. Sampled suffixes are named by their first length - v + 1 bytes and the names put in order.
   A name that occurs once in the corpus is settled: its suffix repeats nowhere.
3. The remaining suffixes, those less than v bytes before an unsettled sample, are merged by their
   first ``length`` bytes. Equal neighbours are repeats.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.shared_keys import PACKED_SCHEMA, key_totals, pack, unpack
from leadlake.llm.texts import block_of, count_blocks, slices, string_bytes, window_hashes


#: Texts with copies up to this number are sent to all tasks; more are joined by shuffling.
MOST_BROADCAST = 1_000_000


@lru_cache(maxsize=4)
def difference_cover(prime: int) -> tuple[int, tuple[int, ...]]:
    """A modulus v = prime**2 + prime + 1 and prime + 1 residues whose differences cover it.

    The zeros of a linear recurrence of order three over the field of ``prime`` elements are such a
    set if its period is long enough; the first recurrence that passes the check is taken.
    """
    v = prime * prime + prime + 1
    for a in range(prime):
        for b in range(prime):
            for c in range(1, prime):
                x, zeros = (0, 0, 1), []
                for i in range(v):
                    if x[0] == 0:
                        zeros.append(i)
                    x = (x[1], x[2], (a * x[2] + b * x[1] + c * x[0]) % prime)
                if len(zeros) == prime + 1 and len({(i - j) % v for i in zeros for j in zeros}) == v:
                    return v, tuple(zeros)
    raise ValueError(f"{prime} is not a prime")


def cover_for(length: int) -> tuple[int, tuple[int, ...]]:
    """The sparsest cover whose names keep at least half of ``length`` bytes."""
    primes = [p for p in (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31) if p * p + p + 1 <= max(7, length // 2)]
    return difference_cover(primes[-1])


def _sampled(offsets: np.ndarray, name_length: int, cover: tuple[int, tuple[int, ...]]) -> np.ndarray:
    """Places of all sampled suffixes that are long enough for a name; residues count from a document's start."""
    v, residues = cover
    room = np.diff(offsets) - name_length + 1
    periods = np.maximum(-(-room // v), 0)
    document = np.repeat(np.arange(len(room)), periods)
    period = np.arange(len(document)) - np.repeat(np.cumsum(periods) - periods, periods)
    within = (period[:, None] * v + np.array(residues)).ravel()
    document = np.repeat(document, len(residues))
    fits = within < room[document]
    return offsets[document[fits]] + within[fits]


def _open_places(data, offsets, length, cover, repeated) -> np.ndarray:
    """Places whose string of ``length`` bytes may repeat: an unsettled sample lies less than v bytes ahead."""
    v = cover[0]
    samples = _sampled(offsets, length - v + 1, cover)
    marks = np.zeros(len(data) + v + 1, np.int32)
    marks[samples[repeated] + 1] = 1
    sums = np.cumsum(marks, dtype=np.int32)
    near = sums[v : v + len(data)] > sums[: len(data)]
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(near & (np.arange(len(data)) + length <= ends))


def _split_copies(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Settle whole documents that occur more than once: all of their strings repeat.

    The first frame is the result for all copies but one of each text. The second has all other documents, and
    ``copied`` marks those that stand for their copies.
    """
    key = [F.xxhash64("text").alias("text_key"), F.octet_length("text").alias("n_bytes")]
    keyed = docs.select("doc_id", "text", *key)
    several = keyed.filter(F.col("n_bytes") >= length).groupBy("text_key", "n_bytes")
    several = several.agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    if several.count() <= MOST_BROADCAST:
        several = F.broadcast(several)
    marked = keyed.join(several, ["text_key", "n_bytes"], "left")
    stands = F.col("n").isNull() | F.col("doc_id").eqNullSafe(F.col("first"))
    size = F.col("n_bytes").cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end")))
    copies = marked.filter(~stands).select("doc_id", size, whole.alias("removed"), F.lit(b"").alias("kept"))
    return copies, marked.filter(stands).select("doc_id", "text", F.col("n").isNotNull().alias("copied"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns doc_id, n_bytes, ``removed`` (runs of removed bytes as start and end, exclusive) and
    ``kept``, the remaining bytes. Texts are compared as UTF-8 bytes, and strings never cross
    documents. All repeats go, the first included, and strings are judged on the input. A null text is
    empty. Equal strings are recognised by 64-bit hashes.
    """
    cover = cover_for(length)
    name_length = length - cover[0] + 1
    n_blocks = count_blocks(docs)
    # With this many ranges or more, 7 bytes tell any two 64-bit hashes of a range apart.
    n_ranges = max(n_blocks, 256)
    order = [("doc_id", "ascending"), ("text", "ascending")]
    copies, rest = _split_copies(docs, length)
    blocks = rest.select("doc_id", "text", "copied", block_of(n_blocks, "doc_id", F.xxhash64("text")).alias("block"))

    def twice(rows: pa.Table) -> pa.Table:
        """The rows, and once more those that stand for several documents."""
        return pa.concat_tables([rows, rows.filter(rows["copied"])])

    def parts(rows: pa.Table):
        data, offsets = string_bytes(rows["text"])
        for first, last in slices(offsets):
            places = offsets[first : last + 1]
            yield first, last, data[places[0] : places[-1]], places - places[0]

    def names(rows: pa.Table) -> np.ndarray:
        found = [window_hashes(data, _sampled(places, name_length, cover), name_length) for *_, data, places in parts(rows)]
        return np.concatenate([*found, np.zeros(0, np.uint64)])

    def open_strings(rows: pa.Table, totals: pa.Table):
        """For each part of a block: its documents, bytes, open places and the hashes of their strings."""
        all_names = names(rows)
        keys, counts = unpack(all_names, totals)
        repeated = counts[np.searchsorted(keys, all_names)] > 1
        done = 0
        for first, last, data, places in parts(rows):
            n = len(_sampled(places, name_length, cover))
            starts = _open_places(data, places, length, cover, repeated[done : done + n])
            done += n
            yield first, last, data, places, starts, window_hashes(data, starts, length)

    def send_names(rows: pa.Table) -> pa.Table:
        return pack(rows["block"][0].as_py(), names(twice(rows)), n_ranges, width=5)

    def send_strings(rows: pa.Table, totals: pa.Table) -> pa.Table:
        if not len(rows):
            return pack(0, np.zeros(0, np.uint64), n_ranges, width=7)
        rows = twice(rows)
        strings = [part[-1] for part in open_strings(rows, totals)]
        return pack(rows["block"][0].as_py(), np.concatenate(strings), n_ranges, width=7)

    def cut(rows: pa.Table, totals: pa.Table) -> pa.Table:
        rows = rows.sort_by(order)
        found = list(open_strings(rows, totals.filter(pc.equal(totals["step"], 1))))
        strings = np.concatenate([*(part[-1] for part in found), np.zeros(0, np.uint64)])
        keys, counts = unpack(strings, totals.filter(pc.equal(totals["step"], 2)))
        sizes, removed, kept = [], [], []
        for _, _, data, places, starts, hashes in found:
            starts = starts[counts[np.searchsorted(keys, hashes)] > 1]
            change = np.zeros(len(data) + 1, np.int32)
            change[starts] += 1
            change[starts + length] -= 1
            covered = np.cumsum(change[:-1]) > 0
            for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True):
                own = covered[a:b]
                edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).tolist()
                removed.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
                kept.append(data[a:b][~own].tobytes() if edges else data[a:b].tobytes())
                sizes.append(b - a)
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": pa.array(sizes, pa.int64()),
                "removed": pa.array(removed, spans),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    by_block = blocks.groupBy("block")
    first = key_totals(by_block.applyInArrow(send_names, PACKED_SCHEMA))
    strings = by_block.cogroup(first.groupBy("block")).applyInArrow(send_strings, PACKED_SCHEMA)
    totals = first.withColumn("step", F.lit(1)).union(key_totals(strings).withColumn("step", F.lit(2)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return by_block.cogroup(totals.groupBy("block")).applyInArrow(cut, schema).union(copies)
