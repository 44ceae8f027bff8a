"""Documents packed into as few token sequences of a fixed capacity as possible.

Only how many pieces have each length matters for a packing, and there are no more lengths
than the capacity. So the packing is planned on that histogram, as a list of fillings and how
often each is used, and every piece then looks up its place by its number among those of its
length. The plan stays small however many documents there are.

Fillings are found by bin completion: the largest length left opens a sequence, and the ways
to fill the rest of it are tried from the fullest on. A branch is left when the waste so far
proves that it can't need fewer sequences than the best packing known.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.tables import saved
from leadlake.llm.texts import sliced
from leadlake.operators.ranges import stored_in_ranges, with_positions

BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"

#: How byte-level byte-pair encodings cut a text before they join bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space too long for that pattern's look-ahead.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{20000,}")

#: A packing is a list of fillings, each the lengths in one sequence and how many sequences have them.
Packing = list[tuple[tuple[int, ...], int]]


def tokenizer_ranks(path: str | None = None) -> bytes:
    """The tokenizer's ranks, read on the driver and sent to the tasks.

    ``path`` is a file; by default ``byte_bpe_50k.tiktoken`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str):
    import tiktoken

    by_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=by_token, special_tokens={})


def token_ids(text: str, ranks: bytes) -> np.ndarray:
    """A text's token ids; marks of special tokens are ordinary text."""
    split, ids, done = _encoder(ranks, SPLIT_PATTERN), [], 0
    if len(text) >= 20_000:
        for run in LONG_SPACE.finditer(text):
            # The last space before a word belongs to the word; those before it are cut as one.
            end = run.end() - (run.end() < len(text))
            ids.append(split.encode_to_numpy(text[done : run.start()]))
            ids.append(_encoder(ranks, "(?s).+").encode_to_numpy(text[run.start() : end]))
            done = end
    return np.concatenate([*ids, split.encode_to_numpy(text[done:])])


def document_pieces(docs: DataFrame, ranks: bytes, end_id: int, capacity: int = 1024, text: str = "text") -> DataFrame:
    """The documents' token ids in pieces of at most ``capacity``: doc_id, piece, start, length, ids.

    Each document ends with ``end_id``, so an empty or null text is one id. Only a longer document is cut,
    and only its first piece may be shorter than the capacity. ``ids`` holds little-endian 32-bit numbers.
    Repeated rows give pieces each; a null doc_id stays null; other columns are left out.
    """
    narrow = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    doc_type = narrow.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text", 1 << 20):
                rows, pieces, starts, ids = [], [], [], []
                for row, value in enumerate(part.column("text").to_pylist()):
                    tokens = np.append(token_ids(value, ranks), end_id).astype("<u4")
                    first = (len(tokens) - 1) % capacity + 1
                    cuts = [0, *range(first, len(tokens), capacity)]
                    rows += [row] * len(cuts)
                    pieces += range(len(cuts))
                    starts += cuts
                    ids += [x.tobytes() for x in np.split(tokens, cuts[1:])]
                lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        lengths,
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return narrow.mapInArrow(encode, f"doc_id {doc_type}, piece int, start long, length long, ids binary")


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``counts[length]`` pieces can stay below.

    Pieces over half the capacity never share a sequence. For every least length considered, what the
    others need beyond the room beside them needs sequences of its own.
    """
    lengths, half = np.arange(capacity + 1), capacity // 2
    number, total = np.cumsum(counts), np.cumsum(counts * lengths)
    least = np.arange(half + 1)
    alone = number[-1] - number[capacity - least]
    shared = number[capacity - least] - number[half]
    room = shared * capacity - (total[capacity - least] - total[half])
    small = total[half] - np.where(least > 0, total[least - 1], 0)
    return int((alone + shared + np.maximum(0, -(-(small - room) // capacity))).max())


def _times(filling: tuple[int, ...], counts: np.ndarray) -> int:
    """How often a filling can be used."""
    return min(int(counts[length]) // n for length, n in Counter(filling).items())


def best_fit(counts: np.ndarray, capacity: int) -> Packing:
    """The packing that always adds the longest piece that still fits."""
    left, packing = counts.copy(), []
    while left.any():
        filling, room, rest = (), capacity, left.copy()
        while (fits := np.flatnonzero(rest[: room + 1])).size:
            filling += (int(fits[-1]),)
            rest[fits[-1]] -= 1
            room -= int(fits[-1])
        packing.append((filling, _times(filling, left)))
        for length in filling:
            left[length] -= packing[-1][1]
    return packing


def completions(counts: np.ndarray, capacity: int) -> Iterator[tuple[int, ...]]:
    """The undominated fillings around the largest length left, the fullest first, long pieces before short ones.

    A filling is dominated if a single piece left could stand for two of its pieces: that one is harder
    to place elsewhere.
    """
    largest = int(np.flatnonzero(counts)[-1])
    left = counts[: capacity - largest + 1].copy()
    if largest < len(left):
        left[largest] -= 1
    lengths = [int(x) for x in np.flatnonzero(left)]
    # Bit n of reachable[i] tells whether the first i lengths can fill n.
    room, reachable = capacity - largest, [1]
    for length in lengths:
        sums, number, some = reachable[-1], min(int(left[length]), room // length), 1
        while number:
            some = min(some, number)
            sums |= sums << (some * length)
            number, some = number - some, some * 2
        reachable.append(sums & ((2 << room) - 1))

    def fill(first: int, rest: int) -> Iterator[tuple[int, ...]]:
        if rest == 0:
            yield ()
            return
        # Lengths that the sum can do without are passed over in one loop, not one call each.
        for i in range(first, 0, -1):
            if not reachable[i] >> rest & 1:
                return
            length = lengths[i - 1]
            for n in range(min(int(left[length]), rest // length), 0, -1):
                if reachable[i - 1] >> (rest - n * length) & 1:
                    for others in fill(i - 1, rest - n * length):
                        yield (length,) * n + others

    for filled in range(room, -1, -1):
        if reachable[-1] >> filled & 1:
            for filling in fill(len(lengths), filled):
                if not any(left[a + b] > filling.count(a + b) for a, b in combinations(filling, 2)):
                    yield (largest, *filling)


def plan_packing(counts: np.ndarray, capacity: int, branches: int = 3, effort: int = 6000) -> Packing:
    """Pack ``counts[length]`` pieces of each length into few sequences.

    The search ends when a packing is proven best or after ``effort`` fillings; it then returns the best
    one found. At most ``branches`` fillings are tried at each point.
    """
    best = best_fit(counts, capacity)
    fewest, used = fewest_sequences(counts, capacity), sum(n for _, n in best)
    path: Packing = []
    open_ = [(counts, 0, islice(completions(counts, capacity), branches))] if counts.any() else []
    while open_ and used > fewest and effort:
        left, so_far, options = open_[-1]
        filling = next(options, None)
        if filling is None:
            open_.pop()
            del path[-1:]
            continue
        effort -= 1
        times = _times(filling, left)
        left = left.copy()
        np.subtract.at(left, list(filling), times)
        so_far += times
        if so_far + fewest_sequences(left, capacity) >= used:
            continue
        if not left.any():
            best, used = [*path, (filling, times)], so_far
            continue
        path.append((filling, times))
        open_.append((left, so_far, islice(completions(left, capacity), branches)))
    return best


def _places(packing: Packing) -> np.ndarray:
    """For runs of equal pieces, in order: length, first number, first sequence, pieces in each, offset."""
    runs, taken, sequence = [], Counter(), 0
    for filling, times in packing:
        offset = 0
        for length, n in Counter(filling).items():
            runs.append((length, taken[length], sequence, n, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """The pieces with their ``sequence_id`` and their ``offset`` in that sequence, gapless from 0.

    Each piece has a ``length`` from 1 to the capacity. All columns are kept, but for any named like the new ones.
    An empty table gives an empty one.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*kept).alias("row"), F.col("length").cast("long").alias("length"))
    rows = saved(rows.withColumn("number", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in rows.groupBy("length").count().limit(capacity + 2).collect():
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece of length {length} does not fit sequences of {capacity}")
        counts[length] = n
    places = _places(plan_packing(counts, capacity))
    ranged = stored_in_ranges(rows, ["length", "number"], "piece-ranges")
    numbered = with_positions(ranged, ["length"], "number").select("row", "length", "position")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("position").to_numpy() - 1
            run = places[np.searchsorted(first, length << 48 | number, "right") - 1]
            sequence, within = np.divmod(number - run[:, 1], run[:, 3])
            new = [pa.array(run[:, 2] + sequence), pa.array(run[:, 4] + within * length)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *new], ["row", "sequence_id", "offset"])

    row_type = rows.schema["row"].dataType.simpleString()
    placed = numbered.mapInArrow(place, f"row {row_type}, sequence_id long, offset long")
    return placed.select("row.*", "sequence_id", "offset")


def token_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and all ids in a row, as binary."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    rows = packed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("length"))
    ids = F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["ids"]))
    return rows.select("sequence_id", "length", ids.alias("ids"))
