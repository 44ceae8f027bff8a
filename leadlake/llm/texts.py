"""Texts as byte arrays: words, hashes and blocks, computed for many documents at once.

A word is a longest run of characters other than space and the control characters
tab to carriage return. These separators are single bytes in UTF-8, so words are found
on the encoded bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The separators as a character class of Java and Python patterns, and its complement.
SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

#: Documents are looked at in slices of about this many bytes, to bound the arrays in memory.
SLICE_BYTES = 1 << 17

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_STOP = np.zeros(256, bool)
_IS_STOP[list(b",.;:!?")] = True
_IS_ALPHANUMERIC = np.array([chr(i).isascii() and chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20_011)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


class Words(NamedTuple):
    """Words of consecutive documents: their lower-cased bytes, places and documents."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    document: np.ndarray


def string_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings in a row, and each string's offset; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``limit`` bytes each; a longer document stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def sliced(batch: pa.RecordBatch, text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """A batch's rows in slices of about ``limit`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    for first, last in slices(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), limit):
        yield batch.slice(first, last - first)


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, stops: bool = False) -> Words:
    """The words of the documents that ``offsets`` cuts ``data`` into.

    With ``stops``, a word also ends between an ASCII letter or digit and one of ``,.;:!?``.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if stops:
        cut[1:-1] |= _IS_ALPHANUMERIC[data[:-1]] & _IS_STOP[data[1:]]
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(_LOWER[data] if lower else data, start, end, document)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, so that any of their bits can pick a bucket."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first n powers of a number, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several runs in a flat array, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def word_column(words: Words) -> pa.Array:
    """The words as an Arrow column of strings."""
    lengths = words.end - words.start
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    letters = words.data[ragged(words.start, lengths)]
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(letters))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    length = words.end - words.start
    if not len(length):
        return np.zeros(0, np.uint64)
    first = np.concatenate([[0], np.cumsum(length)[:-1]])
    within = np.arange(int(length.sum())) - np.repeat(first, length)
    letters = words.data[np.repeat(words.start, length) + within]
    return mix(np.add.reduceat(_BYTE_VALUES[letters] * powers(int(length.max()))[within], first) + length.astype(np.uint64))


def window_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes that begin at each start."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data)), out=sums[1:])
    # The base is odd and so has an inverse, whose powers bring every window to the same exponent.
    return mix((sums[starts + length] - sums[starts]) * powers(len(data), _INVERSE)[starts])


def block_of(n_blocks: int, *columns: str | Column) -> Column:
    """A document's block: rows spread evenly by a hash of the given columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_blocks)).cast("int")


def count_blocks(docs: DataFrame, text: str = "text", block_bytes: int = 4 << 20) -> int:
    """How many blocks of about ``block_bytes`` the texts fill."""
    total = docs.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"]
    return max(1, -(-(total or 0) // block_bytes))
