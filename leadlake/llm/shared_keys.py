"""How often 64-bit keys occur over all documents, asked and answered by blocks of documents.

A block sends each of its distinct keys once, packed by range of keys. A range adds up what
all blocks sent and answers every block with the totals in the order of its keys. A key that
occurs in a third of all rows thus costs one entry per block, not one per occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED_SCHEMA = "block int, range int, keys binary, counts binary"
TOTALS_SCHEMA = "block int, range int, totals binary"


def _shift(n_ranges: int, width: int) -> np.uint64:
    """How many low bits a key loses so that what sets it apart within its range fits ``width`` bytes."""
    return np.uint64(max(0, 65 - n_ranges.bit_length() - 8 * width))


def pack(block: int, keys: np.ndarray, n_ranges: int, width: int = 8) -> pa.Table:
    """A block's rows to send: its distinct keys in ascending order and how often each occurs in it.

    With a ``width`` below 8 bytes, keys that differ only in their last bits are counted together. That
    suits callers for which a total may be too high now and then.
    """
    keys, counts = np.unique(keys, return_counts=True)
    counts = counts.astype(np.uint32)
    first = np.array([(i << 64) // n_ranges for i in range(1, n_ranges)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(keys, first), [len(keys)]])
    full = np.flatnonzero(np.diff(cuts))
    within = keys - np.concatenate([np.zeros(1, np.uint64), first]).repeat(np.diff(cuts))
    short = np.ascontiguousarray((within >> _shift(n_ranges, width)).view(np.uint8).reshape(-1, 8)[:, :width])
    return pa.table(
        {
            "block": pa.array(np.full(len(full), block, np.int32)),
            "range": pa.array(full.astype(np.int32)),
            "keys": pa.array([short[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()),
            "counts": pa.array([counts[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()),
        }
    )


def _add_up(rows: pa.Table) -> pa.Table:
    counts = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows["counts"]]
    ends = np.cumsum([len(x) for x in counts])
    counts = np.concatenate(counts)
    short = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in rows["keys"]]).reshape(len(counts), -1)
    keys = np.zeros((len(counts), 8), np.uint8)
    keys[:, : short.shape[1]] = short
    keys = keys.view(np.uint64).ravel()
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sums = np.minimum(np.add.reduceat(counts[order].astype(np.uint64), starts), 2**32 - 1).astype(np.uint32)
    totals = np.empty(len(order), np.uint32)
    totals[order] = np.repeat(sums, np.diff(np.append(starts, len(order))))
    answers = pa.array([x.tobytes() for x in np.split(totals, ends[:-1])], pa.binary())
    return pa.table({"block": rows["block"], "range": rows["range"], "totals": answers})


def key_totals(packed: DataFrame) -> DataFrame:
    """Answer every packed row with its keys' totals over all blocks."""
    return packed.groupBy("range").applyInArrow(_add_up, TOTALS_SCHEMA)


def unpack(keys: np.ndarray, totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct keys in ascending order, and their totals from the answers to it."""
    answers = totals.sort_by("range")["totals"]
    flat = [np.frombuffer(x.as_buffer(), np.uint32) for x in answers]
    return np.unique(keys), np.concatenate([*flat, np.zeros(0, np.uint32)])

