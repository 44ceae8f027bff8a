"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words. A document's expected number of copies is its
source's target over the source's size. The whole part is taken for certain. The fractional
parts are inclusion probabilities, which the cube method turns into zeros and ones while it
keeps both the expected number of words and the expected number of documents.

Each source is cut into blocks by a hash of the document, so that a source holding most rows
is worked on by many tasks. A block leaves at most two documents undecided. These go on to
the next level, until one block per source holds the last few.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.tables import saved
from leadlake.llm.texts import WORD

MOST_COPIES = 3
BLOCK_ROWS = 4096


def word_count(text: str | Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(units: DataFrame, weights: Sequence[float], most_copies: int = MOST_COPIES) -> DataFrame:
    """Each source's number, size and target, from rows with ``source`` and ``size``.

    Sources in ascending order, null last, weigh ``weights`` in turn and share the size of all.
    A target stops at ``most_copies`` times its source's size, and the excess goes to the others
    by weight. Put in order of size over weight, the sources that stop come first, so the level
    of all others follows from running sums over the one row per source.
    """
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sources.withColumn("source_no", number)
    first = (F.col("source_no") - 1) % len(weights) + 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), first)
    most = (most_copies * F.col("source_size")).cast("double")
    in_order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stopped = F.coalesce(F.sum("most").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) - stopped) / open_weight
    sources = sources.withColumns({"weight": weight, "most": most}).withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    shared = F.first(fits, ignorenulls=True).over(whole)
    target = F.least("most", F.coalesce(shared * F.col("weight"), F.col("most"))).alias("target")
    return sources.select("source", "source_no", "source_size", "n_rows", target)


def flight(chances: np.ndarray, balanced: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 while the sums of ``balanced`` columns, weighted by chance, stay.

    With k columns, k + 1 undecided units always have a direction that keeps all k sums. Going
    along it until a chance reaches 0 or 1 decides a unit; which of the two ways is drawn so
    that every chance stays as expected. At most k units remain undecided.
    """
    chances = chances.copy()
    k = balanced.shape[1]
    held: list[int] = []
    for unit in np.flatnonzero((chances > 0) & (chances < 1)):
        held.append(int(unit))
        if len(held) <= k:
            continue
        way = np.linalg.svd(balanced[held].T)[2][-1] if k != 2 else _plane_way(balanced[held])
        now = chances[held]
        with np.errstate(divide="ignore", invalid="ignore"):
            ups = np.where(way > 0, (1 - now) / way, np.where(way < 0, -now / way, np.inf))
            downs = np.where(way > 0, now / way, np.where(way < 0, (now - 1) / way, np.inf))
        up, down = ups.min(), downs.min()
        if random.random() * (up + down) < down:
            now, decided = now + up * way, int(ups.argmin())
        else:
            now, decided = now - down * way, int(downs.argmin())
        now = np.clip(now, 0, 1)
        now[decided] = np.round(now[decided])
        chances[held] = np.where(now < 1e-9, 0, np.where(now > 1 - 1e-9, 1, now))
        held = [u for u in held if 0 < chances[u] < 1]
    return chances


def _plane_way(rows: np.ndarray) -> np.ndarray:
    """A direction that keeps both sums of three units: the cross product of the two columns."""
    (a, x), (b, y), (c, z) = rows.tolist()
    way = np.array([b * z - c * y, c * x - a * z, a * y - b * x])
    largest = np.abs(way).max()
    # Columns in proportion leave a choice of directions; any that keeps their common sum will do.
    return way / largest if largest > 0 else np.array([b, -a, 0.0] if a or b else [1.0, -1.0, 0.0])


def land(chances: np.ndarray, balanced: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Decide the last few units in the way that changes the sums least, the first column's above all.

    ``expected`` holds the chances before the flight. If the first sum is still off, up to two units that were
    open to either outcome change theirs: the two that together make up for the most of it.
    """
    chances, left = chances.copy(), np.flatnonzero((chances > 0) & (chances < 1))
    ways = (np.arange(2 ** len(left))[:, None] >> np.arange(len(left))) & 1
    change = np.abs((ways - chances[left]) @ balanced[left])
    chances[left] = ways[np.lexsort(change.T[::-1])[0]]

    either = np.flatnonzero((expected > 0) & (expected < 1))
    off = float((chances - expected) @ balanced[:, 0])
    moves = np.append(balanced[either, 0] * (1 - 2 * chances[either]), 0.0)
    order = np.argsort(moves, kind="stable")
    fit = np.clip(np.searchsorted(moves[order], -off - moves), 1, len(moves) - 1) if len(moves) > 1 else None
    if fit is None:
        return chances
    one = np.tile(np.arange(len(moves)), 2)
    other = np.concatenate([order[fit], order[fit - 1]])
    rest = np.where(one == other, np.inf, np.abs(off + moves[one] + moves[other]))
    best = int(rest.argmin())
    if rest[best] < abs(off):
        changed = [either[i] for i in (one[best], other[best]) if i < len(either)]
        chances[changed] = 1 - chances[changed]
    return chances


def balanced_copies(units: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """How often each document goes into the mix, as column ``copies`` from 0 to 3.

    ``units`` has doc_id, source, size and ``tie``, which tells rows apart that share a document
    id. The result has these columns and source_size and target, one row for each row of ``units``.
    Rows alike in all columns may swap their numbers of copies. An equal table gives an equal
    mix, however its rows are stored. A null source is a source of its own. Sources without a
    word have target 0, and their documents are not taken.
    """
    units = units.select("doc_id", "source", "size", "tie")
    targets = source_targets(units, weights)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (
        units.join(targets.withColumnRenamed("source", "same"), F.col("source").eqNullSafe(F.col("same")))
        .withColumn("expected", expected)
        .withColumn("whole", F.floor("expected"))
        .withColumn("chance", F.col("expected") - F.col("whole"))
        .withColumn("n_blocks", F.ceil(F.col("n_rows") / BLOCK_ROWS).cast("int"))
        .drop("same", "expected", "n_rows")
    )
    spread = F.xxhash64("doc_id", "tie", F.lit(seed))

    def decide(rows: pa.Table) -> pa.Table:
        # Long documents first: the short ones after them can still make up for what they change.
        rows = rows.sort_by([("size", "descending"), *((name, "ascending") for name in ("spread", "doc_id", "tie"))])
        source_no, block, n_blocks = (rows[name][0].as_py() for name in ("source_no", "block", "n_blocks"))
        random = np.random.default_rng([seed, source_no, block, n_blocks])
        balanced = np.column_stack([rows["size"].to_numpy().astype(float), np.ones(len(rows))])
        expected = rows["chance"].to_numpy()
        chances = flight(expected, balanced, random)
        if n_blocks == 1:
            chances = land(chances, balanced, expected)
        return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chances, pa.float64()))

    done = None
    while True:
        rows = rows.withColumns({"spread": spread, "block": F.pmod(spread, "n_blocks").cast("int")})
        rows = saved(rows.groupBy("source_no", "block").applyInArrow(decide, rows.schema), "mix")
        decided = rows.filter(F.col("chance").isin(0.0, 1.0))
        done = decided if done is None else done.unionByName(decided)
        rows = rows.filter(~F.col("chance").isin(0.0, 1.0))
        if rows.isEmpty():
            break
        # Each block leaves two rows at most.
        rows = rows.withColumn("n_blocks", F.ceil(2 * F.col("n_blocks") / BLOCK_ROWS).cast("int"))
    copies = (F.col("whole") + F.col("chance")).cast("int").alias("copies")
    return done.select("doc_id", "source", "size", "tie", "source_size", "target", copies)


def document_units(docs: DataFrame) -> DataFrame:
    """The rows that ``balanced_copies`` takes, for documents with doc_id, source and text."""
    return docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("tie"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns, a document taken twice as two rows."""
    copies = balanced_copies(document_units(docs), weights, seed)
    copies = copies.groupBy(F.struct("doc_id", "source", "tie").alias("key")).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("n_rows")
    )
    # Rows alike in id, source and text share their copies out evenly.
    rows = docs.select(
        F.struct("doc_id", "source", F.xxhash64("text").alias("tie")).alias("key"), F.struct("*").alias("document")
    )
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    own = F.expr("copies div n_rows + if(nth <= copies % n_rows, 1, 0)")
    taken = rows.join(copies.filter("copies > 0"), "key").withColumn("own", own).filter("own > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "own"))).select("document.*")
