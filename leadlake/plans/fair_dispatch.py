"""The lead pool handed out to all competing plans at once.

Which plans a lead fits is all that matters for sharing leads out, so leads are first counted by their set of
plans.  A set whose leads are shared unfairly shares them out anew, filling its plans to one level as water
would.  Each such step brings the plans' totals closer together, so this ends with nothing unfair left.

Unfair sets are settled in tasks of bounded size.  Where there are more of them, tasks work side by side, each
closing its part of the gaps between the totals that all of them know; few sets are left unfair by that, and these
are settled together.  Only the plans' totals pass through the driver.  Last, every lead looks up its plan by its
number within its set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.ranges import stored_in_ranges, with_positions
from leadlake.plans.audience import plan_matches
from leadlake.plans.dispatch import DIGITS
from leadlake.schemas import LEAD_COLUMNS
from leadlake.sources.tables import written

# Sets of plans that one task settles.
TASK_SETS = 50_000

# Stands for "no limit"; far above any pool, and sums of it still fit 64 bits.
NO_LIMIT = 2**50

# What a plan may get less than another that took leads it fits too: one lead, or this share.
TOLERANCE = 0.1

GIVEN = "1"


def dispatch_limit(downcount: Column) -> Column:
    """How many leads a plan may get: no limit if null, none if the text isn't ASCII digits only."""
    number = F.least(F.coalesce(downcount.try_cast("decimal(38,0)"), F.lit(NO_LIMIT)), F.lit(NO_LIMIT)).cast("long")
    return F.when(downcount.isNull(), F.lit(NO_LIMIT)).when(downcount.rlike(DIGITS), number).otherwise(F.lit(0)).cast("long")


def fill_level(others: np.ndarray, limits: np.ndarray, n: int) -> np.ndarray:
    """Share ``n`` leads out among plans that have ``others`` already, the emptiest first, none above its limit."""
    room = np.clip(limits - others, 0, n)
    if room.sum() <= n:
        return room
    # How much lies below each level at which a plan starts or stops to fill; between these it grows evenly.
    levels = np.unique(np.concatenate([others, others + room]))
    below = np.clip(levels[:, None] - others, 0, room).sum(axis=1)
    i = np.searchsorted(below, n, "right") - 1
    filling = (others <= levels[i]) & (others + room > levels[i])
    level = levels[i] + (n - below[i]) // max(1, np.count_nonzero(filling))
    share = np.clip(level - others, 0, room)
    open_ = np.flatnonzero((others + share == level) & (share < room))
    share[open_[: n - share.sum()]] += 1
    return share


def is_unfair(shares: np.ndarray, totals: np.ndarray, limits: np.ndarray, n: int) -> bool:
    """Whether a set has leads left for an open plan, or gave some to a plan that has clearly more than an open one."""
    open_ = totals < limits
    if not open_.any():
        return False
    least = totals[open_].min()
    most = totals[shares > 0].max(initial=0)
    return shares.sum() < n or (most - least >= 2 and most - least > TOLERANCE * most)


def settle(members: list, sizes: list, shares: list, totals: np.ndarray, limits: np.ndarray) -> None:
    """Share sets of leads out until none is unfair.  Works on ``shares`` and ``totals``."""
    again = True
    while again:
        again = False
        for i, plans in enumerate(members):
            if is_unfair(shares[i], totals[plans], limits[plans], sizes[i]):
                others = totals[plans] - shares[i]
                shares[i] = fill_level(others, limits[plans], sizes[i])
                totals[plans] = others + shares[i]
                again = True


def _columns(table: pa.Table | pa.RecordBatch) -> tuple[list, list, list]:
    """The sets' plans, numbers of leads, and shares."""
    arrays = ([np.array(x, np.int64) for x in table.column(name).to_pylist()] for name in ("plans", "shares"))
    plans, shares = arrays
    return plans, table.column("n").to_pylist(), shares


def _unfair(sets: DataFrame, totals: np.ndarray, limits: np.ndarray) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*_columns(batch), strict=True)
            yield batch.filter(pa.array([is_unfair(s, totals[p], limits[p], n) for p, n, s in rows], pa.bool_()))

    return sets.mapInArrow(keep, sets.schema)


def _settled(unfair: DataFrame, n_tasks: int, totals: np.ndarray, limits: np.ndarray) -> DataFrame:
    """``set, new``: the sets' new shares, found by tasks that each close an equal part of the gaps."""

    def share_out(table: pa.Table) -> pa.Table:
        # Sets with little choice come first, the others then fill what these leave.
        table = table.take(pa.array(np.argsort([len(p) for p in table["plans"]], kind="stable")))
        part = totals // n_tasks
        plans, sizes, shares = _columns(table)
        settle(plans, sizes, shares, part, part + (limits - totals) // n_tasks)
        return pa.table({"set": table["set"], "new": pa.array([s.tolist() for s in shares], pa.list_(pa.int64()))})

    tasks = unfair.withColumn("task", F.pmod(F.xxhash64("set"), F.lit(n_tasks)))
    return tasks.groupBy("task").applyInArrow(share_out, "set long, new array<long>")


def _shared_out(sets: DataFrame, limits: np.ndarray, task_sets: int) -> DataFrame:
    """The sets ``set, plans, n`` with the ``shares`` of their plans."""
    sets = sets.withColumn("shares", F.transform("plans", lambda _: F.lit(0).cast("long")))
    before = None
    while True:
        totals = np.zeros(len(limits), np.int64)
        by_plan = sets.select(F.explode(F.arrays_zip("plans", "shares")).alias("s")).groupBy("s.plans").agg(F.sum("s.shares"))
        for plan, total in by_plan.collect():
            totals[plan] = total
        unfair = written(_unfair(sets, totals, limits), "unfair-sets")
        n_unfair = unfair.count()
        if not n_unfair:
            return sets
        n_tasks = -(-n_unfair // task_sets)
        if before is not None and n_unfair > before // 2:
            # Gaps smaller than the number of tasks are closed by one task after the other.
            unfair, n_tasks = unfair.orderBy(F.rand()).limit(task_sets), 1
        before = n_unfair
        new = _settled(unfair, n_tasks, totals, limits)
        sets = written(sets.join(new, "set", "left").withColumn("shares", F.coalesce("new", "shares")).drop("new"), "plan-shares")


def dispatch_assignments(leads: DataFrame, plans: DataFrame, task_sets: int = TASK_SETS) -> DataFrame:
    """``id, downplancode``: each lead that some plan can still take, and the one plan that gets it.

    No plan gets more than its dispatch count.  A lead never goes to a plan while another one that it fits is below its
    limit and has at least two leads and over 10% fewer.
    """
    limits = sorted(plans.select("downplancode", dispatch_limit(F.col("downcount"))).collect())
    schema = "plan int, downplancode string"
    numbers = plans.sparkSession.createDataFrame([(i, code) for i, (code, _) in enumerate(limits)], schema)
    fits = plan_matches(leads, plans, ["id"]).join(numbers, "downplancode")
    fits = written(fits.groupBy("id").agg(F.array_sort(F.collect_list("plan")).alias("plans")), "plans-per-lead")
    sets = fits.groupBy("plans").agg(F.count(F.lit(1)).alias("n"))
    sets = written(sets.withColumn("set", F.monotonically_increasing_id()), "plan-sets")
    shared = _shared_out(sets, np.array([limit for _, limit in limits], np.int64), task_sets)

    numbered = fits.join(sets.select("plans", "set"), "plans").select("set", "id")
    numbered = with_positions(stored_in_ranges(numbered, ["set", "id"], "leads-of-sets"), ["set"], "id")
    # A set's first leads go to its first plan, and so on.
    upto = F.transform("shares", lambda _, i: F.aggregate(F.slice("shares", 1, i + 1), F.lit(0).cast("long"), lambda a, x: a + x))
    runs = shared.select("set", F.arrays_zip("plans", upto.alias("upto")).alias("runs"))
    plan = F.get(F.filter("runs", lambda r: F.col("position") <= r["upto"]), 0)["plans"]
    return numbered.join(runs, "set").select("id", plan.alias("plan")).join(numbers, "plan").select("id", "downplancode")


def dispatched_pool(leads: DataFrame, given: DataFrame) -> DataFrame:
    """The pool with the leads given out marked as dispatched; all else is unchanged."""
    marked = leads.join(given.select("id", F.lit(GIVEN).alias("state")), "id", "left")
    return marked.select(*[F.coalesce("state", c).alias(c) if c == "downstate" else F.col(c) for c in LEAD_COLUMNS])
