"""Leads given to timed strategies: who gets which lead on which day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.eligibility import is_eligible
from leadlake.operators.ranges import stored_in_ranges, with_positions
from leadlake.plans.dispatch import DIGITS, iso_date, timer_time

# What a lead and a strategy must have in common: the lead's column and the strategy's field.
FIT = {"infotype": "mingdanleixing", "dataprovince": "shujuguishusheng", "datacity": "shujuguishushi"}
# How many positions one row stands for before they are listed one by one.
STRETCH = 10_000


def _quantity(text):
    """Plain digits as a number; digits too many for one stand for more leads than there are."""
    return F.when(text.rlike(DIGITS), F.coalesce(text.try_cast("long"), F.lit(2**62)))


def _run_order():
    """Order of one day's runs: time, then priority (高, then numbers, then anything else), then id."""
    timer, priority = F.col("dingshiqi"), F.col("youxianji")
    # Only timers that fire on the full minute are read; all others run at midnight.
    time = F.when(~timer.rlike(r"\A[0-9]+ ") | timer.startswith("0 "), timer_time(timer))
    number = F.when(priority.rlike(DIGITS), F.regexp_replace(priority, r"\A0+", ""))
    return F.struct(
        F.coalesce(time, F.lit(0)).alias("time"),
        F.when(priority == "高", 0).when(number.isNotNull(), 1).otherwise(2).alias("kind"),
        F.length(number).alias("digits"),
        number.alias("number"),
        F.col("id").alias("id"),
    )


def _strategies(celue: DataFrame) -> DataFrame:
    """The strategies that take leads: both dates are readable and the quantity is plain digits above zero."""
    return celue.select(
        F.col("id").alias("strategy_id"),
        *[F.col(field).alias(column) for column, field in FIT.items()],
        iso_date(F.col("youxiaoqiqishi")).alias("first_day"),
        iso_date(F.col("youxiaoqijiezhi")).alias("last_day"),
        _quantity(F.col("xiafaliang")).alias("quantity"),
        _run_order().alias("run_order"),
    ).where((F.col("first_day") <= F.col("last_day")) & (F.col("quantity") > 0))


def _runs(strategies: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each strategy's daily runs, with the number of leads that the runs ``before`` asked for.

    ``sizes`` has the number of free leads of each group. Runs that can only find an emptied group are left out.
    """
    groups = list(FIT)
    strategies = strategies.join(sizes, groups)
    # After n_leads / quantity days a strategy alone has emptied its group; later runs find nothing.
    strategies = strategies.withColumn("quantity", F.least("quantity", "n_leads"))
    useful_days = F.least(F.ceil(F.col("n_leads") / F.col("quantity")), F.datediff("last_day", "first_day") + 1)
    days = F.sequence("first_day", F.date_add("first_day", (useful_days - 1).cast("int")))
    runs = strategies.withColumn("run_date", F.explode(days))

    earlier_days = Window.partitionBy(*groups).orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    by_day = runs.groupBy(*groups, "run_date").agg(F.sum("quantity").alias("n"))
    by_day = by_day.select(*groups, "run_date", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("days_before"))
    earlier_runs = Window.partitionBy(*groups, "run_date").orderBy("run_order").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("runs_before", F.coalesce(F.sum("quantity").over(earlier_runs), F.lit(0)))
    before = (F.col("days_before") + F.col("runs_before")).alias("before")
    return runs.join(by_day, [*groups, "run_date"]).select(
        *groups, "strategy_id", "run_date", "quantity", "n_leads", before
    )


def day_schedule(celue: DataFrame, leads: DataFrame, day) -> DataFrame:
    """The strategies that take leads on a day, sorted in run order, with the leads that each finds and takes.

    ``n_available`` is how many fitting leads all earlier runs, also of earlier days, have left, and ``n_dispatched``
    how many of them the strategy takes. These are the counts of :func:`strategy_assignments` for the day, but no
    lead is listed: the pool is read once, for the size of each group. ``celue`` has one row per id.
    """
    groups, day = list(FIT), F.lit(day).cast("date")
    sizes = leads.where(is_eligible()).groupBy(*groups).agg(F.count(F.lit(1)).alias("n_leads"))
    strategies = _strategies(celue)
    left = F.greatest(F.col("n_leads") - F.col("before"), F.lit(0))
    runs = _runs(strategies, sizes).where(F.col("run_date") == day).select(
        "strategy_id", left.alias("n_available"), F.least(left, F.col("quantity")).alias("n_dispatched")
    )
    running = strategies.where(day.between(F.col("first_day"), F.col("last_day")))
    run_at = F.timestamp_seconds(F.unix_timestamp(day.cast("timestamp")) + F.col("run_order.time"))
    return (
        running.join(runs, "strategy_id", "left")
        .orderBy("run_order")
        .select(
            F.col("strategy_id").alias("id"), run_at.alias("run_at"), "quantity",
            *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_available", "n_dispatched")],
        )
    )


def strategy_assignments(celue: DataFrame, leads: DataFrame) -> DataFrame:
    """The one strategy that gets each eligible lead, and the day: ``id, strategy_id, run_date``.

    A strategy runs daily within its validity dates and takes up to its quantity of fitting leads that
    no earlier run took, lowest id first.  Leads fit by list type, province and city, so runs compete
    only within such a group, and each takes the next stretch of the group's leads in id order.  Where
    a stretch begins follows from the quantities of the runs before it: summed by day, then within the day.
    The stretches' positions are joined to the leads' positions one to one, so no group meets in one task.
    """
    groups = list(FIT)
    free = leads.where(is_eligible()).select("id", *groups).dropna(subset=groups)
    ranged = stored_in_ranges(free, [*groups, "id"], "assignment-ranges")
    sizes = ranged.groupBy(*groups).agg(F.count(F.lit(1)).alias("n_leads"))

    before = F.col("before")
    taken = _runs(_strategies(celue), sizes).where(before < F.col("n_leads")).select(
        *groups, "strategy_id", "run_date",
        (before + 1).alias("first"), F.least(before + F.col("quantity"), F.col("n_leads")).alias("last"),
    )
    stretches = taken.withColumn("first", F.explode(F.sequence("first", "last", F.lit(STRETCH).cast("long"))))
    stretches = stretches.repartition(*groups, "first")
    ends = F.least(F.col("first") + STRETCH - 1, F.col("last"))
    positions = stretches.select(
        *groups, "strategy_id", "run_date", F.explode(F.sequence(F.col("first"), ends)).alias("position")
    )
    placed = with_positions(ranged, groups, "id")
    return placed.join(positions, [*groups, "position"]).select("id", "strategy_id", "run_date")
