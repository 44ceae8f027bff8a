"""Dispatch scheduling: split plan quantities, capped plan lists, the timers of strategies.

These jobs read settings that the original jobs only stored: a plan's
split flag and number of parts, its dispatch count and make-date window,
and a strategy's timer, validity dates and priority.  Text settings are
read strictly - a quantity is one or more ASCII digits, a date is
``yyyy-MM-dd`` - and a setting that does not read that way is treated as
absent, never guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.eligibility import is_eligible
from leadlake.operators.ranges import stored_in_ranges
from leadlake.plans.audience import plan_matches

# One or more ASCII digits and nothing else.
DIGITS = r"\A[0-9]+\z"
# A calendar date written yyyy-MM-dd.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Values of a yes/no flag that mean yes.
YES = ("是", "Y")


def whole_number(c) -> "F.Column":
    """A text setting as a non-negative integer, or null when it is not plain digits (or too large)."""
    return F.when(c.rlike(DIGITS), c.try_cast("long"))


def iso_date(c) -> "F.Column":
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def jihua_split_dispatch(jihua: DataFrame) -> DataFrame:
    """Each current dispatch plan's quantity split into its parts: one row per part size.

    A plan is split when its flag says yes and its number of parts is a
    positive whole number; otherwise it is one part.  Parts differ by at
    most one lead and sum to the quantity, so a plan has one or two part sizes:
    ``n_with_size`` parts, from ``first_part`` on, hold ``part_quantity`` leads each.
    Earlier parts are the larger ones.  A quantity that is not a whole number gives a null size.
    """
    parts = whole_number(F.col("chaijiefenshu"))
    split = F.coalesce(F.col("shifouchaijie").isin(*YES) & (parts > 0), F.lit(False))
    base = jihua.select(
        "id",
        "xiafariqi",
        whole_number(F.col("xiafaliang")).alias("quantity"),
        F.when(split, parts).otherwise(F.lit(1)).cast("long").alias("n_parts"),
        split.alias("split"),
    )
    n, size = F.col("n_parts"), F.expr("quantity div n_parts")
    larger = F.coalesce(F.col("quantity") % n, F.lit(0))

    def row(first, count, quantity):
        return F.struct(first.alias("first_part"), count.alias("n_with_size"), quantity.alias("part_quantity"))

    sizes = F.array(row(F.lit(1).cast("long"), larger, size + 1), row(larger + 1, n - larger, size))
    return base.select(
        "id", "xiafariqi", "n_parts", "split", "quantity", F.inline(F.filter(sizes, lambda s: s["n_with_size"] > 0))
    )


def plan_dispatch_capped(leads: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Each plan's dispatch list on date ``as_of``, capped at its dispatch count.

    A plan dispatches when ``as_of`` lies in its make-date window
    ``[smakedate, emakedate]`` (a missing or unreadable bound leaves that
    side open).  A plan with a whole-number ``downcount`` takes that many of
    its leads, lowest lead id first; without one it takes all of them, and ``position`` is null.

    The matches are cut into ranges of (plan, lead id) of similar size and written
    to the shared work folder, so that the ranges stay the same when a task is repeated.
    A count per range tells how many of the plan's leads lie before it.  Leads are then ranked
    within their range only, so a plan that reaches the whole pool is ranked by many tasks.
    """
    day = F.lit(as_of).cast("date")
    lo, hi = iso_date(F.col("smakedate")), iso_date(F.col("emakedate"))
    active = plans.where((lo.isNull() | (lo <= day)) & (hi.isNull() | (day <= hi)))
    caps = active.select("downplancode", whole_number(F.col("downcount")).alias("cap"))
    uncapped = active.where(whole_number(F.col("downcount")).isNull())
    capped = active.where(whole_number(F.col("downcount")) > 0)

    matches = plan_matches(leads, capped, ["id", "phone"])
    ranged = stored_in_ranges(matches, ["downplancode", "id"], "dispatch-ranges")

    earlier = Window.partitionBy("downplancode").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy("downplancode", "range")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(caps, "downplancode")
        .where(F.col("before") < F.col("cap"))
        .select("downplancode", "range", "before", "cap")
    )
    within = Window.partitionBy("downplancode", "range").orderBy("id")
    listed = (
        ranged.join(ranges, ["downplancode", "range"])
        .withColumn("position", F.col("before") + F.row_number().over(within))
        .where(F.col("position") <= F.col("cap"))
        .select("downplancode", "id", "phone", "position")
    )
    rest = plan_matches(leads, uncapped, ["id", "phone"])
    return listed.unionByName(rest.withColumn("position", F.lit(None).cast("long")))


# Strategy timers seen in practice: "HH:mm", a six-field cron expression
# "sec min hour * * ?" that fires daily, or the word for "daily" (每日), which
# runs at the start of the day.
_HHMM = r"\A([01][0-9]|2[0-3]):([0-5][0-9])\z"
_CRON_DAILY = r"\A([0-5]?[0-9]) ([0-5]?[0-9]) ([01]?[0-9]|2[0-3]) \* \* \?\z"
DAILY_WORD = "每日"


def timer_time(c) -> "F.Column":
    """Seconds after midnight at which a daily timer fires, or null when unreadable."""
    hhmm = F.regexp_extract(c, _HHMM, 1).cast("int") * 3600 + F.regexp_extract(c, _HHMM, 2).cast("int") * 60
    cron = (
        F.regexp_extract(c, _CRON_DAILY, 3).cast("int") * 3600
        + F.regexp_extract(c, _CRON_DAILY, 2).cast("int") * 60
        + F.regexp_extract(c, _CRON_DAILY, 1).cast("int")
    )
    return (
        F.when(c.rlike(_HHMM), hhmm)
        .when(c.rlike(_CRON_DAILY), cron)
        .when(c == F.lit(DAILY_WORD), F.lit(0))
    )
