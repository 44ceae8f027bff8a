"""Reviewing dispatch plans: what each criterion costs, and which plans are needless."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.criteria import ANCHOR_PRIORITY, CRITERIA, CRITERIA_CELLS
from leadlake.functions.eligibility import FLAG_VALUES
from leadlake.plans.audience import MAX_BROADCAST_PLANS, leads_by_anchor
from leadlake.sources.tables import written


def _active_rules() -> Column:
    """A plan's active rules with their cell and value, the most selective lead columns first."""
    rules = [
        F.struct(F.lit(i).alias("rule"), F.lit(CRITERIA[i][0]).alias("cell"), F.col(CRITERIA[i][0]).alias("value"))
        for i in ANCHOR_PRIORITY
    ]
    return F.filter(F.array(*rules), lambda rule: rule["value"].isNotNull())


def _first_failed(cells) -> Column:
    """The first of the plan cells (prefixed ``p_``) that a joined lead fails, or null."""
    first = F
    for cell in cells:
        wanted = F.col(f"p_{cell}")
        failed = reduce(lambda a, b: a | b, [~wanted.eqNullSafe(F.col(column)) for c, column in CRITERIA if c == cell])
        first = first.when(wanted.isNotNull() & failed, F.lit(cell))
    return first


def plan_criterion_costs(leads: DataFrame, plans: DataFrame, max_broadcast_plans: int = MAX_BROADCAST_PLANS) -> DataFrame:
    """Per plan and active criterion: the leads it reaches, and those it would reach without that criterion.

    A lead counts for one or the other if it fails one cell at most.  It then meets the first of any two cells,
    or the second, so each plan is joined with the leads on the values of its two most selective cells, and
    leads that meet both are dropped from the second join.  The pool is read once.  Without its only criterion a
    plan reaches every eligible lead; these are counted beside, by a nameless plan that has no criteria.
    """
    rules = _active_rules()
    first = F.get("rules", 0)
    second = F.get(F.filter("rules", lambda rule: rule["cell"] != first["cell"]), 0)
    cells = [F.col(c).alias(f"p_{c}") for c in CRITERIA_CELLS]
    ruled = plans.select("downplancode", *cells, rules.alias("rules")).where(F.size("rules") > 0)
    anchored = ruled.select("*", F.posexplode(F.array_compact(F.array(first, second))).alias("nth", "anchor"))
    anchored = anchored.select("*", "anchor.rule", "anchor.value", first["rule"].alias("first_rule"), first["value"].alias("first_value"))
    nameless = plans.sparkSession.range(1).select(F.lit(0).alias("nth"), F.lit(-1).alias("rule"), F.lit("").alias("value"))
    anchored = anchored.drop("rules", "anchor").unionByName(nameless, allowMissingColumns=True)

    usage = anchored.groupBy("rule").count().collect()
    side = F.broadcast(anchored) if sum(r["count"] for r in usage) <= 2 * max_broadcast_plans else anchored
    expanded = leads_by_anchor(leads, sorted(r["rule"] for r in usage), [])
    joined = expanded.join(side, (F.col("a_rule") == F.col("rule")) & (F.col("a_value") == F.col("value")))
    by_rule = F.array(*[F.col(lead_column) for _, lead_column in CRITERIA])
    met_first = F.col("first_value").eqNullSafe(F.get(by_rule, F.col("first_rule")))
    # The first and the last cell that a lead fails are the same one if it fails one at most.
    near = joined.where(((F.col("nth") == 0) | ~met_first) & _first_failed(CRITERIA_CELLS).eqNullSafe(_first_failed(reversed(CRITERIA_CELLS))))
    counts = near.groupBy("downplancode", _first_failed(CRITERIA_CELLS).alias("criterion")).agg(F.count(F.lit(1)).alias("n"))
    # At most one row per plan and criterion, read three times.
    counts = written(counts, "criterion-costs")

    reached = counts.where("downplancode IS NOT NULL AND criterion IS NULL").select("downplancode", F.col("n").alias("reached"))
    eligible = counts.where("downplancode IS NULL").agg(F.sum("n")).first()[0] or 0
    active = ruled.select("downplancode", F.array_distinct(F.transform("rules", lambda rule: rule["cell"])).alias("cells"))
    rows = active.select("downplancode", F.size("cells").alias("n_cells"), F.explode("cells").alias("criterion"))
    rows = rows.join(reached, "downplancode", "left").join(counts, ["downplancode", "criterion"], "left")
    n_leads = F.coalesce("reached", F.lit(0))
    n_without = F.when(F.col("n_cells") == 1, F.lit(eligible)).otherwise(n_leads + F.coalesce("n", F.lit(0)))
    return rows.select("downplancode", "criterion", n_leads.alias("n_leads"), n_without.cast("long").alias("n_without"))


def plan_containment(plans: DataFrame) -> DataFrame:
    """Pairs of plans where the inner plan's audience lies inside the outer one's, whatever leads the pool holds.

    That is so when the inner plan has all criteria of the outer one, or contradicts eligibility and so
    reaches nobody.  Eligibility demands partner input 'N' anyway, so that criterion restricts nothing.

    A plan can only lie inside another if it has that one's most selective criterion, so plans are joined on it
    and the other criteria compared for the pairs found.
    """
    flag = F.col("isptninput")
    dead = F.coalesce(flag != F.lit(FLAG_VALUES["isptninput"]), F.lit(False))
    criteria = F.filter(_active_rules(), lambda rule: rule["cell"] != "isptninput")
    key = F.transform(criteria, lambda rule: F.struct(rule["cell"].alias("cell"), rule["value"].alias("value")))
    rows = plans.select("downplancode", dead.alias("dead"), F.array_distinct(key).alias("criteria"))

    def mark(name: str) -> Column:
        return F.array(F.struct(F.lit(name).alias("cell"), F.lit("").alias("value")))

    # Beside criteria, plans meet under two marks: "any" of plans that restrict nothing, "none" of those that reach nobody.
    inner_keys = F.when(F.col("dead"), mark("none")).otherwise(F.concat("criteria", mark("any")))
    first = F.when(F.size("criteria") > 0, F.slice("criteria", 1, 1)).otherwise(mark("any"))
    outer_keys = F.when(F.col("dead"), mark("none")).otherwise(F.concat(first, mark("none")))

    def side(name: str, keys: Column) -> DataFrame:
        return rows.select(F.explode(keys).alias("key"), *[F.col(c).alias(f"{name}_{c}") for c in rows.columns])

    pairs = side("inner", inner_keys).join(side("outer", outer_keys), "key")
    inside = F.col("inner_dead") | (F.size(F.array_except("outer_criteria", "inner_criteria")) == 0)
    alike = F.size("inner_criteria") == F.size("outer_criteria")
    same = F.when(F.col("inner_dead"), F.col("outer_dead")).otherwise(alike)
    pairs = pairs.where(inside & (F.col("inner_downplancode") != F.col("outer_downplancode")))
    return pairs.select(F.col("inner_downplancode").alias("inner_plan"), F.col("outer_downplancode").alias("outer_plan"), same.alias("same"))
