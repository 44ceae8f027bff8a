"""Dispatch plans against the lead pool.

A plan reaches the eligible leads that satisfy all its active criteria
(:mod:`leadlake.functions.criteria`).  One plan is answered with literal
predicates that reach the Parquet scan.  All plans at once are answered in
a single scan of the pool: a null plan cell is a wildcard, so there is no
common equi-join key, but every plan with a criterion has an *anchor* - its
most selective active rule - and a lead can only match plans whose anchor
value it holds.  Each eligible lead is expanded into one ``(rule, value)``
row per anchoring rule in use, equi-joined with the plans on their anchor,
and the remaining rules are checked on the joined rows.  The plan table is
broadcast when its row count is within a checked bound; beyond it the same
equi-join runs as a shuffle join (with AQE splitting skewed anchor values).
Work is proportional to the candidate pairs, never leads x plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.criteria import (
    CRITERIA,
    CRITERIA_CELLS,
    active_cells,
    active_rule_count,
    anchor_rule,
    anchor_value,
    plan_matches_lead,
    rule_predicate,
)
from leadlake.functions.eligibility import FLAG_VALUES, REASONS, fails, is_eligible
from leadlake.schemas import LEAD_COLUMNS, PLAN_COLUMNS
from leadlake.sources.tables import written

# Largest plan table that is broadcast to the lead scan (rows); plans are a
# few hundred narrow rows, so this leaves ample room.
MAX_BROADCAST_PLANS = 50_000


class UnknownPlanError(LookupError):
    """A plan code that no plan has."""


def plan_lookup(plans: DataFrame, code: str) -> DataFrame:
    """The plan row with this code, all 39 columns as stored (zero or one row)."""
    return plans.where(F.col("downplancode") == F.lit(code)).select(*PLAN_COLUMNS)


def fetch_plan(plans: DataFrame, code: str) -> dict:
    """Read one plan's cells to the driver (a single row); unknown codes are refused."""
    rows = plan_lookup(plans, code).select("downplancode", *CRITERIA_CELLS).limit(2).collect()
    if not rows:
        raise UnknownPlanError(f"no dispatch plan has code {code!r}")
    if len(rows) > 1:
        raise ValueError(f"plan code {code!r} is not unique")
    return rows[0].asDict()


def eligible_leads(leads: DataFrame) -> DataFrame:
    """Leads that may be dispatched at all, all columns unchanged."""
    return leads.where(is_eligible()).select(*LEAD_COLUMNS)


def plan_audience_leads(leads: DataFrame, plans: DataFrame, code: str) -> DataFrame:
    """``id, phone`` of the eligible leads one plan reaches."""
    plan = fetch_plan(plans, code)
    return leads.where(is_eligible() & rule_predicate(plan)).select("id", "phone")


def plan_audience_count(leads: DataFrame, plans: DataFrame, code: str) -> DataFrame:
    """One row: ``n_leads``, the eligible leads one plan reaches."""
    plan = fetch_plan(plans, code)
    return leads.where(is_eligible() & rule_predicate(plan)).agg(F.count(F.lit(1)).alias("n_leads"))


def _anchored_plans(plans: DataFrame) -> DataFrame:
    cells = [F.col(c).alias("p_" + c) for c in CRITERIA_CELLS]
    return plans.select(
        "downplancode", *cells, anchor_rule().alias("p_rule"), anchor_value().alias("p_value")
    )


def leads_by_anchor(leads: DataFrame, rules, lead_columns) -> DataFrame:
    """Each eligible lead once per given rule, with the rule's number ``a_rule`` and the lead's value ``a_value``.

    Rule -1 is that of plans without criteria; every lead meets it.
    """
    needed = list(dict.fromkeys([*lead_columns, *(lead_column for _, lead_column in CRITERIA)]))
    anchors = F.array(*[
        F.struct(F.lit(i).alias("rule"), (F.col(CRITERIA[i][1]) if i >= 0 else F.lit("")).alias("value"))
        for i in rules
    ])
    return (
        leads.where(is_eligible())
        .select(*needed, F.explode(anchors).alias("_a"))
        .select(*needed, F.col("_a.rule").alias("a_rule"), F.col("_a.value").alias("a_value"))
        .where(F.col("a_value").isNotNull())
    )


def plan_matches(
    leads: DataFrame,
    plans: DataFrame,
    lead_columns=("id",),
    max_broadcast_plans: int = MAX_BROADCAST_PLANS,
) -> DataFrame:
    """Every (plan, eligible lead) pair where the lead meets all the plan's criteria.

    Returns ``downplancode`` and the requested lead columns.
    """
    anchored = _anchored_plans(plans)
    # One small aggregate tells which anchoring rules are in use and how many
    # plans there are; it reads only the plan table.
    usage = anchored.groupBy("p_rule").count().collect()
    n_plans = sum(r["count"] for r in usage)
    rules = sorted(r["p_rule"] for r in usage)
    lead_columns = list(dict.fromkeys(lead_columns))
    if n_plans == 0:
        return leads.limit(0).select(F.lit(None).cast("string").alias("downplancode"), *lead_columns)
    expanded = leads_by_anchor(leads, rules, lead_columns)
    side = F.broadcast(anchored) if n_plans <= max_broadcast_plans else anchored
    joined = expanded.join(
        side,
        (F.col("a_rule") == F.col("p_rule")) & (F.col("a_value") == F.col("p_value")),
        "inner",
    )
    return joined.where(plan_matches_lead("p_")).select("downplancode", *lead_columns)


def _with_zero_counts(plans: DataFrame, counts: DataFrame, columns) -> DataFrame:
    out = plans.select("downplancode").join(counts, "downplancode", "left")
    return out.select(
        "downplancode", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns]
    )


def plan_audience_counts(leads: DataFrame, plans: DataFrame) -> DataFrame:
    """``downplancode, n_leads`` for every plan, zero for plans that reach nobody."""
    counts = plan_matches(leads, plans).groupBy("downplancode").agg(F.count(F.lit(1)).alias("n_leads"))
    return _with_zero_counts(plans, counts, ["n_leads"])


def all_plan_audience_leads(leads: DataFrame, plans: DataFrame) -> DataFrame:
    """Every plan paired with every lead it reaches: ``downplancode, id``."""
    return plan_matches(leads, plans, ["id"])


def plan_audience_by_province(leads: DataFrame, plans: DataFrame) -> DataFrame:
    """Each plan's reachable leads counted per lead province (null is a group)."""
    m = plan_matches(leads, plans, ["id", "dataprovince"])
    return m.groupBy("downplancode", "dataprovince").agg(F.count(F.lit(1)).alias("n_leads"))


def plan_audience_by_city(leads: DataFrame, plans: DataFrame) -> DataFrame:
    """Each plan's reachable leads counted per lead province and city."""
    m = plan_matches(leads, plans, ["id", "dataprovince", "datacity"])
    return m.groupBy("downplancode", "dataprovince", "datacity").agg(F.count(F.lit(1)).alias("n_leads"))


def plan_audience_phone_counts(leads: DataFrame, plans: DataFrame) -> DataFrame:
    """Per plan: reachable leads and distinct non-null phones among them.

    Leads are first counted per (plan, phone), so one pass over the matches gives both.
    """
    phones = plan_matches(leads, plans, ["phone"]).groupBy("downplancode", "phone").agg(F.count(F.lit(1)).alias("n"))
    counts = phones.groupBy("downplancode").agg(F.sum("n").alias("n_leads"), F.count("phone").alias("n_phones"))
    return _with_zero_counts(plans, counts, ["n_leads", "n_phones"])


def plan_overlap_counts(leads: DataFrame, plans: DataFrame) -> DataFrame:
    """Pairs of plans sharing leads, with the number shared (``plan_a < plan_b``).

    Leads reached by the same set of plans are counted together, and each set gives its
    pairs once.  A set holds at most one entry per plan.
    """
    per_lead = plan_matches(leads, plans, ["id"]).groupBy("id").agg(
        F.array_sort(F.collect_list("downplancode")).alias("reached_by")
    )
    sets = per_lead.groupBy("reached_by").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("reached_by", "n", F.posexplode("reached_by").alias("place", "plan_a"))
    others = F.slice("reached_by", F.col("place") + 2, F.size("reached_by"))
    pairs = firsts.select("plan_a", F.explode(others).alias("plan_b"), "n")
    return pairs.groupBy("plan_a", "plan_b").agg(F.sum("n").alias("n_shared"))


def _plans_per_lead(leads: DataFrame, plans: DataFrame, columns) -> DataFrame:
    """``n_plans`` for every eligible lead, 0 included, in one scan of the pool.

    A nameless plan without criteria is added, so that every eligible lead has a match; it is not counted.
    """
    cells = ["downplancode", *CRITERIA_CELLS]
    nameless = plans.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(c) for c in cells])
    matches = plan_matches(leads, plans.select(*cells).unionByName(nameless), columns)
    return matches.groupBy(*columns).agg(F.count("downplancode").alias("n_plans"))


def lead_plan_match_counts(leads: DataFrame, plans: DataFrame) -> DataFrame:
    """For every eligible lead: ``id, n_plans``, how many plans reach it (0 possible)."""
    return _plans_per_lead(leads, plans, ["id"])


def unmatched_eligible_leads(leads: DataFrame, plans: DataFrame) -> DataFrame:
    """Eligible leads no plan reaches: ``id, phone, dataprovince, datacity``."""
    counts = _plans_per_lead(leads, plans, ["id", "phone", "dataprovince", "datacity"])
    return counts.where(F.col("n_plans") == 0).drop("n_plans")


def plan_active_criteria(plans: DataFrame) -> DataFrame:
    """Per plan: its active criterion cells, its active rule count, and whether it contradicts eligibility."""
    return plans.select(
        "downplancode",
        active_cells().alias("criteria"),
        active_rule_count().cast("int").alias("n_rules"),
        _contradicts().alias("contradicts"),
    )


def _contradicts():
    return F.col("isptninput").isNotNull() & (F.col("isptninput") != F.lit(FLAG_VALUES["isptninput"]))


def dead_plans(leads: DataFrame, plans: DataFrame) -> DataFrame:
    """Plans that reach no lead, with the cause: ``contradiction`` or ``no_match``."""
    counts = plan_audience_counts(leads, plans).where(F.col("n_leads") == 0)
    cause = plans.select("downplancode", F.when(_contradicts(), "contradiction").otherwise("no_match").alias("cause"))
    return counts.join(cause, "downplancode").select("downplancode", "cause")


def ineligible_reason_counts(leads: DataFrame) -> DataFrame:
    """Per eligibility condition: leads failing it, and leads failing only it."""
    fail_cols = {r: fails(r) for r in REASONS}
    n_failed = reduce(lambda a, b: a + b, [c.cast("int") for c in fail_cols.values()])
    aggs = []
    for r, c in fail_cols.items():
        aggs.append(F.count_if(c).alias(f"{r}__all"))
        aggs.append(F.count_if(c & (n_failed == 1)).alias(f"{r}__only"))
    wide = leads.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(f"{r}__all").alias("n_leads"), F.col(f"{r}__only").alias("n_only"))
        for r in REASONS
    ])
    return wide.select(F.inline(rows)).select(
        "reason", F.col("n_leads").cast("bigint"), F.col("n_only").cast("bigint")
    )


def eligibility_flag_values(leads: DataFrame) -> DataFrame:
    """Per eligibility flag and raw stored value (null included): the number of leads."""
    flags = ["isblack", "isptninput", "string1", "downstate"]
    pairs = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("value")) for f in flags])
    return (
        leads.select(F.inline(pairs))
        .groupBy("flag", "value")
        .agg(F.count(F.lit(1)).alias("n_leads"))
    )


def pool_duplicate_phones(leads: DataFrame) -> DataFrame:
    """Phones held by two or more pool leads, with how many of those are eligible."""
    return (
        leads.where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(
            F.count(F.lit(1)).alias("n_leads"),
            F.count_if(is_eligible()).alias("n_eligible"),
        )
        .where(F.col("n_leads") >= 2)
        .select("phone", "n_leads", F.col("n_eligible").cast("bigint"))
    )


def approx_distinct_phones_by_city(leads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null phones per province and city."""
    return leads.groupBy("dataprovince", "datacity").agg(
        F.approx_count_distinct("phone", rsd).cast("double").alias("n_phones_est")
    )


# Share of the pool that the estimate looks at, and the confidence multiplier of its
# error bound; plans whose bound is not met are counted exactly.
APPROX_FRACTION = 0.1
APPROX_Z = 4.0


def approx_plan_audience_counts(
    leads: DataFrame,
    plans: DataFrame,
    fraction: float = APPROX_FRACTION,
    rel_error: float = 0.05,
    abs_error: float = 20.0,
    seed: int = 17,
) -> DataFrame:
    """Estimated reachable leads per plan, from a Bernoulli sample of the pool.

    A plan's estimate is its number of sampled leads divided by ``fraction``.  It
    stands if the largest count that such a sample makes plausible lies within
    ``max(rel_error * estimate, abs_error)`` of it.  That bound also holds for plans
    with few sampled leads or none.  All other plans are counted exactly, in one
    more pass restricted to them.
    """
    sampled = leads.sample(withReplacement=False, fraction=fraction, seed=seed)
    n = F.col("n_leads").cast("double")
    estimate = n / fraction
    # The highest mean under which a Poisson count lies no more than z deviations below it.
    above = (APPROX_Z**2 / 2 + APPROX_Z * F.sqrt(n + APPROX_Z**2 / 4)) / fraction
    counted = plan_audience_counts(sampled, plans).select(
        "downplancode",
        estimate.alias("n_leads_est"),
        (above <= F.greatest(rel_error * estimate, F.lit(abs_error))).alias("sure"),
    )
    # One row per plan, read twice.
    counted = written(counted, "sampled-audiences")
    unsure = plans.join(counted.where(~F.col("sure")).select("downplancode"), "downplancode", "left_semi")
    exact = plan_audience_counts(leads, unsure).select("downplancode", n.alias("n_leads_est"))
    return counted.where("sure").select("downplancode", "n_leads_est").unionByName(exact)
