"""How many leads a draft plan would reach, answered without reading the pool.

Once per state of the pool, a theta sketch of the eligible leads is stored for every value of every criterion
column.  The audience of any plan is then estimated by intersecting the sketches of its criteria.  A sketch is
exact up to its size and a uniform sample of the leads beyond it, so the estimate's error follows from how many
sampled leads all criteria share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.criteria import CRITERIA
from leadlake.functions.eligibility import is_eligible
from leadlake.plans.audience import plan_audience_counts
from leadlake.sources.tables import written

# A sketch keeps up to 2**16 leads, half a megabyte; most values have far fewer.
SKETCH_BITS = 16

# How many deviations of the estimate must lie within the allowed error.
CERTAINTY = 4.0


def criterion_sketches(leads: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``column, value, sketch`` of the eligible leads; an empty column name stands for all of them."""
    columns = sorted({column for _, column in CRITERIA})
    values = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]
    every = F.struct(F.lit("").alias("column"), F.lit("").alias("value"))
    rows = leads.where(is_eligible()).select("id", F.inline(F.array(*values, every))).where(F.col("value").isNotNull())
    return rows.groupBy("column", "value").agg(F.theta_sketch_agg("id", bits).alias("sketch"))


def draft_audiences(
    sketches: DataFrame, leads: DataFrame, plans: DataFrame, bits: int = SKETCH_BITS, rel_error: float = 0.05, abs_error: float = 20.0
) -> DataFrame:
    """``downplancode, n_leads_est, counted`` for every plan.

    An estimate lies within ``rel_error`` of the exact count or ``abs_error`` leads, whichever is more.  Plans whose
    sketches can't promise that, mostly small audiences within large criteria, are counted in the pool (``counted``).
    """
    rules = F.array(*[F.struct(F.lit(column).alias("column"), F.col(cell).alias("value")) for cell, column in CRITERIA])
    every = F.array(F.struct(F.lit("").alias("column"), F.lit("").alias("value")))
    active = F.filter(rules, lambda rule: rule["value"].isNotNull())
    asked = plans.select("downplancode", F.inline(F.concat(active, every)), (F.size(active) + 1).alias("n_rules"))
    found = asked.join(sketches, ["column", "value"]).groupBy("downplancode", "n_rules").agg(
        F.count(F.lit(1)).alias("n_found"),
        F.theta_sketch_estimate(F.theta_intersection_agg("sketch")).cast("double").alias("n"),
        # The whole pool's sketch samples the fewest leads.
        F.max(F.theta_sketch_estimate("sketch")).alias("largest"),
    )
    share = F.least(F.lit(1.0), F.lit(float(2**bits)) / F.col("largest"))
    deviation = F.sqrt((F.col("n") + CERTAINTY**2 / share) * (1 - share) / share)
    sure = CERTAINTY * deviation <= F.greatest(rel_error * F.col("n"), F.lit(abs_error))
    # A value without a sketch is one that no eligible lead has.
    complete = F.col("n_found") == F.col("n_rules")
    known = plans.select("downplancode").join(found, "downplancode", "left").select(
        "downplancode",
        F.when(complete, F.col("n")).otherwise(0.0).alias("n_leads_est"),
        F.coalesce(~complete | sure, F.lit(True)).alias("sure"),
    )
    known = written(known, "draft-estimates")
    unsure = plans.join(known.where("NOT sure").select("downplancode"), "downplancode", "left_semi")
    exact = plan_audience_counts(leads, unsure).select("downplancode", F.col("n_leads").cast("double"), F.lit(True))
    return known.where("sure").select("downplancode", "n_leads_est", F.lit(False).alias("counted")).union(exact)
