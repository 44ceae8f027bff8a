"""The criteria of a dispatch plan.

A plan row sets a criterion by a non-null cell; the lead must then hold
exactly that text in the mapped column (an empty string is a value, a null
lead value fails).  Twenty rules are read from nineteen plan cells: the
plan's ``string9`` drives two rules, and same-named ``stringN`` columns
mostly do not correspond.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rules, in order: (plan column, lead column).
CRITERIA: tuple[tuple[str, str], ...] = (
    ("labelfor", "phone"),
    ("comcode", "comcode"),
    ("infotype", "infotype"),
    ("gettype", "gettype"),
    ("dataprovince", "dataprovince"),
    ("datacity", "datacity"),
    ("isptninput", "isptninput"),
    ("isselfcreate", "isselfcreate"),
    ("labelfir", "labelfir"),
    ("string4", "guidenum"),
    ("string5", "string3"),
    ("string9", "string7"),
    ("string6", "string6"),
    ("string8", "string10"),
    ("string9", "string9"),
    ("string10", "string25"),
    ("string11", "string14"),
    ("string12", "string26"),
    ("string13", "string43"),
    ("string14", "string42"),
)

# The distinct plan cells that act as criteria, in plan column order.
CRITERIA_CELLS: tuple[str, ...] = (
    "labelfor", "comcode", "infotype", "gettype", "dataprovince", "datacity", "isptninput",
    "isselfcreate", "labelfir", "string4", "string5", "string6", "string8", "string9",
    "string10", "string11", "string12", "string13", "string14",
)

# Which rule anchors a plan's join with the leads: the first active one in
# this order, from the lead columns with the most distinct values (phone,
# upload batch, branch, city) down to the two-valued flags.
ANCHOR_PRIORITY: tuple[int, ...] = (0, 9, 1, 5, 18, 19, 17, 15, 16, 13, 8, 14, 11, 2, 3, 4, 12, 10, 7, 6)


def rule_predicate(plan_row: dict) -> Column:
    """The AND of ``lead column = literal`` over one plan's active rules.

    Plan values enter as literals, never as SQL text; with no active rule
    the predicate is ``true``.
    """
    conds = [
        F.col(lead_col) == F.lit(plan_row[plan_col])
        for plan_col, lead_col in CRITERIA
        if plan_row.get(plan_col) is not None
    ]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def active_rule_count() -> Column:
    """Number of active rules of a plan row (``string9`` counts twice)."""
    return reduce(
        lambda a, b: a + b,
        [F.when(F.col(pc).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for pc, _ in CRITERIA],
    )


def active_cells() -> Column:
    """Sorted names of a plan row's non-null criterion cells."""
    names = [F.when(F.col(c).isNotNull(), F.lit(c)) for c in CRITERIA_CELLS]
    return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))


def plan_matches_lead(plan_prefix: str = "p_") -> Column:
    """For a joined (lead, plan) row: every active rule of the plan holds.

    Plan columns carry ``plan_prefix``; lead columns keep their names.
    """
    rules = F
    for plan_col, lead_col in CRITERIA:
        cell, value = F.col(plan_prefix + plan_col), F.col(lead_col)
        rules = rules.when(cell.isNotNull() & ~cell.eqNullSafe(value), F.lit(False))
    return rules.otherwise(F.lit(True))


def anchor_rule() -> Column:
    """The index of a plan's anchoring rule, or -1 when it sets no criterion."""
    choice = F.lit(-1)
    for i in reversed(ANCHOR_PRIORITY):
        choice = F.when(F.col(CRITERIA[i][0]).isNotNull(), F.lit(i)).otherwise(choice)
    return choice


def anchor_value() -> Column:
    """The plan cell of the anchoring rule ('' for a plan without criteria)."""
    value = F.lit("")
    for i in reversed(ANCHOR_PRIORITY):
        value = F.when(F.col(CRITERIA[i][0]).isNotNull(), F.col(CRITERIA[i][0])).otherwise(value)
    return value
