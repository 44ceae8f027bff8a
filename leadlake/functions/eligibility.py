"""Eligibility of a pool lead for dispatch.

A lead may be dispatched when it is not blacklisted (``isblack = 'N'``), not
partner input (``isptninput = 'N'``), not flagged (``string1 = 'N'``), not
yet dispatched (``downstate = '0'``) and has not exited (``zyoutdate`` null).
Comparison is exact text: ``'n'``, ``' N'`` and null fail, and an empty
``zyoutdate`` is a value, so it fails too.  All five are plain comparisons,
which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Required value of each eligibility flag (exact text).
FLAG_VALUES = {"isblack": "N", "isptninput": "N", "string1": "N", "downstate": "0"}

# Reasons in reporting order; "zyoutdate" fails when the exit date is present.
REASONS = ("isblack", "isptninput", "string1", "downstate", "zyoutdate")


def passes(reason: str) -> Column:
    """True when a lead passes one condition, false otherwise (never null)."""
    if reason == "zyoutdate":
        return F.col("zyoutdate").isNull()
    return F.coalesce(F.col(reason) == F.lit(FLAG_VALUES[reason]), F.lit(False))


def fails(reason: str) -> Column:
    return ~passes(reason)


def is_eligible() -> Column:
    """The eligibility predicate as a filter (null-rejecting comparisons)."""
    conds = [F.col(c) == F.lit(v) for c, v in FLAG_VALUES.items()] + [F.col("zyoutdate").isNull()]
    return reduce(lambda a, b: a & b, conds)
