"""Keyed upsert of a table by a set of updates.

A key with updates takes the whole row of its last update (nulls
overwriting); other keys keep their row; nothing is deleted.  The table's
own rows count as older than any update, so the merge is one ``latest row
per key`` over both: the updates are read once, shuffled once, and applying
them twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.latest import latest_per_key


def with_updates(target: DataFrame, updates: DataFrame, order_by=()) -> DataFrame:
    """The rows of both frames; ``_is_update`` and ``order_by`` (null in the table's rows) put them in order."""
    columns = target.columns
    old = target.select(F.lit(0).alias("_is_update"), *columns)
    new = updates.select(F.lit(1).alias("_is_update"), *dict.fromkeys([*columns, *order_by]))
    return new.unionByName(old, allowMissingColumns=True)


def keyed_upsert(target: DataFrame, updates: DataFrame, key: str = "id", order_by=None) -> DataFrame:
    """Merge ``updates`` into ``target`` on ``key``; the greatest ``order_by`` update wins.

    ``target`` has one row per key, and the result has its columns; ``updates`` must carry
    them plus the ordering columns.  Without ``order_by``, a key has one update at most.
    """
    columns = target.columns
    rows = with_updates(target, updates, order_by or ())
    latest = latest_per_key(rows, key, ["_is_update", *(order_by or ())], [c for c in columns if c != key])
    return latest.select(*columns)
