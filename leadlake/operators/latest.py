"""Latest row per key.

The winner of a key is the row with the greatest ordering tuple.  It is an
aggregate (``max_by``), so each task first reduces its own rows to one per
key before the shuffle: a key holding a third of all rows costs one row per
map task, not a third of the data in one reducer.  Identical copies of a row
are harmless, so neither replays nor duplicated deliveries change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, order_by, columns=None) -> DataFrame:
    """Keep, for every key, the row with the greatest ``order_by`` tuple.

    ``columns`` are carried along (default: every column but the keys);
    ordering columns may be among them.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = list(order_by)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    columns = list(columns)
    winner = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col("_w")[c].alias(c) for c in columns])
