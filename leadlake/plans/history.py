"""The change history of the record tables: every version of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.json_contract import field_value, record_fields, record_values
from leadlake.operators.messages import checked
from leadlake.operators.ranges import stored_in_ranges
from leadlake.schemas import ARRIVAL_ORDER


def record_history(messages: DataFrame) -> DataFrame:
    """One row per version of each record, with when it was valid, what changed, and the ``record`` as a map.

    A valid message starts a version unless its record equals that of the id's message before it,
    by arrival order.  ``valid_to`` is null for the version that still holds.

    Some ids are updated all the time, so messages are compared within ranges of (topic, id,
    arrival).  A range's first message of an id is compared with the last one of the range before.
    """
    valid = checked(messages).where(F.col("error").isNull())
    rows = valid.select(
        "topic",
        field_value(F.col("_obj"), "id").alias("id"),
        *ARRIVAL_ORDER,
        record_values(F.col("topic"), F.col("_obj")).alias("record"),
    ).distinct()
    ranged = stored_in_ranges(rows, ["topic", "id", *ARRIVAL_ORDER], "history-ranges")

    part = ["topic", "id", "range"]
    arrivals = Window.partitionBy(*part).orderBy(*ARRIVAL_ORDER)
    ranges = Window.partitionBy("topic", "id").orderBy("range")

    ends = ranged.groupBy(*part).agg(F.max_by("record", F.struct(*ARRIVAL_ORDER)).alias("end"))
    ends = ends.select(*part, F.lag("end").over(ranges).alias("end_before"))
    compared = ranged.withColumn("before", F.lag("record").over(arrivals)).join(ends, part)
    # Records are never null, so a null means that the range holds no earlier message of the id.
    compared = compared.withColumn("before", F.coalesce("before", "end_before")).drop("end_before")
    versions = compared.where(~F.col("before").eqNullSafe(F.col("record")))

    starts = versions.groupBy(*part).agg(F.count(F.lit(1)).alias("n"), F.min("msg_ts").alias("first_from"))
    starts = starts.select(
        *part,
        F.coalesce(F.sum("n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n_before"),
        F.lead("first_from").over(ranges).alias("next_from"),
    )
    numbered = versions.select(
        "*", F.row_number().over(arrivals).alias("place"), F.lead("msg_ts").over(arrivals).alias("next_here")
    ).join(starts, part)

    fields, now, before = record_fields(F.col("topic")), F.col("record"), F.col("before")
    changed = F.filter(fields, lambda _, i: before.isNotNull() & ~F.get(now, i).eqNullSafe(F.get(before, i)))
    return numbered.select(
        "topic",
        "id",
        (F.col("n_before") + F.col("place")).alias("version"),
        "msg_partition",
        "msg_offset",
        F.col("msg_ts").alias("valid_from"),
        F.coalesce("next_here", "next_from").alias("valid_to"),
        F.array_sort(changed).alias("changed_fields"),
        F.map_from_arrays(fields, now).alias("record"),
    )
