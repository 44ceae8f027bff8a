"""Health of the feeds, seen in the message log: lost messages, format changes, update intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.json_contract import record_fields
from leadlake.operators.messages import checked, valid_keys
from leadlake.operators.ranges import stored_in_ranges
from leadlake.schemas import ARRIVAL_ORDER, MESSAGE_ID, RECORD_KEY
from leadlake.sources.tables import written

# Offsets that one task puts in order at a time.
OFFSET_BLOCK = 65_536


def log_offset_ranges(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """The unbroken offset ranges of every partition, and how many offsets are missing before each.

    Ranges are first found within blocks of offsets, however large a partition is.  Those that meet at the
    border of two blocks are then joined; only one row per block and loss is left by then.
    """
    partition = ["topic", "msg_partition"]
    blocks = messages.select(*MESSAGE_ID, "msg_ts", F.floor(F.col("msg_offset") / block).alias("block"))
    distinct = blocks.repartition(*partition, "block").distinct()
    place = F.row_number().over(Window.partitionBy(*partition, "block").orderBy("msg_offset"))
    parts = distinct.withColumn("run", F.col("msg_offset") - place).groupBy(*partition, "block", "run").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min_by("msg_ts", "msg_offset").alias("first_ts"),
        F.max_by("msg_ts", "msg_offset").alias("last_ts"),
    )
    in_order = Window.partitionBy(*partition).orderBy("first_offset")
    missing = F.col("first_offset") - F.lag("last_offset").over(in_order) - 1
    parts = parts.withColumn("missing", missing)
    starts = F.coalesce(F.col("missing") > 0, F.lit(True)).cast("long")
    return parts.withColumn("number", F.sum(starts).over(in_order)).groupBy(*partition, "number").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min_by("first_ts", "first_offset").alias("first_ts"),
        F.max_by("last_ts", "last_offset").alias("last_ts"),
        F.min_by("missing", "first_offset").alias("n_missing"),
    ).drop("number")


def _json_type(value: Column) -> Column:
    """The JSON type of a parsed value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Per topic and day: which keys the messages' objects carry, with which value types, and how often.

    A record field that a message lacks counts with type ``missing``.  ``expected`` tells whether the record
    contract allows it.  Most messages of a day are shaped alike, so shapes are counted before their keys are.
    """
    fields = F.coalesce(record_fields(F.col("topic")), F.array().cast("array<string>"))
    objects = checked(messages).where(F.col("_obj").isNotNull())

    def entry(key: Column, kind: Column) -> Column:
        return F.struct(key.alias("key"), kind.alias("type"))

    present = F.transform(F.map_entries("_obj"), lambda e: entry(e["key"], _json_type(e["value"])))
    absent = F.transform(F.array_except(fields, F.map_keys("_obj")), lambda f: entry(f, F.lit("missing")))
    shape = F.array_sort(F.concat(present, absent)).alias("shape")
    shapes = objects.select(*MESSAGE_ID, F.to_date("msg_ts").alias("day"), shape).distinct()
    shapes = shapes.groupBy("topic", "day", "shape").agg(F.count(F.lit(1)).alias("n"))
    keys = shapes.select("topic", "day", "n", F.explode("shape").alias("e")).groupBy("topic", "day", "e.key", "e.type")
    null_id = (F.col("key") == RECORD_KEY) & (F.col("type") == "null")
    expected = F.array_contains(fields, F.col("key")) & F.col("type").isin("string", "null") & ~null_id
    return keys.agg(F.sum("n").alias("n_messages")).select("*", expected.alias("expected"))


# Size of the interval sketches. Their estimates are then well within 1% of the true rank.
SKETCH_SIZE = 1000


def daily_interval_summaries(messages: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per topic and day: how many records were updated again, and a mergeable sketch of the seconds since their last update.

    Some ids are updated all the time, so an id's messages are compared within ranges of (topic, id, arrival), and
    a range's first message with the last one of the range before.
    """
    ranged = stored_in_ranges(valid_keys(messages).distinct(), ["topic", "id", *ARRIVAL_ORDER], "interval-ranges")
    part = ["topic", "id", "range"]
    ends = ranged.groupBy(*part).agg(F.max("msg_ts").alias("end"))
    before = F.lag("end").over(Window.partitionBy("topic", "id").orderBy("range"))
    here = F.lag("msg_ts").over(Window.partitionBy(*part).orderBy(*ARRIVAL_ORDER))
    rows = ranged.withColumn("here", here).join(ends.select(*part, before.alias("before")), part)
    seconds = (F.unix_micros("msg_ts") - F.unix_micros(F.coalesce("here", "before"))) / 1e6
    rows = rows.select("topic", F.to_date("msg_ts").alias("day"), seconds.alias("seconds")).where("seconds IS NOT NULL")
    return rows.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("n_intervals"), F.kll_sketch_agg_double("seconds", sketch_size).alias("sketch")
    )


def update_interval_quantiles(summaries: DataFrame) -> DataFrame:
    """Median, 90% and 99% quantile of the update intervals per topic and day, and per topic over all days (day null)."""
    whole = summaries.groupBy("topic").agg(
        F.lit(None).cast("date").alias("day"), F.sum("n_intervals").alias("n_intervals"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return summaries.unionByName(whole).select("topic", "day", "n_intervals", *quantiles)


def interval_report(messages: DataFrame) -> DataFrame:
    """:func:`update_interval_quantiles` over summaries that are written first."""
    return update_interval_quantiles(written(daily_interval_summaries(messages), "interval-summaries"))
