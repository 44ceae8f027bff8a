"""Every plan's audience, kept current while sales-lead messages change the pool, day by day.

What a plan's audience gains and loses on a day follows from the leads whose sales record changed: the pool lead
before the day's last record of an id, and after it.  The stream's state holds each id's last record of every day, many
ids to an entry, as each entry that a batch touches has a cost of its own.
A micro-batch hands on only what it changed: day changes that hold no longer, to be taken back, and new ones.
Both are matched with the plans, and the batch stores the differences of the plans' daily counts.

A late message may thus change any earlier day.  Copies and replayed messages change nothing, and a batch that is
repeated replaces what it stored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.functions.json_contract import field_value
from leadlake.operators.messages import checked
from leadlake.plans.audience import plan_audience_counts, plan_matches
from leadlake.plans.contacts import POOL_FROM_SALES, blacklisted_numbers, refreshed_leads, refreshed_pool
from leadlake.schemas import LEAD_COLUMNS
from leadlake.session import apply_settings, committed_dirs

CHANGE_SCHEMA = "downplancode string, day date, n_joined bigint, n_left bigint"

STATE_ENTRIES = 16384

# A day on which an id's record changed: its values before and after, null where it had no message yet. ``sign`` is 1 for a
# change that now holds and -1 for one that no longer does; 0 only tells of a day with messages.
_STEP = "id string, day date, sign int, before array<string>, after array<string>"


def _steps(versions: dict) -> dict:
    """For each day with messages, the id's values before and after it."""
    steps, before = {}, None
    for day in sorted(versions):
        steps[day] = (before, versions[day][1])
        before = versions[day][1]
    return steps


def _day_changes(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """What new messages of the ids of one state entry change about their days."""
    old = json.loads(state.get[0]) if state.exists else {}
    changed, days = {}, set()
    for batch in batches:
        columns = [batch[name].tolist() for name in ("id", "valid", "day", "at", "msg_partition", "msg_offset", "record")]
        for id_, valid, day, at, partition, offset, record in zip(*columns, strict=True):
            days.add(day)
            if valid:
                versions = changed.get(id_)
                if versions is None:
                    versions = changed[id_] = dict(old.get(id_, {}))
                arrival = [at, partition, offset]
                if day not in versions or arrival > versions[day][0]:
                    versions[day] = [arrival, list(record)]
    rows = [(None, day, 0, None, None) for day in days]
    changed = {id_: versions for id_, versions in changed.items() if versions != old.get(id_)}
    for id_, versions in changed.items():
        was, now = _steps(old.get(id_, {})), _steps(versions)
        rows += [(id_, day, -1, *step) for day, step in was.items() if now.get(day) != step]
        rows += [(id_, day, 1, *step) for day, step in now.items() if was.get(day) != step]
    if changed:
        state.update((json.dumps(old | changed),))
    frame = pd.DataFrame(rows, columns=["id", "day", "sign", "before", "after"])
    frame["day"] = pd.to_datetime(frame["day"]).dt.date
    yield frame


def day_changes(messages: DataFrame) -> DataFrame:
    """The stream of changes of sales leads per id and day."""
    rows = checked(messages, "xiaoshou")
    record = F.array(*[field_value(F.col("_obj"), field) for field in POOL_FROM_SALES.values()])
    valid = F.col("error").isNull()
    rows = rows.select(
        F.when(valid, field_value(F.col("_obj"), "id")).alias("id"), valid.alias("valid"), F.date_format("msg_ts", "yyyy-MM-dd").alias("day"),
        F.unix_micros("msg_ts").alias("at"), "msg_partition", "msg_offset", record.alias("record"),
    )
    # Invalid messages only show that there were messages on their day; they need no common place.
    place = F.when(F.col("valid"), F.xxhash64("id")).otherwise(F.col("msg_offset") % 100)
    rows = rows.withColumn("entry", F.pmod(place, F.lit(STATE_ENTRIES)).cast("int"))
    return rows.groupBy("entry").applyInPandasWithState(_day_changes, _STEP, "versions string", "update", "NoTimeout")


def _plan_changes(steps: DataFrame, leads: DataFrame, sales_base: DataFrame, plans: DataFrame, black: DataFrame) -> DataFrame:
    """The differences that day changes make to the plans' daily counts."""
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("record")) for side in ("before", "after")])
    rows = steps.where("sign != 0").select("id", F.struct("id", "day", "sign").alias("step"), F.inline(sides))
    # An id without a message yet has the record of the base table, if any.
    base = sales_base.select("id", F.array(*POOL_FROM_SALES.values()).alias("base"))
    rows = rows.join(base, "id", "left").withColumn("record", F.coalesce("record", "base"))
    values = [F.get("record", i).alias(f"new_{column}") for i, column in enumerate(POOL_FROM_SALES)]
    rows = rows.select("id", "step", "side", F.col("record").isNotNull().alias("sold"), *values)
    rows = rows.join(leads.select(*LEAD_COLUMNS, F.lit(True).alias("known")), "id", "left").where("known OR sold")
    rows, columns = refreshed_leads(rows, black)
    matches = plan_matches(rows.select("step", "side", *columns), plans, ["step", "side"])
    both = matches.groupBy("downplancode", "step").agg(*[F.bool_or(F.col("side") == s).alias(s) for s in ("before", "after")])
    joined, left = [F.sum(F.when(~F.col(other), F.col("step.sign")).otherwise(0)) for other in ("before", "after")]
    return both.groupBy("downplancode", F.col("step.day").alias("day")).agg(joined.alias("n_joined"), left.alias("n_left"))


def start_audience_days(
    messages: DataFrame, leads: DataFrame, sales_base: DataFrame, plans: DataFrame, result_root: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the daily counts current; every micro-batch stores the differences that it makes."""
    apply_settings(messages.sparkSession)
    black = blacklisted_numbers(leads)

    def write(batch: DataFrame, batch_id: int) -> None:
        steps = batch.persist()
        try:
            seen = steps.select(F.lit(None).alias("downplancode"), "day", F.lit(0).alias("n_joined"), F.lit(0).alias("n_left")).distinct()
            changes = _plan_changes(steps, leads, sales_base, plans, black).union(seen)
            changes.write.mode("overwrite").parquet(f"{result_root.rstrip('/')}/batch={batch_id:012d}")
        finally:
            steps.unpersist()

    return (
        day_changes(messages)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def read_audience_days(spark: SparkSession, result_root: str, leads: DataFrame, sales_base: DataFrame, plans: DataFrame) -> DataFrame:
    """``downplancode, day, n_leads, n_joined, n_left`` for every plan and day from the first message's to the last one's."""
    root = result_root.rstrip("/")
    parts = [f"{root}/{name}" for name in committed_dirs(spark, root)]
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], CHANGE_SCHEMA)
    days = changes.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).first()["days"] or []
    daily = changes.groupBy("downplancode", "day").agg(F.sum("n_joined").alias("n_joined"), F.sum("n_left").alias("n_left"))
    at_first = plan_audience_counts(refreshed_pool(leads, sales_base), plans)
    every = F.array(*map(F.lit, days)).cast("array<date>")
    rows = at_first.select("downplancode", F.col("n_leads").alias("at_first"), F.explode(every).alias("day"))
    rows = rows.join(daily, ["downplancode", "day"], "left").fillna(0, ["n_joined", "n_left"])
    so_far = F.sum(F.col("n_joined") - F.col("n_left")).over(Window.partitionBy("downplancode").orderBy("day"))
    return rows.select("downplancode", "day", (F.col("at_first") + so_far).alias("n_leads"), "n_joined", "n_left")
