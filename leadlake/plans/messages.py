"""Health and history of the message log.

All counts are of distinct messages: copies of one message (same topic,
partition and offset) count once.  Distinctness is a hash aggregate on the
message identity, done before any grouping by record key, so a hot key is
only ever reduced by partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.operators.messages import decode_records, invalid_messages, valid_keys, validate_messages
from leadlake.schemas import MESSAGE_ID, TOPICS

__all__ = [
    "validate_messages", "invalid_messages", "decode_records", "duplicate_deliveries",
    "invalid_counts_by_topic", "key_update_counts", "top_updated_keys", "final_table_row_counts",
    "approx_distinct_keys_by_topic", "approx_top_updated_keys",
]


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages stored on two or more rows, with the number of rows."""
    return (
        messages.groupBy(*MESSAGE_ID)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def invalid_counts_by_topic(messages: DataFrame) -> DataFrame:
    """Distinct messages per topic and outcome (``valid`` or the error code)."""
    v = validate_messages(messages)
    return v.groupBy("topic", F.coalesce(F.col("error"), F.lit("valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )


def distinct_valid_keys(messages: DataFrame) -> DataFrame:
    """One row per distinct valid message: ``topic, msg_partition, msg_offset, msg_ts, id``."""
    return valid_keys(messages).distinct()


def key_update_counts(messages: DataFrame) -> DataFrame:
    """Per (topic, id): distinct valid messages and the first and last arrival time."""
    return distinct_valid_keys(messages).groupBy("topic", "id").agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )


def top_updated_keys(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-updated ids of each topic, ties broken by id.

    The rank filter lets Spark keep only each task's own top ``k`` per
    topic before the shuffle, so a topic's ids never gather in one task.
    """
    counts = key_update_counts(messages)
    w = Window.partitionBy("topic").orderBy(F.col("n_updates").desc(), F.col("id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("topic", F.col("rank").cast("int"), "id", "n_updates")


def _all_topics(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t,) for t in TOPICS], "topic string")


def final_table_row_counts(messages: DataFrame) -> DataFrame:
    """Rows each ingested table holds once the whole log is consumed: distinct valid ids per topic."""
    keys = valid_keys(messages).select("topic", "id").distinct()
    counts = keys.groupBy("topic").agg(F.count(F.lit(1)).alias("n_keys"))
    return _all_topics(messages.sparkSession).join(counts, "topic", "left").select(
        "topic", F.coalesce(F.col("n_keys"), F.lit(0)).cast("bigint").alias("n_keys")
    )


def approx_distinct_keys_by_topic(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct valid ids per topic (0 for a topic without any)."""
    est = valid_keys(messages).groupBy("topic").agg(F.approx_count_distinct("id", rsd).alias("n"))
    return _all_topics(messages.sparkSession).join(est, "topic", "left").select(
        "topic", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("n_keys_est")
    )


def approx_top_updated_keys(messages: DataFrame, min_share: float = 0.01, error: float = 0.01) -> DataFrame:
    """Ids holding at least ``min_share`` of their topic's valid messages, from one frequent-items sketch per topic.

    The sketch keeps a bounded number of ids. Its counts are never too low, so no such id is missed, and too high
    by less than 3.5 messages per ``tracked`` of the topic's, which is at most ``error`` of a returned id's count.
    """
    tracked = math.ceil(3.5 / (error * min_share))
    sketch = distinct_valid_keys(messages).groupBy("topic").agg(
        F.expr(f"approx_top_k(id, {math.ceil(2 / min_share)}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n_topic"),
    )
    found = sketch.select("topic", "n_topic", F.inline("top").alias("id", "n"))
    return found.where(F.col("n") >= F.col("n_topic") * min_share).select(
        "topic", "id", F.col("n").cast("double").alias("n_updates_est")
    )
