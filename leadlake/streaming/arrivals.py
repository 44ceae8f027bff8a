"""Arrival monitor: messages and invalid messages per topic and minute.

A streaming aggregation over one-minute windows of ``msg_ts`` (aligned to
whole UTC minutes).  Copies of a message are dropped by streaming
de-duplication on the message identity before counting.  The log promises
no bound on how late a message may land, and a late message must still
count in its own window, so no watermark is set: the state keeps the
windows and the message identities seen.  Each micro-batch rewrites the
complete result table, which is small (topics x minutes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadlake.operators.messages import checked
from leadlake.schemas import MESSAGE_ID
from leadlake.session import apply_settings, committed_dirs

RESULT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("n_messages", T.LongType()),
    T.StructField("n_invalid", T.LongType()),
])


def arrival_counts(messages: DataFrame) -> DataFrame:
    """The streaming aggregation (works on a batch frame too)."""
    c = checked(messages).select(*MESSAGE_ID, "msg_ts", F.col("error").isNotNull().alias("invalid"))
    d = c.dropDuplicates(list(MESSAGE_ID))
    return d.groupBy("topic", F.window("msg_ts", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if("invalid").cast("bigint").alias("n_invalid")
    )


def start_arrivals(
    messages: DataFrame, result_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the monitor; every micro-batch writes the full current counts as a new version."""
    apply_settings(messages.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_root.rstrip('/')}/version={batch_id:012d}")

    return (
        arrival_counts(messages)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def read_arrivals(spark: SparkSession, result_root: str) -> DataFrame:
    """The result that the monitor finished writing last."""
    versions = committed_dirs(spark, result_root.rstrip("/"))
    if not versions:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{result_root.rstrip('/')}/{versions[-1]}")
