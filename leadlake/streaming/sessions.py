"""Feed sessions: each topic's message flow, cut where it falls silent.

The stream is grouped into session windows of the messages' own time.  No bound is promised on how late a
message may land, and a late one may join two sessions, so there is no watermark: the state keeps every session
and the identities of the messages seen, which makes copies and replays harmless.  Each micro-batch writes the
complete result, which is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadlake.schemas import MESSAGE_ID
from leadlake.session import apply_settings, committed_dirs

RESULT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("n_messages", T.LongType()),
])


def feed_sessions(messages: DataFrame, gap_seconds: float = 60) -> DataFrame:
    """Sessions per topic; the next message comes more than ``gap_seconds`` after a session's last (works on a batch too)."""
    # A window ends before its last microsecond, and a message exactly one gap later still belongs to the session.
    gap = f"{round(gap_seconds * 1_000_000) + 1} microseconds"
    distinct = messages.select(*MESSAGE_ID, "msg_ts").dropDuplicates(list(MESSAGE_ID))
    sessions = distinct.groupBy("topic", F.session_window("msg_ts", gap)).agg(
        F.min("msg_ts").alias("session_start"), F.max("msg_ts").alias("session_end"), F.count(F.lit(1)).alias("n_messages")
    )
    return sessions.drop("session_window")


def start_feed_sessions(
    messages: DataFrame, result_root: str, checkpoint: str, gap_seconds: float = 60, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the sessions current; every micro-batch writes them all as a new version."""
    spark = messages.sparkSession
    apply_settings(spark)
    # Each task first merges its own messages into sessions, so a busy topic does not gather in one task.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_root.rstrip('/')}/version={batch_id:012d}")

    return (
        feed_sessions(messages, gap_seconds)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def read_feed_sessions(spark: SparkSession, result_root: str) -> DataFrame:
    """The result that was finished last."""
    versions = committed_dirs(spark, result_root.rstrip("/"))
    if not versions:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{result_root.rstrip('/')}/{versions[-1]}")
