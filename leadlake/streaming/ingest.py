"""Stream ingestion: topic messages -> validated records -> keyed tables.

One job per topic (or one for all five) reads the message envelopes as a
stream and, for every micro-batch:

1. checks each message against its topic's contract (one parse per message);
2. sets invalid messages aside in a quarantine table with their error, or,
   in fail-fast mode, stops before writing anything;
3. decodes the valid ones and upserts each topic's latest row per id into
   that topic's keyed table (see :mod:`leadlake.streaming.keyed_table`).

The checkpoint records which slices of the log are done, so a restart
resumes without loss, and the keyed tables make a replayed slice harmless.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadlake.functions.json_contract import field_value
from leadlake.operators.messages import checked
from leadlake.schemas import ARRIVAL_ORDER, ENVELOPE_SCHEMA, MESSAGE_ID, RECORD_KEY, TOPIC_FIELDS
from leadlake.session import apply_settings, committed_dirs, list_dirs, make_dir, spread
from leadlake.streaming.keyed_table import (
    compact,
    read_keyed_table,
    read_table_with_envelope,
    write_delta,
)

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
BACKFILL_TRIGGER = {"availableNow": True}

# A parsed message takes about half a KB, and a task holds its whole part of a micro-batch.
MESSAGES_IN_TASK = 100_000


class InvalidMessageError(RuntimeError):
    """Raised in fail-fast mode for the first invalid message of a micro-batch."""


def table_folder(table_root: str, topic: str) -> str:
    return f"{table_root.rstrip('/')}/{topic}"


def quarantine_folder(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/_quarantine"


def batch_folder(root: str, writer: str, batch_id: int) -> str:
    """Where the rejects of one batch of one writer are stored."""
    return f"{root}/{writer}-{batch_id:012d}"


def decoded_rows(checked_batch: DataFrame, topic: str) -> DataFrame:
    """The valid messages of one topic as envelope plus record fields."""
    fields = TOPIC_FIELDS[topic]
    return checked_batch.where((F.col("topic") == topic) & F.col("error").isNull()).select(
        "msg_partition", "msg_offset", "msg_ts", *[field_value(F.col("_obj"), f).alias(f) for f in fields]
    )


def writer_of(spark: SparkSession, checkpoint: str) -> str:
    """The name under which a checkpoint's stream stores its batches; made once and kept with the checkpoint."""
    folder = f"{checkpoint.rstrip('/')}/writer"
    if not list_dirs(spark, folder):
        make_dir(spark, f"{folder}/{uuid.uuid4().hex[:16]}")
    return list_dirs(spark, folder)[0]


def batch_writer(
    topics, table_root: str, writer: str, mode: str = "quarantine", key: str = "id", compact_every: int = 1000
):
    """The ``foreachBatch`` function that upserts one micro-batch into the topic tables.

    Every ``compact_every`` batches it folds the tables' deltas into snapshots, so that reads stay short.
    """
    if mode not in ("quarantine", "fail"):
        raise ValueError("mode is 'quarantine' or 'fail'")
    topics = list(topics)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        c = checked(spread(batch.where(F.col("topic").isin(topics)), MESSAGES_IN_TASK)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            invalid = c.where(F.col("error").isNotNull())
            if mode == "fail":
                first = (
                    invalid.orderBy(*ARRIVAL_ORDER, "topic")
                    .select(*MESSAGE_ID, "msg_ts", "error")
                    .limit(1)
                    .collect()
                )
                if first:
                    r = first[0]
                    raise InvalidMessageError(
                        f"batch {batch_id}: message {r.topic}/{r.msg_partition}/{r.msg_offset} "
                        f"at {r.msg_ts} is invalid: {r.error}"
                    )
            else:
                invalid.select(*MESSAGE_ID, "msg_ts", "value", "error").write.mode("overwrite").parquet(
                    batch_folder(quarantine_folder(table_root), writer, batch_id)
                )

            def write_topic(t: str) -> None:
                write_delta(decoded_rows(c, t), table_folder(table_root, t), writer, batch_id, key)
                if (batch_id + 1) % compact_every == 0:
                    compact(batch.sparkSession, table_folder(table_root, t), TOPIC_FIELDS[t], key, whole=False)

            # The tables are written side by side; they share the checked batch.
            with ThreadPoolExecutor(len(topics)) as pool:
                list(pool.map(write_topic, topics))
        finally:
            c.unpersist()

    return write_batch


def start_ingest(
    messages: DataFrame,
    topics,
    table_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    mode: str = "quarantine",
    query_name: str | None = None,
    compact_every: int = 1000,
) -> StreamingQuery:
    """Start upserting a stream of envelopes into one keyed table per topic.

    ``trigger`` defaults to a micro-batch every 5 seconds; pass
    ``{"availableNow": True}`` to drain what is there and stop.
    """
    apply_settings(messages.sparkSession)
    name = writer_of(messages.sparkSession, checkpoint)
    writer = (
        messages.writeStream.foreachBatch(batch_writer(topics, table_root, name, mode, compact_every=compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_topic_table(spark: SparkSession, table_root: str, topic: str) -> DataFrame:
    """The current keyed table of a topic."""
    return read_keyed_table(spark, table_folder(table_root, topic), TOPIC_FIELDS[topic])


def read_topic_envelopes(spark: SparkSession, table_root: str, topic: str) -> DataFrame:
    """``topic, id, msg_partition, msg_offset, msg_ts`` of the message each row of a table holds."""
    t = read_table_with_envelope(spark, table_folder(table_root, topic), [RECORD_KEY])
    return t.select(F.lit(topic).alias("topic"), "id", "msg_partition", "msg_offset", "msg_ts")


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """The rejected messages set aside by the ingestion, one row per message."""
    schema = T.StructType(
        [f for f in ENVELOPE_SCHEMA.fields if f.name != "msg_key"] + [T.StructField("error", T.StringType())]
    )
    folder = quarantine_folder(table_root)
    parts = [f"{folder}/{d}" for d in committed_dirs(spark, folder)]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts).distinct()
