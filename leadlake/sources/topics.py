"""The message source: one or more topics as a stream (or table) of envelopes.

The envelope is ``topic, msg_partition, msg_offset, msg_ts, msg_key, value``
with ``value`` as text.  A Kafka subscription is projected onto it; a landed
log in Parquet already has that shape and can be read as a file stream
(every new file is a new slice of the log) or as a plain table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.schemas import ENVELOPE_SCHEMA


def parse_topic_list(topics) -> list[str]:
    """Split a comma-separated topic list; names are exact and each counts once.

    Blank entries are ignored, white space inside a name is kept.
    """
    if isinstance(topics, str):
        names = topics.split(",")
    else:
        names = list(topics)
    seen: list[str] = []
    for n in names:
        if n != "" and n not in seen:
            seen.append(n)
    return seen


def envelope_from_kafka(df: DataFrame) -> DataFrame:
    """The rows of Spark's Kafka source as message envelopes."""
    return df.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def _stream_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def topic_source(
    spark: SparkSession,
    topics,
    format: str = "parquet",
    options: dict | None = None,
    path: str | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Subscribe to a set of topics and return their message envelopes.

    ``format="kafka"`` subscribes through Spark's Kafka source; ``options``
    must then carry ``kafka.bootstrap.servers``.  Any other format reads a
    landed envelope log at ``path``; with ``streaming=True`` each new file
    is picked up as it lands (``maxFilesPerTrigger`` in ``options`` bounds a
    micro-batch).  Filtering on ``topic`` is pushed into the Parquet scan.
    """
    names = parse_topic_list(topics)
    options = dict(options or {})
    if format == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("subscribe", ",".join(names))
        for k, v in options.items():
            reader = reader.option(k, v)
        return envelope_from_kafka(reader.load())
    if path is None:
        raise ValueError("a landed log needs its path")
    if streaming:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(format)
        folder, single = _stream_folder(spark, path)
        if single is not None:
            # A file stream watches a folder; a log kept as one file is
            # watched through its folder, restricted to that file name.
            reader = reader.option("pathGlobFilter", single)
            path = folder
    else:
        reader = spark.read.schema(ENVELOPE_SCHEMA).format(format)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load(path)
    return df.select(*[f.name for f in ENVELOPE_SCHEMA.fields]).where(F.col("topic").isin(names))


def topic_messages(messages: DataFrame, topics) -> DataFrame:
    """The distinct messages of the chosen topics, value kept as stored."""
    names = parse_topic_list(topics)
    chosen = messages.where(F.col("topic").isin(names)).select(
        "topic", "msg_partition", "msg_offset", "msg_ts", "value"
    )
    return chosen.distinct()
