"""Validation, decoding and quarantine of topic messages.

Every message is parsed once, in the scan's stage, into a map of its keys;
the contract error and the record fields are read from that map.  Copies of
a message (same topic, partition and offset) are identical, so they are
removed by ``distinct`` over whole rows: a hash aggregate with the message
identity among its keys, which never skews and needs no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.json_contract import (
    error_for,
    field_value,
    message_object,
    parse_message,
    topic_error,
)
from leadlake.schemas import MESSAGE_ID, TOPIC_FIELDS

ENVELOPE_OUT = ("msg_partition", "msg_offset", "msg_ts")


def checked(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages with ``_obj`` (the parsed object) and ``error`` added.

    With ``topic`` set, only that topic's messages are kept and checked
    against its record; otherwise each message is checked against its own
    topic's record.

    The parse is produced by a generator (a one-element ``explode``), so a
    later filter on ``error`` stops there instead of being pushed down to
    the scan with the parse copied into every term of the condition.
    """
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    cols = messages.columns
    parsed = messages.select(*cols, F.explode(F.array(parse_message(F.col("value")))).alias("_parsed"))
    with_obj = parsed.select(
        *cols, "_parsed", F.explode(F.array(message_object(F.col("_parsed")))).alias("_obj")
    )
    if topic is not None:
        err = error_for(F.col("_parsed"), F.col("_obj"), TOPIC_FIELDS[topic])
    else:
        err = topic_error(F.col("topic"), F.col("_parsed"), F.col("_obj"))
    return with_obj.select(*cols, "_obj", err.alias("error"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message with the first contract rule it breaks (null if valid)."""
    return checked(messages).select(*MESSAGE_ID, "error").distinct()


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Distinct invalid messages, value kept as stored, with their error."""
    out = checked(messages).where(F.col("error").isNotNull())
    return out.select(*MESSAGE_ID, "msg_ts", "value", "error").distinct()


def decode_valid(messages: DataFrame, topic: str, keep_topic: bool = False) -> DataFrame:
    """Valid messages of one topic as all-string records with their envelope.

    Copies are not removed here; see :func:`decode_records`.
    """
    fields = TOPIC_FIELDS[topic]
    c = checked(messages, topic).where(F.col("error").isNull())
    lead = ["topic"] if keep_topic else []
    return c.select(
        *lead, *ENVELOPE_OUT, *[field_value(F.col("_obj"), f).alias(f) for f in fields]
    )


def decode_records(messages: DataFrame, topic: str) -> DataFrame:
    """One row per distinct valid message of a topic: envelope and record fields."""
    return decode_valid(messages, topic).distinct()


def valid_keys(messages: DataFrame) -> DataFrame:
    """``topic, msg_partition, msg_offset, msg_ts, id`` of every valid message (copies kept)."""
    c = checked(messages).where(F.col("error").isNull())
    return c.select(*MESSAGE_ID, "msg_ts", field_value(F.col("_obj"), "id").alias("id"))
