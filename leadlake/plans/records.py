"""Reports over the ingested keyed tables.

A topic's final table - the latest valid record per id, by arrival order -
is what the streaming ingestion maintains.  The same table is also derived
in one batch job from the log (:func:`final_table`), since the result does
not depend on how the log is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.json_contract import field_value, record_values
from leadlake.operators.latest import latest_per_key
from leadlake.operators.messages import checked, decode_valid
from leadlake.operators.upsert import keyed_upsert, with_updates
from leadlake.schemas import ARRIVAL_ORDER, TOPIC_FIELDS

ENVELOPE = ("msg_partition", "msg_offset", "msg_ts")


def final_table_with_envelope(messages: DataFrame, topic: str) -> DataFrame:
    """The final table of a topic with the envelope of each row's winning message."""
    fields = TOPIC_FIELDS[topic]
    rows = decode_valid(messages, topic)
    carry = list(ENVELOPE) + [f for f in fields if f != "id"]
    return latest_per_key(rows, "id", ARRIVAL_ORDER, carry).select(*ENVELOPE, *fields)


def final_table(messages: DataFrame, topic: str) -> DataFrame:
    """The final table of a topic: one row per id holding its last-arriving valid record."""
    return final_table_with_envelope(messages, topic).select(*TOPIC_FIELDS[topic])


def xiaoshou_updates(messages: DataFrame, as_of=None) -> DataFrame:
    """Valid ``xiaoshou`` messages with their envelope, up to an arrival time if given."""
    if as_of is not None:
        messages = messages.where(F.col("msg_ts") <= F.lit(as_of).cast("timestamp"))
    return decode_valid(messages, "xiaoshou")


def keyed_upsert_xiaoshou(base: DataFrame, messages: DataFrame, as_of=None) -> DataFrame:
    """The sales-lead table with the log merged in: new ids inserted, known ids replaced."""
    fields = list(TOPIC_FIELDS["xiaoshou"])
    return keyed_upsert(base.select(*fields), xiaoshou_updates(messages, as_of), "id", ARRIVAL_ORDER)


def xiaoshou_as_of(base: DataFrame, messages: DataFrame, t) -> DataFrame:
    """The sales-lead table as it stood at arrival time ``t`` (messages with ``msg_ts <= t``)."""
    return keyed_upsert_xiaoshou(base, messages, as_of=t)


def xiaoshou_changes_between(base: DataFrame, messages: DataFrame, t1, t2) -> DataFrame:
    """Ids whose row at ``t2`` is new (``insert``) or differs from ``t1`` (``update``).

    One pass finds each id's row at both times.
    """
    fields = list(TOPIC_FIELDS["xiaoshou"])
    rows = with_updates(base.select(*fields), xiaoshou_updates(messages, t2), ARRIVAL_ORDER)
    record, order = F.struct(*fields[1:]), F.struct("_is_update", *ARRIVAL_ORDER)
    known = (F.col("_is_update") == 0) | (F.col("msg_ts") <= F.lit(t1).cast("timestamp"))
    both = rows.groupBy("id").agg(
        F.max_by(record, F.when(known, order)).alias("before"),
        F.max_by(record, order).alias("after"),
    )
    change = F.when(F.col("before").isNull(), "insert").when(~F.col("before").eqNullSafe(F.col("after")), "update")
    return both.select("id", change.alias("change")).where(F.col("change").isNotNull())


def xiaoshou_current_by_source(merged: DataFrame) -> DataFrame:
    """Current sales leads per data source and business mode."""
    return merged.groupBy("shujulaiyuan", "yewumoshi").agg(F.count(F.lit(1)).alias("n_leads"))


def zengxian_current_by_city(zengxian: DataFrame) -> DataFrame:
    """Current complimentary-insurance leads per province and city, with distinct phones."""
    return zengxian.groupBy("dataprovince", "datacity").agg(
        F.count(F.lit(1)).alias("n_leads"), F.count_distinct("phone").alias("n_phones")
    )


def phone_overlap(zengxian: DataFrame, xiaoshou: DataFrame) -> DataFrame:
    """Phones that are both giveaway leads and current sales leads, with row counts in each."""
    z = zengxian.where(F.col("phone").isNotNull()).groupBy("phone").agg(F.count(F.lit(1)).alias("n_zengxian"))
    x = (
        xiaoshou.where(F.col("shoujihaoma").isNotNull())
        .groupBy(F.col("shoujihaoma").alias("phone"))
        .agg(F.count(F.lit(1)).alias("n_xiaoshou"))
    )
    return z.join(x, "phone")


# One or more ASCII digits and nothing else (\z: no trailing line break either).
DIGITS = r"\A[0-9]+\z"


def celue_monthly_dispatch(celue: DataFrame) -> DataFrame:
    """Current strategies per campaign month and province: count, summed quantity, unparsed quantities.

    The sum is null where it is too large for 64 bits.
    """
    parsed = F.coalesce(F.col("xiafaliang").rlike(DIGITS), F.lit(False))
    # 28 digits leave room to add up any number of rows; longer quantities are far beyond 64 bits.
    quantity = F.when(parsed, F.ltrim("xiafaliang", F.lit("0")))
    fits = F.length(quantity) <= 28
    total = F.coalesce(F.sum(F.when(fits, F.concat(F.lit("0"), quantity).cast("decimal(28,0)"))), F.lit(0))
    return celue.groupBy("huodongyue", "xiafasheng").agg(
        F.count(F.lit(1)).alias("n_strategies"),
        F.when(F.coalesce(F.bool_and(fits), F.lit(True)), total.try_cast("bigint")).alias("total_quantity"),
        F.count_if(~parsed).alias("n_unparsed"),
    )


def jihua_current_by_month(jihua: DataFrame) -> DataFrame:
    """Current dispatch plans per campaign month, province and dispatch method."""
    return jihua.groupBy("huodongyue", "xiafasheng", "xiafafangshi").agg(F.count(F.lit(1)).alias("n_plans"))


def stale_resend_winners(messages: DataFrame) -> DataFrame:
    """Final rows of all topics that were won by a late re-send of an older version.

    A version is a record with certain values; it is known by a digest of them.  Each
    version's first and last arrival suffice: the version that arrived last won, and it is a
    re-send if another version arrived after its first arrival.  The one to ask is the version
    that arrived last among the others, so two versions per id are ranked.  Both
    steps reduce rows in each task before the shuffle, whatever an id's share of the log.
    """
    valid = checked(messages).where(F.col("error").isNull())
    at = F.struct(*ARRIVAL_ORDER)
    versions = (
        valid.select(
            "topic",
            field_value(F.col("_obj"), "id").alias("id"),
            F.sha2(F.to_json(record_values(F.col("topic"), F.col("_obj"))), 256).alias("version"),
            at.alias("at"),
        )
        .groupBy("topic", "id", "version")
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    latest = Window.partitionBy("topic", "id").orderBy(F.desc("last_at"))
    last_two = versions.withColumn("place", F.row_number().over(latest)).where(F.col("place") <= 2)
    winner = F.col("place") == 1
    ids = last_two.groupBy("topic", "id").agg(
        F.max(F.when(winner, F.col("first_at"))).alias("first_at"),
        F.max(F.when(winner, F.col("last_at"))).alias("won_at"),
        F.max(F.when(~winner, F.col("last_at"))).alias("other_at"),
    )
    return ids.where(F.col("first_at") < F.col("other_at")).select(
        "topic", "id", F.col("won_at.msg_partition"), F.col("won_at.msg_offset")
    )
