"""Leads of all sources brought together: one contact list, the refreshed pool, corrected sales leads.

Phones are compared by number (see :mod:`leadlake.functions.phones`), since each source
spells them in its own way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.eligibility import is_eligible
from leadlake.functions.json_contract import field_value
from leadlake.functions.phones import phone_number
from leadlake.operators.latest import latest_per_key
from leadlake.operators.messages import checked
from leadlake.schemas import ARRIVAL_ORDER, LEAD_COLUMNS, TOPIC_FIELDS

# The fields that hold phone and name in each topic with contacts.
CONTACT_FIELDS = {
    "zengxian": ("phone", "name"),
    "xiaoshou": ("shoujihaoma", "xingming"),
    "xiuzheng": ("shoujihaoma", "xingming"),
}

# Lead pool columns that a sales lead fills, and the field each comes from.
POOL_FROM_SALES = {
    "phone": "shoujihaoma",
    "comcode": "shujuguishujigou",
    "infotype": "mingdanleixing",
    "dataprovince": "shujuguishusheng",
    "datacity": "shujuguishushi",
}


def _current_contacts(messages: DataFrame, sales_base: DataFrame) -> DataFrame:
    """Phone and name of every current record with contacts, and the message it came from (null in the base table)."""

    def field(place: int):
        by_topic = F.create_map(*[F.lit(x) for t, names in CONTACT_FIELDS.items() for x in (t, names[place])])
        return field_value(F.col("_obj"), F.element_at(by_topic, F.col("topic")))

    valid = checked(messages.where(F.col("topic").isin(*CONTACT_FIELDS))).where(F.col("error").isNull())
    new = valid.select(
        "topic", field_value(F.col("_obj"), "id").alias("id"), *ARRIVAL_ORDER, field(0).alias("phone"), field(1).alias("name")
    )
    phone, name = CONTACT_FIELDS["xiaoshou"]
    old = sales_base.select(F.lit("xiaoshou").alias("topic"), "id", F.col(phone).alias("phone"), F.col(name).alias("name"))
    # Null arrivals are the least, so rows of the base table give way to any message.
    rows = new.unionByName(old, allowMissingColumns=True)
    return latest_per_key(rows, ["topic", "id"], ARRIVAL_ORDER, [*ARRIVAL_ORDER, "phone", "name"])


def contact_master(leads: DataFrame, sales_base: DataFrame, messages: DataFrame) -> DataFrame:
    """Each phone number of any source once, with its latest name, its leads per source and whether it is blacklisted.

    The name is the one that arrived last outside the pool; names of the sales-lead base table come before all messages.
    """
    current = _current_contacts(messages, sales_base).select(
        phone_number(F.col("phone")).alias("number"),
        "topic",
        "name",
        F.struct("msg_ts", F.when(F.col("msg_ts").isNotNull(), F.col("topic")), "msg_partition", "msg_offset", "id").alias("at"),
    )
    pool = leads.select(
        phone_number(F.col("phone")).alias("number"),
        F.lit("pool").alias("topic"),
        F.coalesce(is_eligible(), F.lit(False)).alias("eligible"),
        F.coalesce(F.col("isblack") == "Y", F.lit(False)).alias("black"),
    )
    rows = current.unionByName(pool, allowMissingColumns=True).where(F.col("number").isNotNull())
    return rows.groupBy("number").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), F.col("at"))).alias("name"),
        F.count_if(F.col("topic") == "pool").alias("n_pool"),
        F.count_if("eligible").alias("n_eligible"),
        F.count_if(F.col("topic") == "zengxian").alias("n_zengxian"),
        F.count_if(F.col("topic") == "xiaoshou").alias("n_xiaoshou"),
        F.coalesce(F.bool_or("black"), F.lit(False)).alias("blacklisted"),
    )


def blacklisted_numbers(leads: DataFrame) -> DataFrame:
    """``number, black``: the phone numbers of blacklisted pool leads, each once."""
    black = leads.where(F.col("isblack") == "Y").select(phone_number(F.col("phone")).alias("number"))
    return black.where(F.col("number").isNotNull()).distinct().withColumn("black", F.lit("Y"))


def refreshed_leads(rows: DataFrame, black: DataFrame) -> tuple[DataFrame, list]:
    """Rows that pair a pool lead with a sales lead, and the pool columns that result from the two.

    ``rows`` hold the pool columns and ``known`` (true if the pool has the lead), the sales lead's values as ``new_`` columns
    and ``sold`` (true if there is one).
    """
    rows = rows.withColumn("number", phone_number(F.col("new_phone"))).join(black, "number", "left")
    at_first = {
        "isblack": F.coalesce("black", F.lit("N")),
        "isptninput": F.lit("N"),
        "string1": F.lit("N"),
        "downstate": F.lit("0"),
    }

    def value(column: str):
        if column in POOL_FROM_SALES:
            return F.when(F.col("sold"), F.col(f"new_{column}")).otherwise(F.col(column))
        if column in at_first:
            return F.when(F.col("known"), F.col(column)).otherwise(at_first[column])
        return F.col(column)

    return rows, [value(c).alias(c) for c in LEAD_COLUMNS]


def refreshed_pool(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """The lead pool with the current sales leads fed in; refreshing it again changes nothing.

    A lead known to both takes phone, office, list type, province and city from its sales lead.
    A new lead may be dispatched unless its phone number belongs to a blacklisted lead.
    """
    taken = [F.col(field).alias(f"new_{column}") for column, field in POOL_FROM_SALES.items()]
    new = sales.select("id", *taken, F.lit(True).alias("sold"))
    both = leads.select(*LEAD_COLUMNS, F.lit(True).alias("known")).join(new, "id", "full")
    rows, columns = refreshed_leads(both, blacklisted_numbers(leads))
    return rows.select(*columns)


def corrected_sales_leads(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """The current sales leads with the current contact corrections applied, and ``corrected_by``.

    A correction with a lead's id replaces the lead's name and phone. Without one, the correction that arrived
    last among those of the lead's phone number does (``phone``). Nulls replace nothing.  ``corrections`` carry the
    arrival of their messages.
    """
    change = F.struct("xingming", "shoujihaoma")
    by_id = corrections.select("id", change.alias("of_id"))
    numbered = corrections.withColumn("number", phone_number(F.col("shoujihaoma"))).where(F.col("number").isNotNull())
    by_phone = numbered.groupBy("number").agg(F.max_by(change, F.struct(*ARRIVAL_ORDER)).alias("of_phone"))
    rows = sales.withColumn("number", phone_number(F.col("shoujihaoma")))
    rows = rows.join(by_phone, "number", "left").join(by_id, "id", "left")
    found = F.coalesce("of_id", "of_phone")
    how = F.when(F.col("of_id").isNotNull(), "id").when(F.col("of_phone").isNotNull(), "phone")
    fields = [
        F.coalesce(found[f], F.col(f)).alias(f) if f in ("xingming", "shoujihaoma") else F.col(f)
        for f in TOPIC_FIELDS["xiaoshou"]
    ]
    return rows.select(*fields, how.alias("corrected_by"))
