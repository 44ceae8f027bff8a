"""People behind the lead records: the same person in several records, and given insurance that led to sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.json_contract import field_value
from leadlake.functions.phones import phone_number, with_an_open_digit, without_a_digit
from leadlake.operators.groups import linked_groups
from leadlake.operators.messages import checked
from leadlake.sources.tables import written


def _records(rows: DataFrame, source: str, name: str, phone: str, birthday: str) -> DataFrame:
    digits = F.regexp_replace(F.col(birthday), "[^0-9]", "")
    return rows.select(
        F.lit(source).alias("source"),
        "id",
        # White space of any script; a missing part of a person's details is the empty text.
        F.coalesce(F.regexp_replace(F.col(name), r"(?U)\s", ""), F.lit("")).alias("name"),
        F.coalesce(phone_number(F.col(phone)), F.lit("")).alias("number"),
        F.when(F.length(digits) == 8, digits).otherwise("").alias("birthday"),
    )


def person_groups(gifts: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per record of both tables with the ``person`` it belongs to and the person's number of records.

    Records are linked by the same name together with the same birthday, or with phone numbers at most one digit apart;
    chains of links count.  A person goes by the smallest ``source:id`` of its records.

    Records with the same details are taken as one from the start.  The others meet in what their details
    share: a birthday, a number, or a number with one digit open or left out.  Each is linked with the smallest
    record there only, so a common name and birthday gives as many links as records, not as pairs.
    """
    details = ["name", "number", "birthday"]
    records = _records(gifts, "zengxian", "name", "phone", "birth").unionByName(
        _records(sales, "xiaoshou", "xingming", "shoujihaoma", "shengri")
    )
    records = written(records.withColumn("record", F.concat_ws(":", "source", "id")), "person-records")
    known = records.where("name != '' AND (number != '' OR birthday != '')")
    known = known.groupBy(*details).agg(F.min("record").alias("node"))

    def keys(letter: str, values: Column, counts: bool) -> Column:
        """Keys to meet under, and whether records may be linked there without any that has the key's full number."""
        return F.transform(values, lambda v: F.struct(F.concat(F.lit(letter), v).alias("key"), F.lit(counts).alias("links")))

    number = F.col("number")
    of_number = F.concat(
        keys("open", with_an_open_digit(number), True), keys("number", F.array(number), True), keys("number", without_a_digit(number), False)
    )
    none = F.array().cast("array<struct<key:string,links:boolean>>")
    of_birthday = F.when(F.col("birthday") != "", keys("born", F.array("birthday"), True)).otherwise(none)
    met = known.select("name", "node", F.inline(F.concat(F.when(number != "", of_number).otherwise(none), of_birthday)))
    met = written(met, "person-keys")
    # Two numbers that lack different digits of a third may be further apart, unless that third one is there too.
    shared = met.groupBy("name", "key").agg(F.min("node").alias("low"), F.bool_or("links").alias("links"), F.count(F.lit(1)).alias("n"))
    shared = shared.where("links AND n > 1").select("name", "key", "low")
    links = met.join(shared, ["name", "key"]).select(F.col("node").alias("a"), F.col("low").alias("b"))

    groups = linked_groups(links).select("node", "first")
    people = known.join(groups, "node", "left").select(*details, F.coalesce("first", "node").alias("person"))
    found = records.join(people, details, "left").select("source", "id", F.coalesce("person", "record").alias("person"))
    found = written(found, "persons")
    return found.join(found.groupBy("person").agg(F.count(F.lit(1)).alias("n_records")), "person").select("source", "id", "person", "n_records")


def zengxian_conversion(sales_base: DataFrame, messages: DataFrame) -> DataFrame:
    """Per partner and theme of given insurance: people, those who were sales leads before, those who became some, and how soon.

    People count by phone number.  A number's first messages in each group and in the sales topic tell it all, so messages
    are reduced to these in each task, and a number in many messages is no burden.
    """
    valid = checked(messages.where(F.col("topic").isin("zengxian", "xiaoshou"))).where(F.col("error").isNull())
    gift = F.col("topic") == "zengxian"

    def field(name: str) -> Column:
        return field_value(F.col("_obj"), name)

    rows = valid.select(
        phone_number(F.when(gift, field("phone")).otherwise(field("shoujihaoma"))).alias("number"),
        gift.alias("gift"),
        F.when(gift, field("partners")).alias("partners"),
        F.when(gift, field("theme")).alias("theme"),
        F.unix_micros("msg_ts").alias("at"),
    )
    # Sales leads of the base table were there before any message.
    old = sales_base.select(phone_number(F.col("shoujihaoma")).alias("number"), F.lit(False).alias("gift"), F.lit(-(2**63)).cast("long").alias("at"))
    rows = rows.unionByName(old, allowMissingColumns=True).where(F.col("number").isNotNull())
    firsts = rows.groupBy("number", "gift", "partners", "theme").agg(F.min("at").alias("at"))
    sold = F.min(F.when(~F.col("gift"), F.col("at"))).over(Window.partitionBy("number"))
    given = firsts.withColumn("sold", sold).where("gift")
    converted = F.col("sold") > F.col("at")
    return given.groupBy("partners", "theme").agg(
        F.count(F.lit(1)).alias("n_numbers"),
        F.count_if(F.col("sold") <= F.col("at")).alias("n_known"),
        F.count_if(converted).alias("n_converted"),
        F.avg(F.when(converted, (F.col("sold") - F.col("at")) / 3.6e9)).alias("avg_hours"),
    )
