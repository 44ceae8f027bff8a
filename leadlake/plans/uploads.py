"""Upload batches: counting, first-row lookup, routing to CSV staging, layouts.

A row of ``dp_input_opt`` is uploaded when ``uplpadstate`` is exactly
``'1'``.  A batch's *first* uploaded row is the least in ascending
``(filepath, operator, csvmodel, datapurpose)``, text by code point, nulls
last.  A batch is routed to the CSV duplicate-removal staging table when
that row has a file path and its purpose is exactly ``'CC'``.  Every
per-batch answer is an aggregate, so a batch with a third of all rows is
reduced in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.phones import phone_number, with_an_open_digit, without_a_digit
from leadlake.operators.staging import STAGING_PREFIX



def uploaded():
    """A row counts as uploaded when ``uplpadstate`` is exactly '1'."""
    return F.col("uplpadstate") == F.lit("1")

FIRST_ROW_ORDER = ("filepath", "operator", "csvmodel", "datapurpose")
CC_STAGING_TABLE = STAGING_PREFIX + "CC"


def of_batch(rows: DataFrame, guidenum: str | None) -> DataFrame:
    """The rows of one batch, or all rows when no batch number is given."""
    return rows if guidenum is None else rows.where(F.col("guidenum") == F.lit(guidenum))


def upload_batch_count(uploads: DataFrame) -> DataFrame:
    """``guidenum, n_uploaded`` for every batch (0 when nothing was uploaded)."""
    return uploads.groupBy("guidenum").agg(F.count_if(uploaded()).cast("bigint").alias("n_uploaded"))


def _first_uploaded(uploads: DataFrame) -> DataFrame:
    # min over (is-null flag, value) pairs orders non-null values first.
    key = F.struct(*[x for c in FIRST_ROW_ORDER for x in (F.col(c).isNull().alias(c + "_null"), F.col(c))])
    first = uploads.where(uploaded()).groupBy("guidenum").agg(
        F.min(key).alias("_f"), F.count(F.lit(1)).alias("n_uploaded")
    )
    return first.select("guidenum", "n_uploaded", *[F.col("_f")[c].alias(c) for c in FIRST_ROW_ORDER])


def upload_batch_lookup(uploads: DataFrame) -> DataFrame:
    """Per batch with an uploaded row: the four values of its first uploaded row."""
    return _first_uploaded(uploads).select("guidenum", *FIRST_ROW_ORDER)


def _routed(first: DataFrame) -> DataFrame:
    return first.withColumn(
        "staging_table",
        F.when(
            F.col("filepath").isNotNull() & (F.col("datapurpose") == F.lit("CC")),
            F.lit(CC_STAGING_TABLE),
        ),
    )


def upload_batch_prepare(uploads: DataFrame) -> DataFrame:
    """Per batch with an uploaded row: count, first row, and staging table (or null)."""
    return _routed(_first_uploaded(uploads)).select(
        "guidenum", F.col("n_uploaded").cast("bigint"), *FIRST_ROW_ORDER, "staging_table"
    )


def upload_batch_route(uploads: DataFrame) -> DataFrame:
    """The batches routed to CSV staging, with the staging table's name."""
    return (
        _routed(_first_uploaded(uploads))
        .where(F.col("staging_table").isNotNull())
        .select("guidenum", "staging_table")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (guidenum, line_no); stored copies are identical, so whole rows are compared."""
    return lines.distinct()


def routed_lines(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct lines of routed batches with a city code: the staging load.

    Routed batches are one row per batch; the semi-join shuffles the lines
    on ``guidenum``, and AQE splits a skewed batch.
    """
    routed = upload_batch_route(uploads).select("guidenum")
    return (
        distinct_lines(lines.where(F.col("citycode").isNotNull()))
        .join(routed, "guidenum", "left_semi")
    )


def batch_field_layout(fields: DataFrame) -> DataFrame:
    """Each batch's fields in declared order, numbered from 1.

    Order: ``orderno`` as a number with nulls first, then field name, then
    value type (nulls first).  A layout is one CSV template's columns, so a
    batch's rows are few and the window per batch stays small.
    """
    w = Window.partitionBy("guidenum").orderBy(
        F.col("orderno").asc_nulls_first(), F.col("mfield").asc_nulls_first(), F.col("worthtype").asc_nulls_first()
    )
    return fields.select(
        "guidenum",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("mfield").alias("field"),
        "worthtype",
    )


def upload_batch_summary(uploads: DataFrame, fields: DataFrame, lines: DataFrame) -> DataFrame:
    """Per batch of ``dp_input_opt``: rows, uploaded rows, routing, declared fields, file lines."""
    base = uploads.groupBy("guidenum").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(uploaded()).cast("bigint").alias("n_uploaded")
    )
    routed = upload_batch_route(uploads).select("guidenum", F.lit(True).alias("_routed"))
    n_fields = fields.groupBy("guidenum").agg(F.count(F.lit(1)).alias("_nf"))
    n_lines = distinct_lines(lines.select("guidenum", "line_no")).groupBy("guidenum").agg(
        F.count(F.lit(1)).alias("_nl")
    )
    out = base.join(routed, "guidenum", "left").join(n_fields, "guidenum", "left").join(n_lines, "guidenum", "left")
    return out.select(
        "guidenum",
        "n_rows",
        "n_uploaded",
        F.coalesce(F.col("_routed"), F.lit(False)).alias("routed"),
        F.coalesce(F.col("_nf"), F.lit(0)).cast("bigint").alias("n_fields"),
        F.coalesce(F.col("_nl"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def upload_lines_known_phones(lines: DataFrame, leads: DataFrame) -> DataFrame:
    """Distinct file lines whose phone belongs to pool leads, with how many leads hold it."""
    phones = leads.where(F.col("phone").isNotNull()).groupBy("phone").agg(F.count(F.lit(1)).alias("n_leads"))
    d = distinct_lines(lines.where(F.col("mphone").isNotNull()).select("guidenum", "line_no", "mphone"))
    return d.join(phones, d["mphone"] == phones["phone"]).select("guidenum", "line_no", "mphone", "n_leads")


def upload_lines_duplicate_phones(lines: DataFrame) -> DataFrame:
    """Phones on two or more distinct lines of one batch, with first and last line."""
    d = distinct_lines(lines.where(F.col("mphone").isNotNull()).select("guidenum", "line_no", "mphone"))
    return (
        d.groupBy("guidenum", "mphone")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .where(F.col("n_lines") >= 2)
    )


def upload_outcomes(uploads: DataFrame, lines: DataFrame, leads: DataFrame) -> DataFrame:
    """The lines of routed batches with their phone ``number`` and import ``outcome``.

    ``no_phone``: no digits; ``repeated``: an earlier line of any routed batch has the number, by
    batch and line; ``known``: a pool lead has it; ``new``: the line may be imported.

    The earliest line of each number is an aggregate. It is joined back by batch and line, which no two
    lines share, so a number on a third of all lines does not gather them in one task.
    """
    routed = upload_batch_route(uploads).select("guidenum")
    rows = lines.join(routed, "guidenum", "left_semi").dropDuplicates(["guidenum", "line_no"])
    rows = rows.withColumn("number", phone_number(F.col("mphone")))
    known = leads.select(phone_number(F.col("phone")).alias("number")).distinct().withColumn("known", F.lit("known"))
    first = rows.where(F.col("number").isNotNull()).groupBy("number").agg(F.min(F.struct("guidenum", "line_no")).alias("at"))
    first = first.join(known, "number", "left").select("at.*", F.coalesce("known", F.lit("new")).alias("first_outcome"))
    outcome = F.when(F.col("number").isNull(), "no_phone").otherwise(F.coalesce("first_outcome", F.lit("repeated")))
    return rows.join(first, ["guidenum", "line_no"], "left").withColumn("outcome", outcome).drop("first_outcome")


def mistyped_phones(outcomes: DataFrame, leads: DataFrame) -> DataFrame:
    """New numbers of uploaded lines that become a pool lead's number by changing, adding or removing one digit.

    One row per line and such number, with how many leads have it. Lines and known numbers meet in what remains of
    them when one digit is left open or left out. Few numbers remain alike, so no key is shared by many rows.
    """
    known = leads.groupBy(phone_number(F.col("phone")).alias("known_number")).agg(F.count(F.lit(1)).alias("n_leads"))
    known = known.where(F.col("known_number").isNotNull())
    new = outcomes.where(F.col("outcome") == "new").select("guidenum", "line_no", "number")

    def keys(number: str, same_as_shorter: str, same_as_longer: str):
        """What a number is found by; the letters say which side lacks a digit."""
        shorter = F.transform(without_a_digit(F.col(number)), lambda n: F.concat(F.lit(same_as_shorter), n))
        whole = F.array(F.concat(F.lit(same_as_longer), number))
        return F.explode(F.concat(with_an_open_digit(F.col(number)), shorter, whole)).alias("key")

    pairs = new.select("*", keys("number", "a", "b")).join(known.select("*", keys("known_number", "b", "a")), "key")
    return pairs.where(F.col("number") != F.col("known_number")).select("guidenum", "line_no", "number", "known_number", "n_leads")
