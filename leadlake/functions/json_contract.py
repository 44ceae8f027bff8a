"""The message contract, as column expressions.

A message is valid when its value is exactly one JSON object (white space
around it allowed) holding every field of its topic's record as a key, each
value a JSON string or null, and a non-null ``id``.  Extra keys never matter
and a repeated key counts by its last value.  The first broken rule names
the error:

``malformed``      null, empty, not JSON, or more than one JSON value
``not_object``     one JSON value that is not an object
``missing_field``  a record field is not a key (keys are case-sensitive)
``non_string``     a record field holds a number, boolean, object or array
``null_key``       ``id`` is null

Spark's JSON-to-variant parser stops after the first complete value and
ignores what follows.  Wrapping the text as ``[V]`` and as ``{"k":V}`` and
requiring both to parse closes that gap: trailing text would have to begin
with both ``]`` and ``}`` to slip through both.  Repeated keys need
``spark.sql.variant.allowDuplicateKeys`` (see ``leadlake.session``), which
makes the last one win.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.schemas import RECORD_KEY, TOPIC_FIELDS

ERROR_CODES = ("malformed", "not_object", "missing_field", "non_string", "null_key")

# Variant types a record field may hold: a JSON string or a JSON null.
_STRING_OR_NULL = ("STRING", "VOID")


def parse_message(value: Column) -> Column:
    """The text as a one-element ``array<variant>``; null unless it is exactly one JSON value."""
    as_object = F.try_parse_json(F.concat(F.lit('{"k":'), value, F.lit("}")))
    as_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    return F.when(as_object.isNull(), F.lit(None)).otherwise(as_array.try_cast("array<variant>"))


def message_object(parsed: Column) -> Column:
    """The single parsed value as ``map<string, variant>`` when it is a JSON object, else null."""
    return F.when(
        F.size(parsed) == 1, F.get(parsed, 0).try_cast("map<string,variant>")
    )


def _all(cols) -> Column:
    return reduce(lambda a, b: a & b, cols)


def _any(cols) -> Column:
    return reduce(lambda a, b: a | b, cols)


def error_for(parsed: Column, obj: Column, fields) -> Column:
    """The first contract rule a message breaks for one record schema, or null."""
    missing = ~_all([F.map_contains_key(obj, f) for f in fields])
    non_string = _any([~F.schema_of_variant(obj[f]).isin(*_STRING_OR_NULL) for f in fields])
    return (
        F.when(parsed.isNull() | (F.size(parsed) != 1), F.lit("malformed"))
        .when(obj.isNull(), F.lit("not_object"))
        .when(missing, F.lit("missing_field"))
        .when(non_string, F.lit("non_string"))
        .when(field_value(obj, RECORD_KEY).isNull(), F.lit("null_key"))
    )


def _fields_by_topic(topics) -> Column:
    return F.create_map(*[x for t in topics for x in (F.lit(t), F.array(*[F.lit(f) for f in TOPIC_FIELDS[t]]))])


def topic_error(topic: Column, parsed: Column, obj: Column, topics=None) -> Column:
    """The contract error of a message, each topic checked against its own record.

    The field list is looked up by topic, so the expression stays the same
    size whatever the number of topics; a message of a topic without a
    record schema is ``unknown_topic``.
    """
    by_topic = _fields_by_topic(topics or TOPIC_FIELDS)
    fields = F.element_at(by_topic, topic)
    missing = F.size(F.array_except(fields, F.map_keys(obj))) > 0
    non_string = F.exists(fields, lambda f: ~F.schema_of_variant(obj[f]).isin(*_STRING_OR_NULL))
    return (
        F.when(~F.map_contains_key(by_topic, topic), F.lit("unknown_topic"))
        .when(parsed.isNull() | (F.size(parsed) != 1), F.lit("malformed"))
        .when(obj.isNull(), F.lit("not_object"))
        .when(missing, F.lit("missing_field"))
        .when(non_string, F.lit("non_string"))
        .when(field_value(obj, RECORD_KEY).isNull(), F.lit("null_key"))
    )


def field_value(obj: Column, field: str | Column) -> Column:
    """A record field as text: its decoded JSON string, or null."""
    return F.try_variant_get(obj[field], "$", "string")


def record_fields(topic: Column) -> Column:
    """The names of a topic's fields."""
    return F.element_at(_fields_by_topic(TOPIC_FIELDS), topic)


def record_values(topic: Column, obj: Column) -> Column:
    """All field values of a record, in the order of its topic's fields."""
    return F.transform(record_fields(topic), lambda f: field_value(obj, f))
