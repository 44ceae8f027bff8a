"""Phone numbers as they compare: by their digits, whatever the spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def phone_number(phone: Column) -> Column:
    """The ASCII digits of a phone's text, without the country code 86 before 11 digits; null without digits."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    national = F.when((F.length(digits) == 13) & digits.startswith("86"), F.substring(digits, 3, 11)).otherwise(digits)
    return F.nullif(national, F.lit(""))


def _cut_at_each(number: Column, mark: str) -> Column:
    """The number once for each of its digits, with ``mark`` in the digit's place."""
    places = F.sequence(F.lit(0), F.length(number) - 1)
    return F.transform(places, lambda i: F.concat(F.substring(number, F.lit(1), i), F.lit(mark), F.substring(number, i + 2, F.length(number))))


def with_an_open_digit(number: Column) -> Column:
    """The number with each digit left open in turn: two numbers share one of these if one digit at most was changed."""
    return _cut_at_each(number, "?")


def without_a_digit(number: Column) -> Column:
    """The distinct numbers that remain when one digit is left out."""
    return F.array_distinct(_cut_at_each(number, ""))
