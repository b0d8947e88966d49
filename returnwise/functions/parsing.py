"""Typing of the ERP's text fields with built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date text: 1-2 digit day, 1-2 digit month, 4-digit year.
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# The same shape with optional surrounding white space, used by the shape checks.
DAY_FIRST_DATE_PADDED = r"^\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s*$"


# A decimal number, with an exponent or without; Spark's cast alone also takes "12F" and "1997d".
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def day_first_date(text: Column) -> Column:
    """Text ``d/M/yyyy`` (spaces trimmed) to DATE; any other text or an impossible date gives NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DAY_FIRST_DATE), F.try_to_date(trimmed, "d/M/yyyy"))


def to_number(text: Column) -> Column:
    """Text to DOUBLE; anything but a finite decimal number gives NULL."""
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def to_integer(text: Column) -> Column:
    """Text to INT; anything but an integer gives NULL."""
    return text.try_cast("int")


def upper_contains(text: Column, pattern: str) -> Column:
    """Upper-cased text contains ``pattern``; NULL text is False."""
    return F.coalesce(F.upper(text).contains(pattern), F.lit(False))


def middle_number(text: Column) -> Column:
    """Middle number of a ``d/M/yyyy`` text (the month) as an INT; NULL when the shape differs."""
    return F.regexp_extract(text, r"^\s*[0-9]{1,2}/([0-9]{1,2})/[0-9]{4}\s*$", 1).try_cast("int")


def round_half_even(value: Column, digits: int = 0) -> Column:
    return F.bround(value, digits)


def round_half_up(value: Column, digits: int = 0) -> Column:
    return F.round(value, digits)
