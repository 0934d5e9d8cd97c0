"""Strict parsers from strings to integers, numbers and dates. Invalid input returns null.

Spark's casts alone are too permissive for this data: they accept ' 7' as an integer, and 'NaN' or '1d' as a number.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?(?>[0-9]+\.?[0-9]*|\.[0-9]+)(?>[eE][+-]?[0-9]+)?\s*+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_integer(text: Column) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits: '07' is valid, but ' 7' and '7.0' are not."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def as_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, fraction, exponent and surrounding whitespace."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def as_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def as_text(text: Column) -> Column:
    """Convert empty strings to null. All other strings, including whitespace-only ones, are unchanged."""
    return when(text != "", text)


# Parser for each data type in the flight schema.
PARSERS_BY_TYPE = {
    "string": as_text,
    "int": as_integer,
    "bigint": as_integer,
    "double": as_number,
    "date": as_date,
}
