"""Helpers for the keyed flight table's row keys and the carrier_year_month keys of pre-keyed delay values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, split_part, when

from onblocks.functions.values import as_integer

# Row key fields, in order. The grain is carrier, date and origin airport, not an individual flight.
ROW_KEY_FIELDS = ("carrier", "flight_year", "flight_month", "flight_date", "origin")

# Boundaries that partition the keyed table into five key ranges.
SPLIT_POINTS = ("E", "I", "N", "T")


def row_key(fields: Sequence[str] = ROW_KEY_FIELDS) -> Column:
    """Build a row key by joining the raw string fields with underscores, including empty fields."""
    return concat_ws("_", *[coalesce(name, lit("")) for name in fields])


def key_range(key: Column, split_points: Sequence[str] = SPLIT_POINTS) -> Column:
    """Return the key's range index: the number of split points less than or equal to it in byte order."""
    return sum(
        ((key >= split_point).cast("int") for split_point in split_points), lit(0)
    )


def get_key_part(key: Column, position: int) -> Column:
    """Return the underscore-delimited key part at a 1-based position, or an empty string if out of range."""
    return split_part(key, lit("_"), lit(position))


def key_month(key: Column) -> Column:
    """Extract the month from the third key part, or null if it is not an integer from 1 to 12."""
    month = as_integer(get_key_part(key, 3))
    return when(month.between(1, 12), month)
