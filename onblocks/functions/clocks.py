"""Date and time helpers that use integer arithmetic, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

MINUTES_PER_DAY = 1440

_HHMM_PATTERN = r"\A(?:(?:[01][0-9]|2[0-3])[0-5][0-9]|2400)\z"


def is_valid_hhmm(time_col: str) -> Column:
    """Check whether a column is a four-digit HHmm time from 0000 to 2359, or 2400. Null input returns null."""
    return col(time_col).rlike(_HHMM_PATTERN)


def hhmm_to_minute_of_day(time_col: str) -> Column:
    """Convert an HHmm time to minutes since midnight (0 to 1440), or null if it is invalid."""
    hours = substring(time_col, 1, 2).try_cast("int")
    minutes = substring(time_col, 3, 2).try_cast("int")
    return when(is_valid_hhmm(time_col), hours * 60 + minutes)


def scheduled_departure_minute() -> Column:
    """Return the scheduled departure in local time, as minutes since 1970-01-01 00:00."""
    return unix_date("flight_date").cast(
        "bigint"
    ) * MINUTES_PER_DAY + hhmm_to_minute_of_day("crs_dep_time")


def epoch_minute_to_day(epoch_minute: Column) -> Column:
    """Convert minutes since the Unix epoch to days since the epoch, rounding down."""
    return floor(epoch_minute / MINUTES_PER_DAY)


def epoch_minute_to_timestamp(epoch_minute: Column) -> Column:
    """Convert minutes since the Unix epoch to the UTC timestamp at the start of that minute."""
    return timestamp_seconds(epoch_minute * 60)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        epoch_minute_to_day(unix_seconds(timestamp_col) / 60).cast("int")
    )


def month_index(year: Column, month: Column) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return year.cast("bigint") * 12 + month - 1
