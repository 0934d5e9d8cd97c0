"""Predicates for filtering flights. They work on both parsed lines and flight records."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql.functions import col

# Valid values of the cancelled and diverted flags. Any other value, such as '0' or '1', is neither clear nor set.
FLAG_CLEAR = "0.00"
FLAG_SET = "1.00"

LATE_THRESHOLD_MINUTES = 15


def is_flown() -> Column:
    """Check whether the flight is explicitly flagged as not cancelled."""
    return col("cancelled") == FLAG_CLEAR


def is_cancelled() -> Column:
    """Check whether the flight is explicitly flagged as cancelled."""
    return col("cancelled") == FLAG_SET


def is_late(delay_col: str) -> Column:
    """Check whether the delay in `delay_col` is at least 15 minutes."""
    return col(delay_col) >= LATE_THRESHOLD_MINUTES


def has_calendar_month() -> Column:
    """Check whether the integer column flight_month is between 1 and 12."""
    return col("flight_month").between(1, 12)


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return functools.reduce(operator.and_, (col(name).isNotNull() for name in columns))


def all_non_empty(*columns: str) -> Column:
    """Check whether all the given string columns are non-empty. Whitespace counts as non-empty."""
    return functools.reduce(operator.and_, (col(name) != "" for name in columns))
