"""Helpers for building month vectors and formatting them for reports.

A month vector is an array of twelve values starting with January. Months without data are null and are formatted as 0.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    format_string,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)


def collect_month_vector(
    month: Column, value: Column, window: WindowSpec | None = None
) -> Column:
    """Aggregate the values of a group or window frame into a month vector. Requires at most one row per month."""
    entries = collect_list(struct(month, value))
    values_by_month = map_from_entries(
        entries if window is None else entries.over(window)
    )
    return transform(
        _months(), lambda month_num: try_element_at(values_by_month, month_num)
    )


def single_month_vector(month: Column, value: Column) -> Column:
    """Build a vector with only `month` set. All elements are null if `month` is null."""
    return transform(_months(), lambda month_num: when(month_num == month, value))


def format_vector(vector: Column) -> Column:
    """Text like '[11, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]'."""
    return format_string("[%s]", array_join(vector.cast("array<string>"), ", ", "0"))


def format_pairs(vector: Column) -> Column:
    """Format a vector as (month, value) pairs, e.g. '(1, 0), (2, 7), ..., (12, 0)'."""
    pairs = transform(
        vector.cast("array<string>"),
        lambda value, index: format_string(
            "(%d, %s)", index + 1, coalesce(value, lit("0"))
        ),
    )
    return array_join(pairs, ", ")


def _months() -> Column:
    return sequence(lit(1), lit(12))
