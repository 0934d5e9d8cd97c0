"""Window expressions for data pre-aggregated to one row per day, month or minute."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, row_number


def sum_over_range(
    value: Column | str, window: WindowSpec, start_offset: int, end_offset: int
) -> Column:
    """Sum integers over the range frame [start_offset, end_offset] of an ordered window. An empty frame returns 0.

    Uses the difference of two cumulative sums, because Spark recomputes a sliding frame for every row.
    """

    def cumulative_sum(offset: int) -> Column:
        return coalesce(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset)),
            lit(0),
        )

    return cumulative_sum(end_offset) - cumulative_sum(start_offset - 1)


def consecutive_run_id(position: Column, window: WindowSpec) -> Column:
    """Assign an ID to each run of consecutive integers in a partition (gaps and islands). Positions must be distinct."""
    return position - row_number().over(window.orderBy(position))
