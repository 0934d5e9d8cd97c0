"""Exact order statistics of integer minute values, computed from histograms.

Even groups with many flights have few distinct values, so pre-aggregating to counts keeps the sort small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and value, with the row count in `flights`."""
    return df.groupBy(*group_cols, value_col).agg(count("*").alias("flights"))


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add each group's cumulative count up to and including this value (`flights_up_to`) and total (`group_flights`)."""
    group_window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "flights_up_to": F.sum("flights").over(group_window.orderBy(value)),
            "group_flights": F.sum("flights").over(group_window),
        }
    )


def percentile(value: Column, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a histogram with cumulative counts."""
    return F.min(
        when(col("flights_up_to") * 100 >= col("group_flights") * percent, value)
    )


def with_median(
    histogram: DataFrame, group_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add each group's median of `value` to a histogram, averaging the two middle values when the count is even."""
    group_window = Window.partitionBy(*group_cols)
    lower = percentile(value, 50).over(group_window)
    upper = F.min(when(col("flights_up_to") * 2 > col("group_flights"), value)).over(
        group_window
    )
    return with_cumulative_counts(histogram, group_cols, value).select(
        *histogram.columns, ((lower.cast("double") + upper) / 2).alias(output_col)
    )
