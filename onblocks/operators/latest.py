"""Last-write-wins deduplication and filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from onblocks.operators.joins import hint_shuffle_join


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order_col` per key, plus any `aggregates` over all rows of that key.

    Unlike a ranking window, partial aggregation keeps one candidate per key and task before the shuffle, so a skewed
    key costs no more than any other.
    """
    value_struct = struct(*[name for name in df.columns if name not in key_cols])
    aggregated = df.groupBy(*key_cols).agg(
        max_by(value_struct, order_col).alias("_latest"), *aggregates
    )
    return aggregated.select("*", "_latest.*").drop("_latest")


def filter_newer_rows(
    incoming: DataFrame, existing: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Drop incoming rows whose key is already in `existing` with an equal or higher `order_col`."""
    existing = hint_shuffle_join(
        existing.where(col(order_col).isNotNull()).select(*key_cols, order_col)
    ).alias("held")
    key_conditions = [col(f"new.{name}") == col(f"held.{name}") for name in key_cols]
    return incoming.alias("new").join(
        existing,
        [*key_conditions, col(f"new.{order_col}") <= col(f"held.{order_col}")],
        "left_anti",
    )
