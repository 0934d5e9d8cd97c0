"""Compute row numbers, lag and lead within keys that may be too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from onblocks.operators.joins import broadcast_if_small
from onblocks.workspace import checkpoint


def assign_range_slices(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Range-partition rows by `key_col` and `order_col` into roughly equal slices, identified by `slice_no`.

    A skewed key spans many slices. The boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    return checkpoint(
        df.repartitionByRange(key_col, order_col).withColumn(
            "slice_no", spark_partition_id()
        )
    )


def with_position_lag_lead(
    sliced: DataFrame, key_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Add the 1-based row number (`position`) and the lag (`previous`) and lead (`following`) of `value_col` per key.

    `order_col` must be unique within a key. Row-level windows cover a single slice. Offsets and values from other
    slices come from a lookup of the keys that cross a slice boundary, of which each slice has at most two.
    """
    entry = struct(col(order_col).alias("order"), col(value_col).alias("value"))
    slice_stats = sliced.groupBy(key_col, "slice_no").agg(
        count("*").alias("rows"),
        F.min(entry)["value"].alias("first"),
        F.max(entry)["value"].alias("last"),
    )
    key_window = Window.partitionBy(key_col).orderBy("slice_no")
    boundaries = slice_stats.select(
        key_col,
        "slice_no",
        (F.sum("rows").over(key_window) - col("rows")).alias("rows_before"),
        lag("last").over(key_window).alias("value_before"),
        lead("first").over(key_window).alias("value_after"),
        lead("slice_no").over(key_window).alias("slice_after"),
    ).where((col("rows_before") > 0) | col("slice_after").isNotNull())

    slice_window = Window.partitionBy(key_col, "slice_no").orderBy(order_col)
    prev_entry = lag(entry).over(slice_window)
    next_entry = lead(entry).over(slice_window)
    return sliced.join(
        broadcast_if_small(checkpoint(boundaries)), [key_col, "slice_no"], "left"
    ).select(
        *sliced.columns,
        (row_number().over(slice_window) + coalesce("rows_before", lit(0))).alias(
            "position"
        ),
        when(prev_entry.isNull(), col("value_before"))
        .otherwise(prev_entry["value"])
        .alias("previous"),
        when(next_entry.isNull(), col("value_after"))
        .otherwise(next_entry["value"])
        .alias("following"),
    )
