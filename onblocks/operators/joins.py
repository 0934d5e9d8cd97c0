"""Join helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
)

BROADCAST_THRESHOLD_BYTES = 32 * 2**20

# Range join bin widths, in minutes.
_NARROW_SLOT, _WIDE_SLOT = 6, 72


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if its estimated size is at most `max_bytes`.

    Larger lookups use a shuffle join, where adaptive query execution splits skewed partitions. Estimating the size
    scans the lookup, so it should be a table or a checkpoint. The estimate uses the JSON-encoded size, which tends to
    be too high.
    """
    size_bytes = lookup.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(lookup) if (size_bytes or 0) <= max_bytes else lookup


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the data, as the planner only sees its compressed size."""
    return df.hint("merge")


def range_join(
    points: DataFrame, intervals: DataFrame, join_keys: Sequence[str], minute_col: str
) -> DataFrame:
    """Inner join points to intervals on `join_keys` where first_minute <= `minute_col` < end_minute.

    Adding a time bin to the join key spreads a hot key across the day. Hot keys also have short intervals, so those
    use narrow bins. Each point probes one bin of each width and is compared with few non-matching intervals.
    """
    duration = col("end_minute") - col("first_minute")
    bin_width = when(duration < 2 * _NARROW_SLOT, _NARROW_SLOT).otherwise(_WIDE_SLOT)
    points = points.withColumn("slot_width", explode(lit([_NARROW_SLOT, _WIDE_SLOT])))
    return _binned_range_join(
        points,
        intervals.withColumn("slot_width", bin_width),
        join_keys,
        minute_col,
        "inner",
    )


def left_range_join(
    points: DataFrame, intervals: DataFrame, join_keys: Sequence[str], minute_col: str
) -> DataFrame:
    """Left join each point to the interval that contains it. Intervals with the same key must not overlap."""
    points, intervals = (
        df.withColumn("slot_width", lit(_WIDE_SLOT)) for df in (points, intervals)
    )
    return _binned_range_join(points, intervals, join_keys, minute_col, "left")


def _binned_range_join(
    points: DataFrame,
    intervals: DataFrame,
    join_keys: Sequence[str],
    minute_col: str,
    how: str,
) -> DataFrame:
    def to_bin_id(value: Column) -> Column:
        # Encode the bin index and bin width in a single integer.
        return floor(value / col("slot_width")) * (_WIDE_SLOT + 1) + col("slot_width")

    minute = col(minute_col)
    start = col("first_minute")
    end = col("end_minute")
    bin_ids = sequence(to_bin_id(start), to_bin_id(end - 1), lit(_WIDE_SLOT + 1))
    binned_intervals = (
        intervals.where(start < end)
        .withColumn("slot", explode(bin_ids))
        .drop("slot_width")
    )
    key_conditions = [
        col(f"point.{name}") == col(f"span.{name}") for name in (*join_keys, "slot")
    ]
    value_cols = binned_intervals.drop(
        *join_keys, "slot", "first_minute", "end_minute"
    ).columns
    return (
        points.withColumn("slot", to_bin_id(minute))
        .alias("point")
        .join(
            hint_shuffle_join(binned_intervals).alias("span"),
            [*key_conditions, start <= minute, minute < end],
            how,
        )
        .select("point.*", *[f"span.{name}" for name in value_cols])
        .drop("slot", "slot_width")
    )
