"""Range scans, key range statistics and split point selection for the keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    get,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from onblocks.errors import JobError
from onblocks.functions.keys import SPLIT_POINTS
from onblocks.functions.values import as_number, as_text
from onblocks.operators.keyed_rows import scan_key_range, with_key_range
from onblocks.operators.lines import SHORT, is_line_kind, parse_lines
from onblocks.workspace import create_local_df

KEY_RANGES = len(SPLIT_POINTS) + 1

_MAX_SAMPLES = 10


def flights_in_key_range(
    stored_rows: DataFrame, start_key: str, stop_key: str
) -> DataFrame:
    """Parse flight details from the stored lines in a key range. Short lines produce nulls."""
    details = {
        name: as_text(col(name))
        for name in ("flight_date", "flight_num", "origin", "dest", "cancelled")
    }
    details["arr_delay_minutes"] = as_number(col("arr_delay_minutes"))
    parsed = parse_lines(
        scan_key_range(stored_rows, start_key, stop_key).select(
            "row_key", "entire_row"
        ),
        "entire_row",
    )
    return parsed.select(
        "row_key",
        *[
            when(~is_line_kind(SHORT), value).alias(name)
            for name, value in details.items()
        ],
    )


def compute_key_range_stats(stored_rows: DataFrame) -> DataFrame:
    """Compute row count, line bytes, min and max key and most frequent carrier per key range, including empty ones."""
    carrier_stats = (
        with_key_range(stored_rows)
        .groupBy("key_range", "carrier")
        .agg(
            F.count("*").alias("rows"),
            F.sum(octet_length("entire_row")).alias("bytes"),
            F.min("row_key").alias("first_key"),
            F.max("row_key").alias("last_key"),
        )
    )
    range_stats = carrier_stats.groupBy("key_range").agg(
        F.sum("rows").alias("stored_rows"),
        F.sum("bytes").alias("line_bytes"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        min_by("carrier", struct(-col("rows"), "carrier")).alias("top_carrier"),
        F.max("rows").alias("top_carrier_rows"),
    )
    all_ranges = stored_rows.sparkSession.range(KEY_RANGES, numPartitions=1).selectExpr(
        "int(id) AS key_range"
    )
    return all_ranges.join(range_stats, "key_range", "left").fillna(0)


def compute_split_points(
    stored_rows: DataFrame, num_ranges: int = KEY_RANGES, tolerance: float = 0.01
) -> DataFrame:
    """Find row keys that split the table into nearly equal ranges, with the exact row count below each.

    The keys are quantiles of a sample whose size depends only on `tolerance`, so the table is never sorted.
    It is scanned three times: to count rows, to sample keys and to validate the splits against exact counts. In the
    rare case that they exceed the tolerance, sampling is retried with a new seed.
    """
    schema = "split_no int, split_key string, rows_below bigint, total_rows bigint"
    keys = stored_rows.select("row_key")
    total_rows = keys.count()
    if not total_rows:
        return create_local_df(stored_rows.sparkSession, [], schema)

    sample_size = round((2 / tolerance) ** 2)
    split_numbers = range(1, num_ranges)
    for seed in range(_MAX_SAMPLES):
        sampled_keys = keys.where(
            pmod(xxhash64("row_key", lit(seed)), lit(total_rows)) < sample_size
        )
        sorted_sample = sampled_keys.agg(
            sort_array(collect_list("row_key")).alias("keys")
        )
        split_keys = sorted_sample.select(
            *[
                get("keys", (size("keys") * i / num_ranges).cast("int"))
                for i in split_numbers
            ]
        ).first()
        counts_below = keys.agg(
            *[count_if(col("row_key") < split_key) for split_key in split_keys]
        ).first()
        splits = [
            (i, split_keys[i - 1], counts_below[i - 1], total_rows)
            for i in split_numbers
        ]
        within_tolerance = all(
            abs(count - i * total_rows / num_ranges) <= tolerance * total_rows + 1
            for i, _, count, _ in splits
        )
        if within_tolerance or sample_size >= total_rows:
            return create_local_df(stored_rows.sparkSession, splits, schema)
    raise JobError(
        f"{_MAX_SAMPLES} samples gave no even split; the table may hold a row key many times"
    )
