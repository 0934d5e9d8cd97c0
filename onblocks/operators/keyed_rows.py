"""Build, deduplicate and scan the rows of the keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from onblocks.functions.keys import ROW_KEY_FIELDS, key_range, row_key
from onblocks.functions.predicates import is_flown
from onblocks.operators.latest import get_latest_per_key
from onblocks.operators.lines import data_lines

# Fields extracted from the raw line and stored as string columns.
CELL_COLUMNS = (
    "carrier",
    "flight_year",
    "flight_month",
    "arr_delay_minutes",
    "cancelled",
)
STORED_COLUMNS = ("row_key", "entire_row", *CELL_COLUMNS)


def to_stored_rows(
    parsed: DataFrame, *extra_cols: str, key_fields: Sequence[str] = ROW_KEY_FIELDS
) -> DataFrame:
    """Project parsed lines to the stored schema (row key, raw line and cell columns), followed by `extra_cols`."""
    return parsed.select(
        row_key(key_fields).alias("row_key"),
        col("raw_line").alias("entire_row"),
        *CELL_COLUMNS,
        *extra_cols
    )


def deduplicate_by_row_key(lines: DataFrame) -> DataFrame:
    """Return one stored row per row key from the data line with the highest line_id, even if its flight is invalid."""
    return get_latest_per_key(
        to_stored_rows(data_lines(lines), "line_id", "file_name"),
        ["row_key"],
        "line_id",
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return one stored row per corrected row key from the data line with the highest correction_id."""
    return get_latest_per_key(
        to_stored_rows(data_lines(corrections), "correction_id"),
        ["row_key"],
        "correction_id",
    )


def with_key_range(df: DataFrame) -> DataFrame:
    """Add the key range in which each row is stored."""
    return df.withColumn("key_range", key_range(col("row_key")))


def scan_flown(stored_rows: DataFrame, year: int) -> DataFrame:
    """Filter on the cell columns for flights flown in `year`. Both predicates are pushed down to the Parquet reader."""
    return stored_rows.where((col("flight_year") == str(year)) & is_flown())


def scan_key_range(stored_rows: DataFrame, start_key: str, stop_key: str) -> DataFrame:
    """Return rows where `start_key` <= row_key < `stop_key`, comparing keys in byte order."""
    if "key_range" in stored_rows.columns:
        stored_rows = stored_rows.where(
            col("key_range").between(
                key_range(lit(start_key)), key_range(lit(stop_key))
            )
        )
    return stored_rows.where(
        (col("row_key") >= start_key) & (col("row_key") < stop_key)
    )
