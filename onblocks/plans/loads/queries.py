"""Run the load jobs on the datasets in a data directory. Tables are written to a scratch directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from onblocks.operators.keyed_rows import STORED_COLUMNS
from onblocks.plans.loads import amendments, deliveries, full, key_ranges
from onblocks.sources.datasets import read_dataset
from onblocks.sources.keyed_table import KeyedTable, restore_keyed_table
from onblocks.sources.loaded_tables import FlightTable, TypedTable
from onblocks.workspace import create_local_df, new_scratch_path


def load_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the keyed table, keeping the latest line per carrier, day and origin."""
    table = KeyedTable(spark, new_scratch_path(spark))
    return full.load_keyed(read_dataset(spark, data_dir, "flight_lines"), table).select(
        *STORED_COLUMNS, "key_range"
    )


def load_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new keyed table and return its delay report for 2007."""
    table = KeyedTable(spark, new_scratch_path(spark))
    return full.load_and_report(
        read_dataset(spark, data_dir, "flight_lines"), table, new_scratch_path(spark)
    )


def strict_table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing reload of the stored table, repeat it without malformed files and return both outcomes."""
    lines = read_dataset(spark, data_dir, "flight_lines")
    table = restore_keyed_table(
        read_dataset(spark, data_dir, "stored_flights"), new_scratch_path(spark)
    )
    outcomes = []
    for attempt, input_lines in enumerate(
        (lines, full.exclude_malformed_files(lines)), start=1
    ):
        try:
            validation, accepted = full.load_keyed_strictly(input_lines, table), True
        except full.ShortLineError as error:
            validation, accepted = error.check, False
        outcomes.append((attempt, *validation, accepted, table.read().count()))
    schema = (
        "attempt int, input_lines bigint, short_lines bigint, first_short_line_id bigint, accepted boolean, "
        "table_rows bigint"
    )
    return create_local_df(spark, outcomes, schema)


def resumable_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the files, resume with the rest and return the load status of each file."""
    lines = read_dataset(spark, data_dir, "flight_lines")
    table_path = new_scratch_path(spark)
    first_batch_size = math.ceil(lines.select("file_name").distinct().count() / 2)
    deliveries.load_pending_lines(
        lines, KeyedTable(spark, table_path), max_files=first_batch_size
    )
    deliveries.load_pending_lines(lines, KeyedTable(spark, table_path))
    return deliveries.get_file_load_status(KeyedTable(spark, table_path))


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections into the stored table and return its contents."""
    table = restore_keyed_table(
        read_dataset(spark, data_dir, "stored_flights"), new_scratch_path(spark)
    )
    amendments.apply_corrections(
        read_dataset(spark, data_dir, "correction_lines"), table
    )
    return table.read().select(*STORED_COLUMNS, "correction_id")


def reload_one_month(
    spark: SparkSession, data_dir: str, year: str = "2007", month: str = "12"
) -> DataFrame:
    """Backfill one month of the stored table from the CSV lines, by default December 2007, and return all rows."""
    table = restore_keyed_table(
        read_dataset(spark, data_dir, "stored_flights"), new_scratch_path(spark)
    )
    amendments.reload_month(
        read_dataset(spark, data_dir, "flight_lines"), table, year, month
    )
    is_reloaded = col("line_id").isNotNull().alias("reloaded")
    return table.read().select(
        "row_key", "entire_row", "flight_year", "flight_month", is_reloaded
    )


def correction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each corrected row, with the correction that superseded it."""
    stored_rows, corrections = (
        read_dataset(spark, data_dir, name)
        for name in ("stored_flights", "correction_lines")
    )
    return amendments.write_version_history(
        stored_rows, corrections, new_scratch_path(spark)
    )


def lossless_flight_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table with the latest line of each distinct flight."""
    table = FlightTable(spark, new_scratch_path(spark))
    return full.load_per_flight(read_dataset(spark, data_dir, "flight_lines"), table)


def csv_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all data lines into a table with 55 typed fields, partitioned by year and month."""
    table = TypedTable(spark, new_scratch_path(spark))
    return full.load_typed(read_dataset(spark, data_dir, "flight_lines"), table)


def stored_key_range_scan(
    spark: SparkSession,
    data_dir: str,
    start_key: str = "Q0_2007",
    stop_key: str = "Q0_2008",
) -> DataFrame:
    """Return flight details for the stored rows in a key range, by default those of carrier Q0 in 2007."""
    return key_ranges.flights_in_key_range(
        read_dataset(spark, data_dir, "stored_flights"), start_key, stop_key
    )


def key_range_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of stored rows across the five key ranges."""
    return key_ranges.compute_key_range_stats(
        read_dataset(spark, data_dir, "stored_flights")
    )


def approx_key_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find four row keys that would split the stored table into five ranges of nearly equal size."""
    return key_ranges.compute_split_points(
        read_dataset(spark, data_dir, "stored_flights")
    )
