"""Queries that expose each intermediate step of the load and report pipelines for the datasets in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    lit,
    row_number,
    spark_partition_id,
)

from onblocks.functions.keys import key_month, row_key
from onblocks.functions.month_vectors import (
    format_pairs,
    format_vector,
    collect_month_vector,
)
from onblocks.functions.predicates import has_calendar_month, all_not_null, is_flown
from onblocks.functions.tallies import (
    exact_mean,
    mean_as_double,
    round_nearest,
    round_up,
    two_decimals,
)
from onblocks.layout import FIELDS
from onblocks.operators.keyed_rows import (
    CELL_COLUMNS,
    STORED_COLUMNS,
    scan_flown,
    to_stored_rows,
    deduplicate_by_row_key,
)
from onblocks.operators.lines import (
    DATA,
    data_lines,
    is_line_kind,
    parse_lines,
    prefilter_by_year,
)
from onblocks.operators.monthly import (
    CARRIER_MONTH,
    REPORT_YEAR,
    get_reportable_flights,
    get_reportable_stored_flights,
    has_required_fields,
    is_in_year,
    cast_flight_fields,
)
from onblocks.plans.loads.full import load_keyed
from onblocks.plans.reports import keyed_values, monthly_delay
from onblocks.sources.datasets import read_dataset
from onblocks.sources.keyed_table import restore_keyed_table
from onblocks.sources.text_reports import repartition_and_sort
from onblocks.workspace import new_scratch_path

_REPORT_FIELDS = (
    "flight_year",
    "flight_month",
    "flight_date",
    "carrier",
    "origin",
    "dest",
    "arr_delay_minutes",
)


def unreadable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return header and short lines. Reports skip both, and short lines also fail a strict load."""
    parsed = parse_lines(read_dataset(spark, data_dir, "flight_lines"))
    return parsed.where(~is_line_kind(DATA)).select(
        "line_id", "file_name", "line_kind", "raw_line"
    )


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report fields of each data line, with year, month and delay cast to numeric types."""
    return _parse_typed_lines(read_dataset(spark, data_dir, "flight_lines"))


def lines_of_report_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed lines for 2007."""
    lines = prefilter_by_year(
        read_dataset(spark, data_dir, "flight_lines"), REPORT_YEAR
    )
    return _parse_typed_lines(lines).where(is_in_year(REPORT_YEAR))


def flown_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed lines flagged as not cancelled."""
    return typed_lines(spark, data_dir).where(is_flown())


def complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed lines that have a date, carrier, destination and delay."""
    return typed_lines(spark, data_dir).where(has_required_fields())


def lines_with_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed lines with a month between 1 and 12."""
    return typed_lines(spark, data_dir).where(has_calendar_month())


def line_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row key that the load assigns to each data line."""
    return data_lines(read_dataset(spark, data_dir, "flight_lines")).select(
        "line_id", row_key().alias("row_key")
    )


def line_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six values that the load stores for each data line."""
    stored = to_stored_rows(
        data_lines(read_dataset(spark, data_dir, "flight_lines")), "line_id"
    )
    return stored.select("line_id", "entire_row", *CELL_COLUMNS)


def surviving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line ID and file name retained for each row key after deduplication."""
    return deduplicate_by_row_key(read_dataset(spark, data_dir, "flight_lines")).select(
        "row_key", "line_id", "file_name"
    )


def stored_by_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row with the key range partition it is written to."""
    table = restore_keyed_table(
        read_dataset(spark, data_dir, "stored_flights"), new_scratch_path(spark)
    )
    return table.read().select(*STORED_COLUMNS, "key_range")


def replaced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed table after overwriting its stored rows with the CSV lines."""
    table = restore_keyed_table(
        read_dataset(spark, data_dir, "stored_flights"), new_scratch_path(spark)
    )
    return load_keyed(read_dataset(spark, data_dir, "flight_lines"), table).select(
        *STORED_COLUMNS
    )


def scanned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows whose cells match the table report's scan filter: flown in 2007."""
    return scan_flown(read_dataset(spark, data_dir, "stored_flights"), REPORT_YEAR)


def stored_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored line into its 55 fields."""
    stored = read_dataset(spark, data_dir, "stored_flights").select(
        "row_key", "entire_row"
    )
    return parse_lines(stored, "entire_row").select("row_key", "line_kind", *FIELDS)


def unrounded_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV report's flight count and unrounded mean delay per carrier and month."""
    return _with_double_mean(_compute_csv_means(spark, data_dir))


def means_rounded_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV report's means before and after rounding up."""
    return _with_double_mean(
        _compute_csv_means(spark, data_dir).withColumn(
            "avg_delay", round_up(col("mean_delay"))
        )
    )


def means_rounded_to_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table report's means before and after rounding to nearest."""
    means = monthly_delay.compute_monthly_means(
        get_reportable_stored_flights(read_dataset(spark, data_dir, "stored_flights"))
    )
    return _with_double_mean(
        means.withColumn("avg_delay", round_nearest(col("mean_delay")))
    )


def year_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each carrier's table report values into twelve month columns, with 0 for months without flights."""
    return _build_year_vectors(means_rounded_to_nearest(spark, data_dir)).select(
        "carrier", *_month_columns()
    )


def running_year_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV report's year-to-date values as twelve month columns, per carrier and month."""
    year_to_date = means_rounded_up(spark, data_dir).withColumn(
        "vector", monthly_delay.year_to_date_vector(col("avg_delay"))
    )
    return year_to_date.select(*CARRIER_MONTH, *_month_columns())


def year_as_vector_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each carrier's CSV report values as a single vector string."""
    vectors = _build_year_vectors(means_rounded_up(spark, data_dir))
    return vectors.select("carrier", format_vector(col("vector")).alias("report"))


def year_as_pair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each carrier's table report values as a single line of month-value pairs."""
    vectors = _build_year_vectors(means_rounded_to_nearest(spark, data_dir))
    return vectors.select("carrier", format_pairs(col("vector")).alias("report"))


def year_as_two_decimal_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each carrier's monthly means from the CSV lines as month-value pairs with two decimal places."""
    vectors = _build_year_vectors(
        _compute_csv_means(spark, data_dir).withColumn(
            "avg_delay", two_decimals(col("mean_delay"))
        )
    )
    return vectors.select("carrier", format_pairs(col("vector")).alias("report"))


def key_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed month and row count for each carrier_year_month key."""
    keyed_delays = read_dataset(spark, data_dir, "keyed_delays").where(
        all_not_null("delay_key")
    )
    key_counts = keyed_delays.groupBy("delay_key").agg(count("*").alias("key_rows"))
    return key_counts.withColumn("key_month", key_month(col("delay_key")))


def key_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, unrounded mean and two-decimal mean of the numeric values per carrier_year_month key."""
    return keyed_values.aggregate_by_key(
        read_dataset(spark, data_dir, "keyed_delays")
    ).select(
        "delay_key",
        col("delays.flights").alias("value_count"),
        mean_as_double(col("delays")).alias("mean_delay"),
        two_decimals(exact_mean(col("delays"))).alias("mean_text"),
    )


def report_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's file number and line count in the CSV report."""
    return (
        csv_report_layout(spark, data_dir)
        .groupBy("carrier", "file_no")
        .agg(count("*").alias("report_lines"))
    )


def csv_report_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file and line number of each CSV report row, numbered by carrier descending and month ascending."""
    report = monthly_delay.build_csv_report(
        read_dataset(spark, data_dir, "flight_lines")
    )
    return _with_file_and_line_numbers(report, monthly_delay.csv_report_order())


def table_report_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file and line number of each table report row, numbered by carrier and month ascending."""
    report = monthly_delay.build_table_report(
        read_dataset(spark, data_dir, "stored_flights")
    )
    return _with_file_and_line_numbers(report, monthly_delay.table_report_order())


def written_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table report and read it back from its text files."""
    output = new_scratch_path(spark)
    monthly_delay.write_table_report(
        read_dataset(spark, data_dir, "stored_flights"), output
    )
    return spark.read.text(output).toDF("report_line")


def written_key_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report per carrier_year_month key and read it back from its text files."""
    output = new_scratch_path(spark)
    keyed_values.write_key_report(read_dataset(spark, data_dir, "keyed_delays"), output)
    return spark.read.text(output).toDF("report_line")


def _compute_csv_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_delay.compute_monthly_means(
        get_reportable_flights(read_dataset(spark, data_dir, "flight_lines"))
    )


def _with_double_mean(means: DataFrame) -> DataFrame:
    return means.withColumn("mean_delay", col("mean_delay").cast("double"))


def _parse_typed_lines(lines: DataFrame) -> DataFrame:
    return cast_flight_fields(data_lines(lines)).select(
        "line_id", *_REPORT_FIELDS, "cancelled"
    )


def _build_year_vectors(means: DataFrame) -> DataFrame:
    return means.groupBy("carrier").agg(
        collect_month_vector(col("flight_month"), col("avg_delay")).alias("vector")
    )


def _month_columns() -> list[Column]:
    return [
        coalesce(element_at("vector", month), lit(0)).alias(f"month_{month}")
        for month in range(1, 13)
    ]


def _with_file_and_line_numbers(
    report: DataFrame, sort_order: list[Column]
) -> DataFrame:
    partitioned = repartition_and_sort(report, "carrier", sort_order).withColumn(
        "file_no", spark_partition_id()
    )
    line_no = row_number().over(Window.partitionBy("file_no").orderBy(*sort_order))
    return partitioned.select(
        "file_no", line_no.alias("line_no"), *CARRIER_MONTH, "report"
    )
