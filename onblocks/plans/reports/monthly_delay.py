"""Monthly delay reports.

The CSV report counts every valid line and rounds up. The table report counts only the lines retained by the keyed
load and rounds to nearest. The difference is intentional; `reconciliation` breaks it down by cause.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr

from onblocks.functions.clocks import utc_date
from onblocks.functions.month_vectors import (
    format_pairs,
    format_vector,
    collect_month_vector,
    single_month_vector,
)
from onblocks.functions.tallies import (
    exact_mean,
    mean_as_double,
    round_nearest,
    round_up,
    merge_sum_counts,
    sum_as_double,
)
from onblocks.operators.monthly import (
    CARRIER_MONTH,
    REPORT_YEAR,
    get_reportable_flights,
    get_reportable_stored_flights,
    aggregate_monthly_delays,
)
from onblocks.operators.records import CARRIER_PERIOD
from onblocks.sources.tables import publish
from onblocks.sources.text_reports import write_report


def compute_monthly_means(flights: DataFrame) -> DataFrame:
    """Return the count of typed flights and their exact mean delay as a decimal string, per carrier and month."""
    return aggregate_monthly_delays(flights).select(
        *CARRIER_MONTH, "delays.flights", exact_mean(col("delays")).alias("mean_delay")
    )


def year_to_date_vector(value: Column) -> Column:
    """Return a carrier's vector of monthly values, populated up to and including the current row's month."""
    return collect_month_vector(
        col("flight_month"),
        value,
        Window.partitionBy("carrier").orderBy("flight_month"),
    )


def build_csv_report(lines: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the rounded-up mean delay and the year-to-date vector per carrier and month."""
    avg_delay = round_up(col("mean_delay"))
    return compute_monthly_means(get_reportable_flights(lines, year)).select(
        *CARRIER_MONTH,
        avg_delay.alias("avg_delay"),
        format_vector(year_to_date_vector(avg_delay)).alias("report"),
    )


def csv_report_order() -> list[Column]:
    """Return the sort order within each CSV report file."""
    return [desc("carrier"), asc("flight_month")]


def write_csv_report(
    lines: DataFrame, output: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Write the CSV report as text to a new directory and return its rows."""
    return write_report(
        build_csv_report(lines, year), output, "carrier", csv_report_order()
    )


def build_table_report(stored: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the mean delay of stored flights per carrier and month, rounded to nearest.

    Each row is formatted as twelve month-value pairs with only its own month set.
    """
    avg_delay = round_nearest(col("mean_delay"))
    return compute_monthly_means(get_reportable_stored_flights(stored, year)).select(
        *CARRIER_MONTH,
        "flights",
        avg_delay.alias("avg_delay"),
        format_pairs(single_month_vector(col("flight_month"), avg_delay)).alias(
            "report"
        ),
    )


def table_report_order() -> list[Column]:
    """Return the sort order within each table report file."""
    return [asc("carrier"), asc("flight_month")]


def write_table_report(
    stored: DataFrame, output: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Write the table report as text to a new directory and return its rows."""
    return write_report(
        build_table_report(stored, year), output, "carrier", table_report_order()
    )


def build_annual_report(lines: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Build one full-year row per carrier, using the format and rounding of each of the two reports."""
    month = col("flight_month")
    mean = col("mean_delay")
    return (
        compute_monthly_means(get_reportable_flights(lines, year))
        .groupBy("carrier")
        .agg(
            F.sum("flights").alias("flights"),
            count("*").cast("int").alias("months_flown"),
            format_vector(collect_month_vector(month, round_up(mean))).alias(
                "vector_report"
            ),
            format_pairs(collect_month_vector(month, round_nearest(mean))).alias(
                "pair_report"
            ),
        )
    )


def build_revision_history(lines: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the CSV report's value per carrier and month as of each UTC date on which lines for it were received.

    Late-arriving lines appear in later months' files. This shows how long a value takes to stabilise, which helps
    decide when to publish.
    """
    flights = get_reportable_flights(lines, year).withColumn(
        "received_on", utc_date("received_at")
    )
    window_sql = "PARTITION BY carrier, flight_month ORDER BY received_on"
    avg_delay = round_up(exact_mean(col("so_far")))
    return (
        aggregate_monthly_delays(flights, [*CARRIER_MONTH, "received_on"])
        .withColumn("so_far", merge_sum_counts("delays", window_sql))
        .select(
            *CARRIER_MONTH,
            "received_on",
            col("delays.flights").alias("new_flights"),
            "so_far.flights",
            avg_delay.alias("avg_delay"),
        )
        .withColumn("previous_delay", expr(f"lag(avg_delay) OVER ({window_sql})"))
    )


def write_monthly_summary(lines: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the all-years table of flight count, total and mean delay per carrier-month, partitioned by year."""
    summary = aggregate_monthly_delays(
        get_reportable_flights(lines, year=None), CARRIER_PERIOD
    ).select(
        *CARRIER_PERIOD,
        "delays.flights",
        sum_as_double(col("delays")).alias("total_delay"),
        mean_as_double(col("delays")).alias("mean_delay"),
    )
    return publish(summary, table_path, partition_by=["flight_year"])
