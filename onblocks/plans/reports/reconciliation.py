"""Reconciliation of the CSV report against the table report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, try_subtract, when

from onblocks.functions.keys import row_key
from onblocks.functions.tallies import (
    exact_mean,
    round_nearest,
    round_up,
    agg_sum_count,
)
from onblocks.operators.lines import data_lines
from onblocks.operators.monthly import (
    CARRIER_MONTH,
    REPORT_YEAR,
    is_reportable,
    cast_flight_fields,
)


def reconcile_reports(lines: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compare both reports per carrier and month, attributing the gap to rounding and flights lost in the keyed load.

    Both sides are computed in a single pass over the lines, without shuffling the raw line text.
    """
    parsed = data_lines(lines).withColumns(
        {"row_key": row_key(), "year_text": col("flight_year")}
    )
    reportable_delay = when(is_reportable(year), col("arr_delay_minutes"))
    table_scan_delay = when(col("year_text") == str(year), reportable_delay)

    # Each key has one group per delay value. Underscores inside fields can also cause key collisions across carriers.
    delay_groups = (
        cast_flight_fields(parsed.where(col("row_key").contains(str(year))))
        .groupBy("row_key", *CARRIER_MONTH, reportable_delay.alias("delay"))
        .agg(
            count("*").alias("lines"),
            F.max("line_id").alias("last_line_id"),
            max_by(table_scan_delay, "line_id").alias("last_delay"),
        )
    )
    is_latest = col("last_line_id") == F.max("last_line_id").over(
        Window.partitionBy("row_key")
    )
    monthly_totals = (
        delay_groups.withColumn("stored_delay", when(is_latest, col("last_delay")))
        .groupBy(*CARRIER_MONTH, "delay", "stored_delay")
        .agg(F.sum("lines").alias("lines"), count("*").alias("row_keys"))
        .groupBy(*CARRIER_MONTH)
        .agg(
            agg_sum_count("delay", "lines").alias("in_files"),
            agg_sum_count("stored_delay", "row_keys").alias("in_table"),
        )
        .where(col("in_files.flights") > 0)
    )

    # Project the means as separate columns so each division is evaluated only once.
    means = monthly_totals.withColumns(
        {
            "csv_mean": exact_mean(col("in_files")),
            "table_delay": round_nearest(exact_mean(col("in_table"))),
        }
    )
    csv_mean = col("csv_mean")
    table_delay = col("table_delay")
    return means.select(
        *CARRIER_MONTH,
        col("in_files.flights").alias("csv_flights"),
        round_up(csv_mean).alias("csv_delay"),
        col("in_table.flights").alias("table_flights"),
        table_delay,
        (round_up(csv_mean) - round_nearest(csv_mean)).alias("rounding_gap"),
        try_subtract(round_nearest(csv_mean), table_delay).alias("loss_gap"),
    )
