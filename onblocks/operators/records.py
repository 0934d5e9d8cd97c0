"""Flight record filters and aggregates shared by the analyses. Re-sent records are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from onblocks.functions.clocks import is_valid_hhmm, scheduled_departure_minute
from onblocks.functions.predicates import has_calendar_month, all_not_null, is_flown
from onblocks.operators.joins import broadcast_if_small

CARRIER_PERIOD = ("carrier", "flight_year", "flight_month")
ROUTE = ("origin", "dest")


def filter_flown(records: DataFrame, *required_cols: str) -> DataFrame:
    """Keep flights that were not cancelled and have no nulls in `required_cols`."""
    return records.where(is_flown() & all_not_null(*required_cols))


def filter_valid_carrier_period(records: DataFrame) -> DataFrame:
    """Keep records with a carrier, a year and a valid month, including cancelled flights."""
    return records.where(all_not_null("carrier", "flight_year") & has_calendar_month())


def filter_monthly_arrivals(records: DataFrame) -> DataFrame:
    """Keep flown records with a carrier, a year, a valid month and a non-null arrival delay."""
    return filter_flown(filter_valid_carrier_period(records), "arr_delay_minutes")


def with_utc_departure(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `utc_departure`, the scheduled departure in Unix epoch minutes, and drop records where it is unknown."""
    utc_offsets = airports.where(all_not_null("utc_offset_minutes")).selectExpr(
        "airport AS origin", "utc_offset_minutes"
    )
    return (
        records.where(all_not_null("flight_date") & is_valid_hhmm("crs_dep_time"))
        .join(broadcast_if_small(utc_offsets), "origin")
        .withColumn(
            "utc_departure", scheduled_departure_minute() - col("utc_offset_minutes")
        )
    )


def delay_aggregates() -> list[Column]:
    """Return aggregate expressions for the record count (`flights`) and the sum of arrival delays (`total_delay`)."""
    return [
        count("*").alias("flights"),
        F.sum("arr_delay_minutes").alias("total_delay"),
    ]


def mean_delay_from_totals() -> Column:
    """Compute `mean_delay` from the `total_delay` and `flights` columns."""
    return (col("total_delay") / col("flights")).alias("mean_delay")
