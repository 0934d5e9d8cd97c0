"""Filter flights for the delay reports and aggregate them by carrier and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from onblocks.functions.predicates import (
    has_calendar_month,
    all_non_empty,
    all_not_null,
    is_flown,
)
from onblocks.functions.tallies import agg_sum_count_by
from onblocks.functions.values import as_integer, as_number
from onblocks.operators.keyed_rows import scan_flown
from onblocks.operators.lines import data_lines, prefilter_by_year

REPORT_YEAR = 2007
CARRIER_MONTH = ("carrier", "flight_month")

# String fields that must be non-empty for a line to be reported.
REQUIRED_TEXT_COLUMNS = ("flight_date", "carrier", "dest")

# The only `cancelled` value in a stored raw line that overrides a cell column marking the flight as flown.
_CANCELLED_IN_STORED_LINE = "1"


def cast_flight_fields(parsed: DataFrame) -> DataFrame:
    """Cast year and month to integers and the arrival delay to a number. The date remains a string."""
    return parsed.withColumns(
        {
            "flight_year": as_integer(col("flight_year")),
            "flight_month": as_integer(col("flight_month")),
            "arr_delay_minutes": as_number(col("arr_delay_minutes")),
        }
    )


def has_required_fields() -> Column:
    """Check whether a typed flight has a date, a carrier, a destination and an arrival delay."""
    return all_non_empty(*REQUIRED_TEXT_COLUMNS) & all_not_null("arr_delay_minutes")


def is_in_year(year: int | None) -> Column:
    """Check whether a typed flight is in `year`. None matches any non-null year."""
    return all_not_null("flight_year") if year is None else col("flight_year") == year


def is_reportable(year: int | None) -> Column:
    """Check whether a typed flight counts toward the delay metrics for `year`."""
    return is_flown() & is_in_year(year) & has_calendar_month() & has_required_fields()


def get_reportable_flights(
    lines: DataFrame, year: int | None = REPORT_YEAR
) -> DataFrame:
    """Parse reportable lines into typed flights. All other lines, including malformed ones, are skipped."""
    candidates = lines if year is None else prefilter_by_year(lines, year)
    return cast_flight_fields(data_lines(candidates)).where(is_reportable(year))


def get_reportable_stored_flights(
    stored_rows: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Parse reportable stored rows into typed flights. Cell columns filter the scan; values come from the raw line."""
    flights = cast_flight_fields(
        data_lines(scan_flown(stored_rows, year).select("entire_row"), "entire_row")
    )
    not_cancelled = col("cancelled") != _CANCELLED_IN_STORED_LINE
    return flights.where(
        not_cancelled & is_in_year(year) & has_calendar_month() & has_required_fields()
    )


def aggregate_monthly_delays(
    flights: DataFrame, group_cols: Sequence[str] = CARRIER_MONTH
) -> DataFrame:
    """Aggregate the sum and count of arrival delays per group into the `delays` column."""
    return agg_sum_count_by(flights, group_cols, "arr_delay_minutes")
