"""Carrier delay trends. All window functions here run on pre-aggregated daily or monthly rows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    rank,
    unix_date,
)

from onblocks.functions.clocks import month_index
from onblocks.functions.predicates import is_flown, is_late
from onblocks.operators.records import (
    CARRIER_PERIOD,
    delay_aggregates,
    filter_flown,
    filter_valid_carrier_period,
    mean_delay_from_totals,
    filter_monthly_arrivals,
)

# Grouping columns for each grain of the rollup.
GRAINS = {
    "month": ("carrier", "flight_year", "flight_quarter", "flight_month"),
    "quarter": ("carrier", "flight_year", "flight_quarter"),
    "year": ("carrier", "flight_year"),
    "carrier": ("carrier",),
    "all": (),
}


def rollup(records: DataFrame) -> DataFrame:
    """Aggregate flights, late flights and delay at five grains, from carrier and month up to the grand total."""
    rollup_columns = GRAINS["month"]
    monthly_totals = (
        filter_monthly_arrivals(records)
        .groupBy(*CARRIER_PERIOD)
        .agg(
            *delay_aggregates(),
            count_if(is_late("arr_delay_minutes")).alias("late_flights"),
        )
        .withColumn("flight_quarter", ceil(col("flight_month") / 3).cast("int"))
    )
    measures = ("flights", "late_flights", "total_delay")
    rollup_level = bit_count(grouping_id())
    return (
        monthly_totals.rollup(*rollup_columns)
        .agg(
            get(lit(list(GRAINS)), rollup_level).alias("grain"),
            *[F.sum(m).alias(m) for m in measures],
        )
        .select("grain", *rollup_columns, *measures, mean_delay_from_totals())
    )


def rank_carriers_by_on_time_rate(records: DataFrame, carriers: DataFrame) -> DataFrame:
    """Rank carriers within each month by the share of all their flights that were flown and arrived on time.

    Cancellations and null delays count as not on time. Ties get the same rank, and carriers missing from the lookup
    table are ranked with a null name.
    """
    monthly_totals = (
        filter_valid_carrier_period(records)
        .groupBy(*CARRIER_PERIOD)
        .agg(
            count("*").alias("flights"),
            count_if(is_flown() & ~is_late("arr_delay_minutes")).alias(
                "on_time_flights"
            ),
        )
    )
    on_time_rate = col("on_time_flights") / col("flights")
    return monthly_totals.join(carriers, "carrier", "left").select(
        "flight_year",
        "flight_month",
        "carrier",
        "carrier_name",
        "flights",
        "on_time_flights",
        on_time_rate.alias("on_time_share"),
        rank()
        .over(
            Window.partitionBy("flight_year", "flight_month").orderBy(
                on_time_rate.desc()
            )
        )
        .alias("on_time_rank"),
    )


def compare_monthly_delays(records: DataFrame) -> DataFrame:
    """Compare each carrier's monthly mean delay with the prior month, the same month a year earlier and year to date.

    The window frames range over calendar months, so a month without flights yields null instead of an earlier value.
    """
    monthly_totals = (
        filter_monthly_arrivals(records)
        .groupBy(*CARRIER_PERIOD)
        .agg(*delay_aggregates())
    )
    carrier_window = Window.partitionBy("carrier").orderBy(
        month_index(col("flight_year"), col("flight_month"))
    )
    year_to_date_window = Window.partitionBy("carrier", "flight_year").orderBy(
        "flight_month"
    )
    return monthly_totals.select(
        *CARRIER_PERIOD,
        "flights",
        mean_delay_from_totals(),
        _mean_delay_over(carrier_window.rangeBetween(-1, -1)).alias(
            "previous_month_delay"
        ),
        _mean_delay_over(carrier_window.rangeBetween(-12, -12)).alias(
            "previous_year_delay"
        ),
        _mean_delay_over(year_to_date_window).alias("year_to_date_delay"),
    )


def compute_rolling_means(
    records: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute each carrier's flight count and mean delay per day and over trailing windows.

    `window_sizes` are in calendar days and include the current day.
    """
    group_key = ("carrier", "flight_date")
    daily_totals = (
        filter_flown(records, *group_key, "arr_delay_minutes")
        .groupBy(*group_key)
        .agg(*delay_aggregates())
    )
    carrier_window = Window.partitionBy("carrier").orderBy(unix_date("flight_date"))
    rolling_columns = []
    for window_size in window_sizes:
        rolling_window = carrier_window.rangeBetween(1 - window_size, 0)
        rolling_columns.append(
            F.sum("flights").over(rolling_window).alias(f"flights_{window_size}d")
        )
        rolling_columns.append(
            _mean_delay_over(rolling_window).alias(f"mean_delay_{window_size}d")
        )
    return daily_totals.select(
        *group_key, "flights", mean_delay_from_totals(), *rolling_columns
    )


def _mean_delay_over(window: WindowSpec) -> Column:
    return F.sum("total_delay").over(window) / F.sum("flights").over(window)
