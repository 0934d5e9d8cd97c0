"""Delays by route and by region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
)

from onblocks.functions.predicates import all_not_null
from onblocks.operators.histograms import build_histogram, with_median
from onblocks.operators.joins import broadcast_if_small
from onblocks.operators.records import (
    CARRIER_PERIOD,
    ROUTE,
    delay_aggregates,
    filter_flown,
    mean_delay_from_totals,
    filter_monthly_arrivals,
)
from onblocks.workspace import checkpoint

UNKNOWN_STATE = "unknown"


def rank_routes_by_total_delay(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each carrier's `top_n` routes by total delay minutes.

    Ranking uses the sum rather than the mean, so a busy route with modest delays can rank first. Ties are broken by
    airport codes.
    """
    group_key = ("carrier", *ROUTE)
    rank_window = Window.partitionBy("carrier").orderBy(desc("total_delay"), *ROUTE)
    return (
        filter_flown(records, *group_key, "arr_delay_minutes")
        .groupBy(*group_key)
        .agg(*delay_aggregates())
        .withColumn("route_rank", row_number().over(rank_window))
        .where(col("route_rank") <= top_n)
        .select(
            "carrier",
            "route_rank",
            *ROUTE,
            "flights",
            "total_delay",
            mean_delay_from_totals()
        )
    )


def compare_with_competitors(records: DataFrame) -> DataFrame:
    """Compare each carrier's mean delay with that of its competitors, over the routes and months they share.

    Competitor totals are the market totals minus the carrier's own, which avoids a self-join.
    """
    market_window = Window.partitionBy(*ROUTE, "flight_year", "flight_month")
    competitor_mean = try_divide(
        F.sum("total_delay").over(market_window) - col("total_delay"),
        F.sum("flights").over(market_window) - col("flights"),
    )
    has_competitors = all_not_null("rival_mean")
    contested_flights = F.sum(when(has_competitors, col("flights")).otherwise(0))
    return (
        filter_monthly_arrivals(records)
        .where(all_not_null(*ROUTE))
        .groupBy(*CARRIER_PERIOD, *ROUTE)
        .agg(*delay_aggregates())
        .withColumn("rival_mean", competitor_mean)
        .groupBy("carrier")
        .agg(
            F.sum("flights").alias("flights"),
            contested_flights.alias("contested_flights"),
            try_divide(
                F.sum(when(has_competitors, col("total_delay"))), contested_flights
            ).alias("own_delay"),
            try_divide(
                F.sum(col("rival_mean") * col("flights")), contested_flights
            ).alias("rival_delay"),
        )
    )


def summarise_state_pairs(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute flight count, carrier count and mean delay by origin and destination state.

    States come from the airport lookup table because the records' own state columns are not trusted. Airports with no
    state in the lookup default to 'unknown'.
    """
    route_totals = (
        filter_flown(records, "arr_delay_minutes")
        .groupBy("carrier", *ROUTE)
        .agg(*delay_aggregates())
    )
    state_lookup = airports.select("airport", "state_code")
    state_pairs = (
        route_totals.join(state_lookup.toDF("origin", "from_state"), "origin", "left")
        .join(state_lookup.toDF("dest", "to_state"), "dest", "left")
        .fillna(UNKNOWN_STATE, ["from_state", "to_state"])
        .groupBy("from_state", "to_state")
        .agg(
            F.sum("flights").alias("flights"),
            count_distinct("carrier").alias("carrier_count"),
            F.sum("total_delay").alias("total_delay"),
        )
    )
    outbound_share = col("flights") / F.sum("flights").over(
        Window.partitionBy("from_state")
    )
    return state_pairs.select(
        "from_state",
        "to_state",
        "flights",
        "carrier_count",
        mean_delay_from_totals(),
        outbound_share.alias("outbound_share"),
    )


def find_air_time_outliers(
    records: DataFrame, min_flights: int = 5, mad_threshold: float = 5
) -> DataFrame:
    """Return flights whose air time is more than `mad_threshold` MADs from their route's median.

    The MAD (median absolute deviation) has a lower bound of one minute. Both medians are computed exactly from the
    route's histogram, and only the outlier air times are joined back to the records.
    """
    flights = filter_flown(records, *ROUTE, "air_time")
    deviation = F.abs(col("air_time") - col("route_median"))
    histogram = with_median(
        build_histogram(flights, ROUTE, "air_time"),
        ROUTE,
        col("air_time"),
        "route_median",
    )
    outliers = (
        with_median(histogram, ROUTE, deviation, "route_spread")
        .withColumn("route_flights", F.sum("flights").over(Window.partitionBy(*ROUTE)))
        .where(
            (col("route_flights") >= min_flights)
            & (deviation > mad_threshold * greatest("route_spread", lit(1)))
        )
        .select(*ROUTE, "air_time", "route_median", "route_spread")
    )
    outlier_flights = flights.join(
        broadcast_if_small(checkpoint(outliers)), [*ROUTE, "air_time"]
    )
    return outlier_flights.select("record_id", *outliers.columns)
