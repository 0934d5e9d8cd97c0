"""Delay metrics for two-leg trips.

Joining a hub's inbound and outbound flights produces a quadratic number of pairs. Both jobs avoid that join by
deriving pair counts and delay sums from running totals over the minutes of the day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from onblocks.functions.clocks import hhmm_to_minute_of_day
from onblocks.functions.predicates import all_not_null
from onblocks.operators.joins import range_join
from onblocks.operators.records import ROUTE, delay_aggregates, filter_flown
from onblocks.workspace import checkpoint

TRIP_START, TRIP_END = "ORD", "JFK"
TRIP_DATE_RANGE = (date(2007, 6, 1), date(2008, 5, 31))

# Scheduled layover bounds, in minutes, for two flights of a carrier to connect at an airport on the same day.
MIN_LAYOVER, MAX_LAYOVER = 30, 180
HUB_DAY_KEY = ("carrier", "flight_date", "airport")


def select_trip_legs(
    records: DataFrame, origin: str = TRIP_START, dest: str = TRIP_END
) -> DataFrame:
    """Select flights from `origin` to a connecting airport and from a connecting airport to `dest`.

    `minute` is the actual time at via_airport: the arrival time for a first leg, the departure time for a second leg.
    """
    is_first_leg = col("origin") == origin
    return (
        filter_flown(records, "flight_date", "arr_delay_minutes")
        .where(is_first_leg | (col("dest") == dest))
        .select(
            "record_id",
            "flight_date",
            when(is_first_leg, col("dest"))
            .otherwise(col("origin"))
            .alias("via_airport"),
            is_first_leg.alias("is_first"),
            when(is_first_leg, hhmm_to_minute_of_day("arr_time"))
            .otherwise(hhmm_to_minute_of_day("dep_time"))
            .alias("minute"),
            "arr_delay_minutes",
        )
        .where(~col("via_airport").isin(origin, dest) & all_not_null("minute"))
    )


def summarise_two_leg_trips(
    records: DataFrame,
    origin: str = TRIP_START,
    dest: str = TRIP_END,
    date_range: tuple[date, date] = TRIP_DATE_RANGE,
) -> DataFrame:
    """Count same-day trips from `origin` to `dest` and sum both legs' delays, per day and connecting airport.

    The legs may have different carriers. The second must depart after the first arrives, comparing clock times as
    recorded. Every row also includes the mean delay across all trips.
    """
    group_key = ("flight_date", "via_airport")
    minute_totals = (
        select_trip_legs(
            records.where(col("flight_date").between(*date_range)), origin, dest
        )
        .groupBy(*group_key, "is_first", "minute")
        .agg(*delay_aggregates())
    )
    preceding_window = (
        Window.partitionBy(*group_key)
        .orderBy("minute")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    first_leg_totals = {
        f"other_{measure}": F.sum(when(col("is_first"), col(measure))).over(
            preceding_window
        )
        for measure in ("flights", "total_delay")
    }
    trips = checkpoint(
        minute_totals.withColumns(first_leg_totals)
        .where(~col("is_first") & all_not_null("other_flights"))
        .groupBy(*group_key)
        .agg(*_trip_aggregates())
    )
    overall_mean_delay = trips.agg(F.sum("total_delay") / F.sum("trips")).first()[0]
    return trips.withColumn(
        "overall_mean_delay", lit(overall_mean_delay).cast("double")
    )


def find_best_connections(records: DataFrame) -> DataFrame:
    """Find the connecting airport whose same-carrier trips have the lowest mean delay, per origin and destination.

    A trip involves three distinct airports. Ties are broken by highest trip count, then by lowest airport code.

    The available connections to a destination are a step function of the arrival minute. Arrivals, aggregated by origin
    and minute, are range joined to one interval per destination, however many flights that interval represents.
    """
    legs = filter_flown(
        records, "carrier", "flight_date", *ROUTE, "arr_delay_minutes"
    ).where("origin != dest")
    arrivals = (
        legs.withColumns(
            {"airport": col("dest"), "minute": hhmm_to_minute_of_day("crs_arr_time")}
        )
        .groupBy(*HUB_DAY_KEY, "origin", "minute")
        .agg(*delay_aggregates())
    )
    candidates = (
        range_join(arrivals, _build_connection_intervals(legs), HUB_DAY_KEY, "minute")
        .where("origin != dest")
        .groupBy(*ROUTE, col("airport").alias("via_airport"))
        .agg(*_trip_aggregates())
    )
    sort_key = struct("mean_delay", -col("trips"), "via_airport")
    return (
        candidates.groupBy(*ROUTE)
        .agg(
            min_by(struct("via_airport", "trips", "mean_delay"), sort_key).alias(
                "best"
            ),
            count("*").alias("via_options"),
        )
        .select(*ROUTE, "best.*", "via_options")
    )


def _build_connection_intervals(legs: DataFrame) -> DataFrame:
    """Build arrival-minute intervals over which the set of connecting departures to a destination is constant."""
    departure = hhmm_to_minute_of_day("crs_dep_time")
    events = array(
        struct(
            (departure - MAX_LAYOVER).alias("first_minute"),
            lit(1).cast("bigint").alias("sign"),
        ),
        struct(
            (departure - MIN_LAYOVER + 1).alias("first_minute"),
            lit(-1).cast("bigint").alias("sign"),
        ),
    )
    deltas = (
        legs.where(departure.isNotNull())
        .select("*", col("origin").alias("airport"), inline(events))
        .groupBy(*HUB_DAY_KEY, "dest", "first_minute")
        .agg(
            F.sum("sign").alias("flights"),
            F.sum(col("sign") * col("arr_delay_minutes")).alias("total_delay"),
        )
    )
    cumulative_window = Window.partitionBy(*HUB_DAY_KEY, "dest").orderBy("first_minute")
    return deltas.select(
        *HUB_DAY_KEY,
        "dest",
        "first_minute",
        lead("first_minute").over(cumulative_window).alias("end_minute"),
        F.sum("flights").over(cumulative_window).alias("other_flights"),
        F.sum("total_delay").over(cumulative_window).alias("other_total_delay"),
    ).where(col("other_flights") > 0)


def _trip_aggregates() -> list[Column]:
    """Return trip count and delay aggregates for rows that each represent `flights` x `other_flights` pairs."""
    trip_count = F.sum(col("flights") * col("other_flights"))
    total_delay = F.sum(
        col("total_delay") * col("other_flights")
        + col("flights") * col("other_total_delay")
    )
    return [
        trip_count.alias("trips"),
        total_delay.alias("total_delay"),
        (total_delay / trip_count).alias("mean_delay"),
    ]
