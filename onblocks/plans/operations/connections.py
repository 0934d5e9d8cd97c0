"""Connections missed due to delays and cancellations, counted without joining inbound to outbound flights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from onblocks.functions.clocks import hhmm_to_minute_of_day
from onblocks.functions.minute_blocks import (
    block_ids_containing,
    block_ids_covering_range,
)
from onblocks.functions.predicates import all_not_null, is_cancelled
from onblocks.functions.windows import sum_over_range
from onblocks.plans.operations.trips import HUB_DAY_KEY, MAX_LAYOVER, MIN_LAYOVER

# A connection is missed if delays reduce its layover to fewer than this many minutes.
MIN_TRANSFER_MINUTES = 20


def count_missed_connections(records: DataFrame) -> DataFrame:
    """Count scheduled connections, and those lost to cancellations or delays, per carrier and airport."""
    flights = col("flights")
    self_connections = col("to_itself")

    def sum_once_per_arrival(count: Column) -> Column:
        return F.sum(when(coalesce("block_no", lit(0)) == 0, count).otherwise(0))

    connections = sum_once_per_arrival(flights * col("onward") - self_connections)
    flown_connections = when(
        all_not_null("actual"), flights * col("onward_flown") - self_connections
    ).otherwise(0)
    totals = (
        _with_missed_per_block(_count_movements(records))
        .where("inbound")
        .groupBy("carrier", "airport")
        .agg(
            connections.alias("connections"),
            (connections - sum_once_per_arrival(flown_connections)).alias(
                "lost_to_cancellation"
            ),
            (
                F.sum(flights * col("missed"))
                - sum_once_per_arrival(col("misses_itself"))
            ).alias("lost_to_delay"),
        )
        .where(col("connections") > 0)
    )
    lost_connections = col("lost_to_cancellation") + col("lost_to_delay")
    return totals.withColumn("lost_share", lost_connections / col("connections"))


def _count_movements(records: DataFrame) -> DataFrame:
    """Count arrivals and departures by scheduled and actual minute, along with each arrival's connecting departures.

    `onward` counts all connecting departures and `onward_flown` those not cancelled; `actual` is null for cancelled
    flights. A flight that returns to its origin can match itself: `to_itself` and `misses_itself` count these
    self-connections so they can be subtracted from the totals.
    """

    def get_actual_minute(scheduled: Column, delay_column: str) -> Column:
        return when(is_cancelled(), None).otherwise(
            scheduled + coalesce(col(delay_column).cast("bigint"), lit(0))
        )

    def build_movement(
        is_inbound: bool, airport_column: str, scheduled: Column, delay_column: str
    ) -> Column:
        return struct(
            lit(is_inbound).alias("inbound"),
            col(airport_column).alias("airport"),
            scheduled.alias("scheduled"),
            get_actual_minute(scheduled, delay_column).alias("actual"),
        )

    arrival = col("arrival")
    departure = col("departure")
    is_self_connection = (col("origin") == col("dest")) & (departure - arrival).between(
        MIN_LAYOVER, MAX_LAYOVER
    )
    is_missed = (
        get_actual_minute(departure, "dep_delay")
        - get_actual_minute(arrival, "arr_delay")
        < MIN_TRANSFER_MINUTES
    )
    movements = array(
        build_movement(True, "dest", arrival, "arr_delay"),
        build_movement(False, "origin", departure, "dep_delay"),
    )
    movement_counts = (
        records.withColumns(
            {
                "arrival": hhmm_to_minute_of_day("crs_arr_time"),
                "departure": hhmm_to_minute_of_day("crs_dep_time"),
            }
        )
        .select("*", inline(movements))
        .where(all_not_null(*HUB_DAY_KEY, "scheduled"))
        .groupBy(*HUB_DAY_KEY, "inbound", "scheduled", "actual")
        .agg(
            F.count("*").alias("flights"),
            count_if(is_self_connection).alias("to_itself"),
            count_if(is_self_connection & is_missed).alias("misses_itself"),
        )
    )

    hub_day_window = Window.partitionBy(*HUB_DAY_KEY)
    schedule_window = hub_day_window.orderBy("scheduled")
    is_inbound = col("inbound")
    delay = col("actual") - col("scheduled")
    outbound_count = when(~is_inbound, col("flights"))
    earliest_departure = (
        col("scheduled")
        + MIN_LAYOVER
        + F.min(when(~is_inbound, delay)).over(hub_day_window)
    )
    connection_counts = movement_counts.withColumns(
        {
            "onward": sum_over_range(
                outbound_count, schedule_window, MIN_LAYOVER, MAX_LAYOVER
            ),
            "onward_flown": sum_over_range(
                when(all_not_null("actual"), outbound_count),
                schedule_window,
                MIN_LAYOVER,
                MAX_LAYOVER,
            ),
            "too_late": is_inbound
            & (col("actual") + MIN_TRANSFER_MINUTES > earliest_departure),
        }
    )
    # Only arrivals late enough to miss a connection, and their connecting departures, need the per-block count.
    arrival_at_risk = col("too_late") & (col("onward_flown") > 0)
    departure_at_risk = (
        sum_over_range(
            arrival_at_risk.cast("int"), schedule_window, -MAX_LAYOVER, -MIN_LAYOVER
        )
        > 0
    )
    return connection_counts.withColumn(
        "at_risk",
        all_not_null("actual")
        & when(is_inbound, arrival_at_risk).otherwise(departure_at_risk),
    )


def _with_missed_per_block(movements: DataFrame) -> DataFrame:
    """Add `missed`, the number of flown departures within an arrival's layover bounds that left too early to connect.

    This is a two-dimensional range count. For scheduled time, each at-risk movement is exploded into one row per block
    of scheduled minutes, indexed by block_no. For actual time, a running total is computed within each block.
    """
    is_inbound = col("inbound")
    scheduled = col("scheduled")
    range_length = MAX_LAYOVER - MIN_LAYOVER + 1
    block_ids = (
        when(~col("at_risk"), None)
        .when(
            is_inbound, block_ids_covering_range(scheduled + MIN_LAYOVER, range_length)
        )
        .otherwise(block_ids_containing(scheduled, range_length))
    )
    effective_minute = col("actual") + when(is_inbound, MIN_TRANSFER_MINUTES).otherwise(
        0
    )
    preceding_window = (
        Window.partitionBy(*HUB_DAY_KEY, "block")
        .orderBy(effective_minute)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        movements.where(col("at_risk") | (is_inbound & (col("onward") > 0)))
        .select("*", posexplode_outer(block_ids).alias("block_no", "block"))
        .repartition(*HUB_DAY_KEY, "block")
        .withColumn(
            "missed",
            coalesce(
                F.sum(when(~is_inbound, col("flights"))).over(preceding_window), lit(0)
            ),
        )
    )
