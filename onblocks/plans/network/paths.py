"""Shortest-path searches over the route network, with no limit on the number of legs."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    bit_or,
    bitwise_not,
    ceil,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from onblocks.functions.clocks import epoch_minute_to_timestamp
from onblocks.operators.iteration import propagate_min_labels, passes
from onblocks.operators.joins import broadcast_if_small
from onblocks.operators.records import ROUTE, filter_flown, with_utc_departure
from onblocks.plans.network.graph import build_route_edges
from onblocks.workspace import checkpoint

START_AIRPORT = "ORD"

_WORD_BITS = 64


def compute_min_legs(records: DataFrame) -> DataFrame:
    """Return the minimum number of legs from each airport to every other reachable airport.

    Uses multi-source breadth-first search with 64 origins packed into each bitmask (Then et al., "The More the
    Merrier", 2014), so each iteration processes up to 64 times fewer rows than one over airport pairs.
    """
    routes = build_route_edges(records)
    out_edges = broadcast_if_small(routes.selectExpr("origin AS airport", "dest"))
    origin_ids = checkpoint(
        routes.select("origin")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    origins = origin_ids.selectExpr(
        "origin",
        f"number DIV {_WORD_BITS} AS word",
        f"int(number % {_WORD_BITS}) AS bit",
    )

    # Bitmasks per airport and word: `seen` marks all origins that have reached it, `fresh` those new in this iteration.
    frontier_mask = bit_or("fresh")
    visited_mask = bit_or("seen")
    in_frontier = col("fresh") != 0

    def expand_frontier(state: DataFrame) -> DataFrame:
        messages = (
            state.where(in_frontier)
            .join(out_edges, "airport")
            .selectExpr("dest", "word", "fresh", "0L")
        )
        return (
            state.withColumn("fresh", lit(0))
            .union(messages)
            .groupBy("airport", "word")
            .agg(
                frontier_mask.bitwiseAND(bitwise_not(visited_mask)).alias("fresh"),
                frontier_mask.bitwiseOR(visited_mask).alias("seen"),
            )
        )

    initial_state = origins.selectExpr(
        "origin AS airport",
        "word",
        "shiftleft(1L, bit) AS fresh",
        "shiftleft(1L, bit) AS seen",
    )
    levels = [
        state.withColumn("legs", lit(legs))
        for legs, state in enumerate(
            passes(initial_state, expand_frontier, in_frontier)
        )
    ]
    return (
        functools.reduce(DataFrame.union, levels)
        .where(in_frontier & (col("legs") > 0))
        .withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
        .where(bit_get("fresh", "bit") == 1)
        .join(origins, ["word", "bit"])
        .selectExpr("origin", "airport AS dest", "legs")
    )


def find_least_delay_paths(
    records: DataFrame, start_airport: str = START_AIRPORT
) -> DataFrame:
    """Find the path with the least expected delay from `start_airport` to each airport, breaking ties by fewest legs.

    A route's cost is its mean arrival delay, rounded up and floored at zero. Follow `previous_airport`
    backwards to reconstruct the path; remaining ties go to the smallest previous airport code.
    """
    cost = greatest(ceil(avg("arr_delay_minutes")), lit(0))
    flights = filter_flown(records, *ROUTE, "arr_delay_minutes").where(
        col("dest") != start_airport
    )
    routes = broadcast_if_small(
        checkpoint(flights.groupBy(*ROUTE).agg(cost.alias("cost")))
    )

    def build_candidate(accumulated_delay: Column | int, legs: Column) -> list[Column]:
        label = struct(
            (col("cost") + accumulated_delay).alias("total_delay"),
            legs.alias("legs"),
            col("origin").alias("previous_airport"),
        )
        return [col("dest").alias("airport"), label.alias("label")]

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        out_edges = frontier.withColumnRenamed("airport", "origin").join(
            routes, "origin"
        )
        return out_edges.select(
            build_candidate(col("label.total_delay"), col("label.legs") + 1)
        )

    first_legs = routes.where(col("origin") == start_airport).select(
        build_candidate(0, lit(1))
    )
    return propagate_min_labels(first_legs, ["airport"], expand_frontier).select(
        "airport", "label.*"
    )


def find_earliest_arrivals(
    records: DataFrame,
    airports: DataFrame,
    start_airport: str = START_AIRPORT,
    transfer_minutes: int = 30,
) -> DataFrame:
    """Find the earliest scheduled arrival from `start_airport` and its leg count per day and airport, on that day's flights.

    All days are processed together, one leg per iteration. Each departure joins to at most one label, on date and origin.
    """
    flights = filter_flown(records, "dest").where(
        (col("crs_elapsed_time") > 0) & (col("dest") != start_airport)
    )
    timetable = checkpoint(
        with_utc_departure(flights, airports)
        .groupBy("flight_date", *ROUTE, "utc_departure")
        .agg((col("utc_departure") + F.min("crs_elapsed_time")).alias("arrival"))
    )

    def build_candidate(legs: Column) -> list[Column | str]:
        return [
            "flight_date",
            col("dest").alias("airport"),
            struct("arrival", legs.alias("legs")).alias("label"),
        ]

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        frontier = broadcast_if_small(frontier.withColumnRenamed("airport", "origin"))
        return (
            timetable.join(frontier, ["flight_date", "origin"])
            .where(col("utc_departure") >= col("label.arrival") + transfer_minutes)
            .select(build_candidate(col("label.legs") + 1))
        )

    first_legs = timetable.where(col("origin") == start_airport).select(
        build_candidate(lit(1))
    )
    return propagate_min_labels(
        first_legs, ["flight_date", "airport"], expand_frontier
    ).select(
        "flight_date",
        "airport",
        epoch_minute_to_timestamp(col("label.arrival")).alias("arrival_at"),
        "label.legs",
    )
