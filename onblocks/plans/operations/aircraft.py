"""Delay propagation between an aircraft's legs, and chronically delayed services."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from onblocks.functions.clocks import is_valid_hhmm, month_index
from onblocks.functions.predicates import all_not_null, is_cancelled, is_flown, is_late
from onblocks.functions.windows import consecutive_run_id
from onblocks.operators.latest import get_latest_per_key
from onblocks.operators.records import ROUTE, filter_valid_carrier_period

LEG_KEY = ("tail_num", "flight_date", "crs_dep_time")
SERVICE_KEY = ("carrier", "flight_num", *ROUTE)


def get_latest_flown_legs(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per aircraft and scheduled departure, if flown (at most 1,441 per aircraft and day)."""
    valid_records = records.where(
        all_not_null("tail_num", "flight_date") & is_valid_hhmm("crs_dep_time")
    )
    valid_records = valid_records.select(
        *LEG_KEY, "record_id", "cancelled", *ROUTE, *columns
    )
    return get_latest_per_key(valid_records, LEG_KEY, "record_id").where(is_flown())


def summarise_turnarounds(records: DataFrame) -> DataFrame:
    """Aggregate same-day turnarounds per airport: total, late inbound, late both ways, and propagated delay minutes.

    A turnaround is two consecutive legs of an aircraft on one day, where the second departs from the first's
    destination. Its propagated delay is the smaller of the inbound and outbound delays, which shows where schedules
    leave no time to recover.
    """
    aircraft_day_window = Window.partitionBy("tail_num", "flight_date").orderBy(
        "crs_dep_time"
    )
    turnarounds = (
        get_latest_flown_legs(records, "dep_delay", "arr_delay")
        .withColumn(
            "inbound", lag(struct("dest", "arr_delay")).over(aircraft_day_window)
        )
        .where(
            (col("inbound.dest") == col("origin"))
            & all_not_null("inbound.arr_delay", "dep_delay")
        )
    )
    return turnarounds.groupBy(col("origin").alias("airport")).agg(
        count("*").alias("turns"),
        count_if(is_late("inbound.arr_delay")).alias("late_inbound"),
        count_if(is_late("inbound.arr_delay") & is_late("dep_delay")).alias(
            "late_both"
        ),
        F.sum(greatest(least("inbound.arr_delay", "dep_delay"), lit(0))).alias(
            "carried_minutes"
        ),
    )


def find_knock_on_roots(records: DataFrame) -> DataFrame:
    """Return the root leg of each late-aircraft delay chain, with the chain's length, delay minutes and last leg.

    A leg continues a chain if it reports a late-aircraft delay and the previous leg, on any day, arrived late at its
    origin. A root is the first leg of a chain of two or more legs.

    Chains are first built per aircraft and month. Only one row per chain, plus the month's first and last legs, is
    passed to the merge across months, so a single task never processes an aircraft's whole history.
    """
    sort_columns = ("flight_date", "crs_dep_time")
    legs = get_latest_flown_legs(records, "arr_delay", "late_aircraft_delay").select(
        "tail_num",
        trunc("flight_date", "month").alias("scope"),
        struct(*sort_columns, "record_id", "origin", "late_aircraft_delay").alias(
            "first"
        ),
        struct(*sort_columns, "record_id", "dest", "arr_delay").alias("last"),
        lit(1).alias("legs"),
        coalesce("late_aircraft_delay", lit(0)).alias("minutes"),
        lit(True).alias("open_start"),
    )
    monthly_chains = _merge_chain_segments(legs, ["tail_num", "scope"])

    # Interior chains are complete and keep their month as scope; boundary chains share a null scope so they can merge.
    at_month_boundary = col("open_start") | col("open_end")
    segments = monthly_chains.where(at_month_boundary | (col("legs") > 1))
    segments = segments.withColumn("scope", when(~at_month_boundary, col("scope")))
    return (
        _merge_chain_segments(segments, ["tail_num", "scope"])
        .where(col("legs") > 1)
        .select(
            "first.record_id",
            "tail_num",
            "first.origin",
            (col("legs") - 1).alias("legs_affected"),
            (col("minutes") - coalesce("first.late_aircraft_delay", lit(0))).alias(
                "knock_on_minutes"
            ),
            col("last.record_id").alias("last_record_id"),
        )
    )


def _merge_chain_segments(
    segments: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Merge each segment into the previous one in its partition if its first leg continues that delay chain.

    open_start and open_end flag the partition's first and last chains, the only ones that may extend beyond it.
    """
    segment_window = Window.partitionBy(*partition_columns).orderBy("first")
    previous_leg = lag("last").over(segment_window)
    continues_chain = (
        col("open_start")
        & (col("first.late_aircraft_delay") > 0)
        & (previous_leg["arr_delay"] > 0)
        & (previous_leg["dest"] == col("first.origin"))
    )
    flagged_segments = segments.withColumns(
        {
            "starts_chain": when(continues_chain, 0).otherwise(1),
            "is_first": previous_leg.isNull(),
            "is_last": lead("legs").over(segment_window).isNull(),
        }
    )
    return (
        flagged_segments.withColumn("chain", F.sum("starts_chain").over(segment_window))
        .groupBy(*partition_columns, "chain")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("legs").alias("legs"),
            F.sum("minutes").alias("minutes"),
            bool_or("is_first").alias("open_start"),
            bool_or("is_last").alias("open_end"),
        )
    )


def find_chronically_delayed_services(
    records: DataFrame, min_flights: int = 5, threshold_minutes: int = 30
) -> DataFrame:
    """Return the months in which most of a service's flights were disrupted, with a count of consecutive such months.

    A service is a carrier's flight number on a route. A flight is disrupted if it was cancelled or arrived more than
    `threshold_minutes` late. A month with fewer than `min_flights` flights is excluded and resets the count.
    """
    is_disrupted = is_cancelled() | (col("arr_delay_minutes") > threshold_minutes)
    month = month_index(col("flight_year"), col("flight_month"))
    return (
        filter_valid_carrier_period(records)
        .where(all_not_null(*SERVICE_KEY))
        .groupBy(*SERVICE_KEY, "flight_year", "flight_month")
        .agg(count("*").alias("flights"), count_if(is_disrupted).alias("bad_flights"))
        .where(
            (col("flights") >= min_flights) & (col("bad_flights") * 2 > col("flights"))
        )
        .withColumn("run", consecutive_run_id(month, Window.partitionBy(*SERVICE_KEY)))
        .withColumn(
            "months_running",
            row_number().over(Window.partitionBy(*SERVICE_KEY, "run").orderBy(month)),
        )
        .drop("run")
    )
