"""Compute statistics from bounded-size sketches that can be merged across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from onblocks.functions.predicates import has_calendar_month, is_late
from onblocks.operators.records import ROUTE, filter_flown
from onblocks.sources.tables import publish
from onblocks.workspace import checkpoint

WHOLE_YEAR = 0

# 2**14 registers: about 8 KB at most and a standard error under 1%.
_HLL_LG_CONFIG_K = 14


def approx_arrival_delay_quantiles(
    records: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 of signed arrival delay per destination and year, within `rank_error`."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "arr_delay", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return (
        filter_flown(records, "dest", "flight_year", "arr_delay")
        .groupBy("dest", "flight_year")
        .agg(
            count("*").alias("flights"),
            *[quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)],
        )
    )


def write_aircraft_sketches(records: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table with a departure count and a HyperLogLog sketch of tail numbers per airport and month."""
    # Hash the tail number first, because the sketch would ignore an empty string.
    sketch = hll_sketch_agg(xxhash64("tail_num"), _HLL_LG_CONFIG_K)
    monthly_sketches = (
        filter_flown(records, "origin", "flight_year", "tail_num")
        .where(has_calendar_month())
        .groupBy("origin", "flight_year", "flight_month")
        .agg(count("*").alias("flights"), sketch.alias("sketch"))
    )
    return publish(monthly_sketches, table_path)


def estimate_distinct_aircraft(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport and month from the saved sketches alone. Yearly rollups use month 0."""
    yearly_sketches = monthly_sketches.groupBy(
        "origin", "flight_year", lit(WHOLE_YEAR).alias("flight_month")
    ).agg(F.sum("flights").alias("flights"), hll_union_agg("sketch").alias("sketch"))
    return (
        monthly_sketches.unionByName(yearly_sketches)
        .withColumn("aircraft", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def frequent_late_routes(
    records: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return the routes that account for at least 1 / `support_denominator` of all late arrivals.

    One counter per route is no larger than a heavy-hitter sketch of this precision and merges in parallel, so exact
    counts are used.
    """
    late_arrivals = filter_flown(records, *ROUTE).where(is_late("arr_delay_minutes"))
    route_counts = checkpoint(
        late_arrivals.groupBy(*ROUTE).agg(count("*").alias("late_flights"))
    )
    total_late = lit(route_counts.agg(F.sum("late_flights")).first()[0]).cast("bigint")
    return route_counts.where(
        col("late_flights") * support_denominator >= total_late
    ).withColumn("total_late", total_late)
