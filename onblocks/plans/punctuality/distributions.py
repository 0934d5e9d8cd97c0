"""Delay distributions, delay causes, cancellations and diversions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from onblocks.functions.predicates import FLAG_SET, is_cancelled, is_flown, is_late
from onblocks.layout import DELAY_CAUSES
from onblocks.operators.histograms import (
    build_histogram,
    percentile,
    with_cumulative_counts,
)
from onblocks.operators.records import (
    CARRIER_PERIOD,
    filter_flown,
    filter_valid_carrier_period,
    filter_monthly_arrivals,
)

BUCKET_MINUTES = 15
FIRST_BAND, LAST_BAND = -2, 12

# Maps each cancellation code to its reason.
CANCELLATION_REASONS = {
    "A": "carrier",
    "B": "weather",
    "C": "airspace",
    "D": "security",
}


def compute_monthly_percentiles(
    records: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact arrival delay percentiles per carrier and month, using observed values without interpolation."""
    delay = col("arr_delay_minutes")
    histogram = build_histogram(
        filter_monthly_arrivals(records), CARRIER_PERIOD, "arr_delay_minutes"
    )
    return (
        with_cumulative_counts(histogram, CARRIER_PERIOD, delay)
        .groupBy(*CARRIER_PERIOD)
        .agg(
            F.sum("flights").alias("flights"),
            *[
                percentile(delay, percent).alias(f"p{percent}")
                for percent in percentiles
            ],
            F.max(delay).alias("max_delay"),
        )
    )


def compute_delay_histogram(records: DataFrame) -> DataFrame:
    """Count each carrier's flights per 15-minute bucket of signed arrival delay, with cumulative shares.

    Empty buckets are included. Bucket 0 starts at zero delay, and out-of-range delays are clamped to the first or last
    bucket.
    """
    bucket = least(
        greatest(floor(col("arr_delay") / BUCKET_MINUTES), lit(FIRST_BAND)),
        lit(LAST_BAND),
    )
    bucketed_flights = filter_flown(records, "carrier", "arr_delay").withColumn(
        "band", bucket.cast("int")
    )
    dense_histogram = (
        build_histogram(bucketed_flights, ["carrier"], "band")
        .groupBy("carrier")
        .agg(map_from_entries(collect_list(struct("band", "flights"))).alias("by_band"))
        .withColumn("delay_band", explode(sequence(lit(FIRST_BAND), lit(LAST_BAND))))
        .withColumn(
            "flights", coalesce(try_element_at("by_band", "delay_band"), lit(0))
        )
    )
    return with_cumulative_counts(
        dense_histogram, ["carrier"], col("delay_band")
    ).select(
        "carrier",
        "delay_band",
        "flights",
        (col("flights_up_to") / col("group_flights")).alias("cumulative_share"),
    )


def summarise_cancellations(records: DataFrame) -> DataFrame:
    """Count cancellations by reason, flights with unknown cancellation status, and diversions per carrier and month."""
    flight_count = F.count("*")
    cancelled_count = count_if(is_cancelled())
    counts_by_reason = {
        reason: count_if(is_cancelled() & (col("cancellation_code") == code))
        for code, reason in CANCELLATION_REASONS.items()
    }
    return (
        filter_valid_carrier_period(records)
        .groupBy(*CARRIER_PERIOD)
        .agg(
            flight_count.alias("flights"),
            cancelled_count.alias("cancelled_flights"),
            (flight_count - cancelled_count - count_if(is_flown())).alias(
                "unclear_flights"
            ),
            *[
                count.alias(f"by_{reason}")
                for reason, count in counts_by_reason.items()
            ],
            (cancelled_count - sum(counts_by_reason.values())).alias("by_unknown"),
            count_if(col("diverted") == FLAG_SET).alias("diverted_flights"),
            (cancelled_count / flight_count).alias("cancel_rate"),
        )
    )


def compute_delay_cause_shares(records: DataFrame) -> DataFrame:
    """Compute affected late flights, delay minutes and share of all causes' minutes per carrier, year and cause.

    Causes are reported for late arrivals only. Null and negative minutes are treated as zero.
    """
    group_key = ("carrier", "flight_year")
    cause_aggregates = [
        struct(
            lit(cause).alias("cause"),
            count_if(col(f"{cause}_delay") > 0).alias("flights_affected"),
            F.sum(greatest(f"{cause}_delay", lit(0))).alias("cause_minutes"),
        )
        for cause in DELAY_CAUSES
    ]
    total_minutes = F.sum("cause_minutes").over(Window.partitionBy(*group_key))
    return (
        filter_flown(records, *group_key)
        .where(is_late("arr_delay_minutes"))
        .groupBy(*group_key)
        .agg(array(*cause_aggregates).alias("causes"))
        .select(*group_key, inline("causes"))
        .withColumn("minute_share", try_divide("cause_minutes", total_minutes))
    )
