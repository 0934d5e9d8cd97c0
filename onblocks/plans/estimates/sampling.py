"""Deterministic sampling and bootstrapping. Randomness comes from data hashes, so task retries give the same result."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    log2,
    pmod,
    row_number,
    signum,
    xxhash64,
)

from onblocks.operators.histograms import build_histogram, with_cumulative_counts
from onblocks.operators.joins import broadcast_if_small
from onblocks.operators.records import (
    CARRIER_PERIOD,
    filter_flown,
    filter_monthly_arrivals,
)
from onblocks.workspace import checkpoint

_RANDOM_KEY_RANGE = 2**62
_COUNTS_PER_DRAW = 2**20


def stratified_sample(
    records: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / `downsample_factor`) of the n flights per carrier and month, with weights that sum to n.

    Each record gets a hash-based random key, and the lowest keys in each stratum are selected. The actual cutoff lies
    close to the expected one, so keys are counted in buckets that halve in width toward the expected cutoff. Buckets
    are accepted or rejected whole, and only the one containing the actual cutoff, about sqrt(n) rows, is sorted.
    """
    random_key = (
        pmod(xxhash64("record_id", lit(seed)), lit(_RANDOM_KEY_RANGE))
        - _RANDOM_KEY_RANGE // downsample_factor
    )
    bucket = (signum(random_key) * floor(log2(F.abs(random_key) + 1))).cast("int")
    bucketed = filter_monthly_arrivals(records).select(
        "record_id",
        *CARRIER_PERIOD,
        "arr_delay_minutes",
        random_key.alias("ticket"),
        bucket.alias("band"),
    )

    sample_size = ceil(col("group_flights") / downsample_factor)
    rows_below_bucket = col("flights_up_to") - col("flights")
    cutoffs = (
        with_cumulative_counts(
            build_histogram(bucketed, CARRIER_PERIOD, "band"),
            CARRIER_PERIOD,
            col("band"),
        )
        .where(
            (rows_below_bucket < sample_size) & (sample_size <= col("flights_up_to"))
        )
        .select(
            *CARRIER_PERIOD,
            col("band").alias("last_band"),
            (sample_size - rows_below_bucket).alias("places_left"),
            (col("group_flights") / sample_size).alias("sample_weight"),
        )
    )

    candidates = bucketed.join(
        broadcast_if_small(checkpoint(cutoffs)), list(CARRIER_PERIOD)
    )
    rank = row_number().over(
        Window.partitionBy(*CARRIER_PERIOD).orderBy("ticket", "record_id")
    )
    cutoff_bucket_sample = (
        candidates.where("band = last_band")
        .withColumn("place", rank)
        .where("place <= places_left")
    )
    output_cols = ("record_id", *CARRIER_PERIOD, "arr_delay_minutes", "sample_weight")
    return (
        candidates.where("band < last_band")
        .select(*output_cols)
        .union(cutoff_bucket_sample.select(*output_cols))
    )


def bootstrap_intervals(
    records: DataFrame, num_resamples: int = 1000, confidence: float = 0.95
) -> DataFrame:
    """Compute the mean arrival delay per carrier and year with a percentile bootstrap confidence interval.

    Sampling n of n flights with replacement is one multinomial draw over the histogram of their delays, so the cost
    of resampling does not depend on the number of flights.
    """
    group_cols = ("carrier", "flight_year")
    tail_prob = (1 - confidence) / 2

    def compute_interval(group: pa.Table) -> pa.Table:
        group = group.sort_by("arr_delay_minutes")
        delays = group["arr_delay_minutes"].to_numpy().astype(float)
        counts = group["flights"].to_numpy()
        num_flights = int(counts.sum())
        rng = np.random.default_rng(group["seed"][0].as_py() % 2**64)
        batches = np.array_split(
            np.arange(num_resamples),
            1 + num_resamples * len(counts) // _COUNTS_PER_DRAW,
        )
        totals = [
            rng.multinomial(num_flights, counts / num_flights, len(batch)) @ delays
            for batch in batches
        ]
        means = np.concatenate(totals) / num_flights
        low, high = np.quantile(
            means, [tail_prob, 1 - tail_prob], method="inverted_cdf"
        )
        stats = {
            "flights": num_flights,
            "mean_delay": counts @ delays / num_flights,
            "low_delay": low,
            "high_delay": high,
        }
        return pa.table(
            {name: group[name][:1] for name in group_cols}
            | {name: [value] for name, value in stats.items()}
        )

    schema = "carrier string, flight_year int, flights bigint, mean_delay double, low_delay double, high_delay double"
    # Repartition explicitly: the histograms are small but CPU-intensive, and Spark would coalesce them into one task.
    return (
        build_histogram(
            filter_flown(records, *group_cols, "arr_delay_minutes"),
            group_cols,
            "arr_delay_minutes",
        )
        .withColumn("seed", xxhash64(*group_cols))
        .repartition(records.sparkSession.sparkContext.defaultParallelism, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(compute_interval, schema)
    )
