"""Anomaly scores for ranking flight records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    get,
    greatest,
    lit,
    pmod,
    sqrt,
    when,
)

from onblocks.functions.clocks import MINUTES_PER_DAY, hhmm_to_minute_of_day
from onblocks.layout import DELAY_CAUSES, FLIGHT_KEY
from onblocks.operators.histograms import (
    build_histogram,
    percentile,
    with_cumulative_counts,
)
from onblocks.plans.models.prediction import CRUISE_MILES_PER_MINUTE

_PERCENTILES = (2, 50, 98)
# Lower bound on the spread used for scaling, for features that are nearly always zero.
_MIN_SPREAD_MINUTES = 5.0


def anomaly_features() -> dict[str, Column]:
    """Return the feature expressions, in minutes: delays, durations and discrepancies between related fields."""

    def minutes(*columns: str) -> Column:
        return sum(col(name).cast("double") for name in columns)

    def clock_error(scheduled_col: str, actual_col: str, delay_col: str) -> Column:
        half_day = MINUTES_PER_DAY // 2
        error = (
            hhmm_to_minute_of_day(actual_col)
            - hhmm_to_minute_of_day(scheduled_col)
            - minutes(delay_col)
        )
        return pmod(error + half_day, lit(MINUTES_PER_DAY)) - half_day

    en_route_delay = minutes("actual_elapsed_time") - minutes("crs_elapsed_time")
    non_negative_delay = (minutes("arr_delay") + F.abs(minutes("arr_delay"))) / 2
    return {
        "departure_delay": minutes("dep_delay"),
        "arrival_delay": minutes("arr_delay"),
        "taxi_out": minutes("taxi_out"),
        "taxi_in": minutes("taxi_in"),
        "air_time_for_distance": minutes("air_time")
        - minutes("distance") / CRUISE_MILES_PER_MINUTE,
        "elapsed_for_schedule": en_route_delay,
        "elapsed_for_its_parts": minutes("actual_elapsed_time")
        - minutes("taxi_out", "air_time", "taxi_in"),
        "delays_for_elapsed": minutes("arr_delay")
        - minutes("dep_delay")
        - en_route_delay,
        "delay_minutes_for_delay": minutes("arr_delay_minutes") - non_negative_delay,
        "causes_for_delay": minutes(*[f"{cause}_delay" for cause in DELAY_CAUSES])
        - minutes("arr_delay_minutes"),
        "departure_clock": clock_error("crs_dep_time", "dep_time", "dep_delay"),
        "arrival_clock": clock_error("crs_arr_time", "arr_time", "arr_delay"),
    }


def compute_anomaly_scores(records: DataFrame) -> DataFrame:
    """Return each record's anomaly score, its top contributing feature and that feature's value.

    A feature's deviation from its median is scaled by the distance from the median to the 2nd or 98th percentile,
    whichever is on the same side, so the long tail of delays is not treated as anomalous. The score is the L2 norm of
    the scaled deviations; null features contribute zero. One pass computes the percentiles and a second the scores.
    """
    feature_names = list(anomaly_features())
    features = records.select(
        "record_id",
        *FLIGHT_KEY,
        *[expr.alias(name) for name, expr in anomaly_features().items()],
    )
    histogram = build_histogram(
        features.unpivot([], feature_names, "measure", "minutes").dropna(),
        ["measure"],
        "minutes",
    )
    by_feature = with_cumulative_counts(histogram, ["measure"], col("minutes")).groupBy(
        "measure"
    )
    percentiles = dict(
        by_feature.agg(
            array(*[percentile(col("minutes"), percent) for percent in _PERCENTILES])
        ).collect()
    )

    distances = []
    for name in feature_names:
        low, median, high = percentiles.get(name, (0.0, 0.0, 0.0))
        distance_above = (col(name) - median) / max(high - median, _MIN_SPREAD_MINUTES)
        distance_below = (median - col(name)) / max(median - low, _MIN_SPREAD_MINUTES)
        distances.append(greatest(distance_above, distance_below, lit(0.0)))

    max_distance = array_max("distances")
    top_feature_index = when(
        max_distance > 0, array_position("distances", max_distance).cast("int") - 1
    )
    return features.withColumn("distances", array(*distances)).select(
        "record_id",
        *FLIGHT_KEY,
        sqrt(sum(col("distances")[i] ** 2 for i in range(len(feature_names)))).alias(
            "score"
        ),
        get(lit(feature_names), top_feature_index).alias("oddest_measure"),
        get(array(*feature_names), top_feature_index).alias("oddest_minutes"),
    )
