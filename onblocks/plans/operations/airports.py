"""Airport and airspace congestion and disruption metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    unix_date,
    weekday,
)

from onblocks.functions.clocks import (
    MINUTES_PER_DAY,
    hhmm_to_minute_of_day,
    epoch_minute_to_day,
    is_valid_hhmm,
    scheduled_departure_minute,
    epoch_minute_to_timestamp,
)
from onblocks.functions.predicates import all_not_null, is_cancelled, is_late
from onblocks.functions.windows import consecutive_run_id, sum_over_range
from onblocks.operators.records import filter_flown, with_utc_departure


def compute_hourly_delay_profile(records: DataFrame) -> DataFrame:
    """Aggregate departure delay by airport, weekday and scheduled hour. A departure at 2400 counts in hour 23."""
    hour = least(floor(hhmm_to_minute_of_day("crs_dep_time") / 60), lit(23)).cast("int")
    return (
        filter_flown(records, "origin", "flight_date", "dep_delay_minutes")
        .where(is_valid_hhmm("crs_dep_time"))
        .groupBy(
            "origin",
            (weekday("flight_date") + 1).alias("weekday"),
            hour.alias("dep_hour"),
        )
        .agg(
            count("*").alias("flights"),
            avg("dep_delay_minutes").alias("mean_delay"),
            avg(is_late("dep_delay_minutes").cast("int")).alias("late_share"),
        )
    )


def find_disruption_periods(records: DataFrame, min_disrupted: int = 2) -> DataFrame:
    """Find consecutive days when at least half of an airport's departures were late or cancelled.

    A day only qualifies if it has at least `min_disrupted` such departures.
    """
    disrupted_days = (
        records.where(all_not_null("origin", "flight_date"))
        .groupBy("origin", "flight_date")
        .agg(
            count("*").alias("flights"),
            count_if(is_cancelled() | is_late("dep_delay")).alias("disrupted"),
        )
        .where(
            (col("disrupted") >= min_disrupted)
            & (col("disrupted") * 2 >= col("flights"))
        )
    )
    return (
        disrupted_days.withColumn(
            "spell",
            consecutive_run_id(unix_date("flight_date"), Window.partitionBy("origin")),
        )
        .groupBy("origin", "spell")
        .agg(
            F.min("flight_date").alias("first_day"),
            F.max("flight_date").alias("last_day"),
            count("*").cast("int").alias("spell_days"),
            F.sum("flights").alias("flights"),
            F.sum("disrupted").alias("disrupted_flights"),
        )
        .drop("spell")
    )


def compute_taxi_time_by_queue(
    records: DataFrame, lookback_minutes: int = 30
) -> DataFrame:
    """Compute mean taxi-out time by airport and queue length (gate departures in the preceding `lookback_minutes`).

    Departures are pre-aggregated by minute and partitioned by airport and day, so even a hub contributes at most 1,440
    rows a day. The last minutes of a day are replicated into the next day's partition for queues that span midnight.
    """
    minute = col("minute")
    minute_totals = (
        filter_flown(records, "origin", "flight_date", "dep_delay", "taxi_out")
        .where(is_valid_hhmm("crs_dep_time"))
        .groupBy(
            "origin", (scheduled_departure_minute() + col("dep_delay")).alias("minute")
        )
        .agg(count("*").alias("flights"), F.sum("taxi_out").alias("taxi_minutes"))
        .withColumn(
            "day",
            explode(
                sequence(
                    epoch_minute_to_day(minute),
                    epoch_minute_to_day(minute + lookback_minutes),
                )
            ),
        )
    )
    airport_day_window = Window.partitionBy("origin", "day").orderBy(minute)
    return (
        minute_totals.withColumn(
            "queue_length",
            sum_over_range("flights", airport_day_window, -lookback_minutes, -1),
        )
        .where(col("day") == epoch_minute_to_day(minute))
        .groupBy("origin", "queue_length")
        .agg(
            F.sum("flights").alias("flights"),
            (F.sum("taxi_minutes") / F.sum("flights")).alias("mean_taxi_out"),
        )
    )


def find_airborne_peaks(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the peak number of concurrent airborne flights per UTC day and the first minute it was reached.

    Flights that span midnight are split there, so each day's running total starts at zero and is independent.
    """
    takeoff_minute = col("utc_departure") + col("dep_delay") + col("taxi_out")
    landing_minute = takeoff_minute + col("air_time")
    day_start = col("day") * MINUTES_PER_DAY
    events = array(
        struct(
            greatest(takeoff_minute, day_start).alias("minute"), lit(1).alias("change")
        ),
        struct(
            least(landing_minute, day_start + MINUTES_PER_DAY).alias("minute"),
            lit(-1).alias("change"),
        ),
    )
    flights = filter_flown(records, "dep_delay", "taxi_out").where(
        col("air_time").between(1, MINUTES_PER_DAY)
    )
    airborne_counts = (
        with_utc_departure(flights, airports)
        .withColumn(
            "day",
            explode(
                sequence(
                    epoch_minute_to_day(takeoff_minute),
                    epoch_minute_to_day(landing_minute - 1),
                )
            ),
        )
        .select("day", inline(events))
        .groupBy("day", "minute")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "airborne",
            F.sum("change").over(Window.partitionBy("day").orderBy("minute")),
        )
    )
    peaks = airborne_counts.groupBy("day").agg(
        F.max("airborne").alias("peak_flights"),
        epoch_minute_to_timestamp(
            min_by("minute", struct(-col("airborne"), "minute"))
        ).alias("peak_at"),
    )
    return peaks.select(
        date_from_unix_date(col("day").cast("int")).alias("utc_date"),
        "peak_flights",
        "peak_at",
    )
