"""Delay metrics per airport, day and month, updated incrementally from the flight record stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    unix_date,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from onblocks.functions.clocks import (
    MINUTES_PER_DAY,
    is_valid_hhmm,
    scheduled_departure_minute,
    epoch_minute_to_timestamp,
)
from onblocks.functions.predicates import all_not_null, is_cancelled, is_flown, is_late
from onblocks.layout import FLIGHT_KEY
from onblocks.operators.joins import hint_shuffle_join
from onblocks.operators.latest import get_latest_per_key, filter_newer_rows
from onblocks.operators.records import (
    CARRIER_PERIOD,
    filter_flown,
    mean_delay_from_totals,
    filter_monthly_arrivals,
)
from onblocks.streaming.job import (
    StreamJob,
    build_date_pruning_filter,
    build_upsert_writer,
)
from onblocks.workspace import checkpoint

CLOSE_AFTER_HOURS = 72


class AirportWindows(StreamJob):
    """Aggregate departures, cancellations and delays per airport.

    Windows cover three hours of local scheduled time and slide every hour.
    """

    max_state_stores = 64

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.periods = self.table(
            "periods",
            "origin string, window_start timestamp",
            "flights bigint, cancelled_flights bigint, late_flights bigint, mean_delay double",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        window_metrics = (
            stream_df.where(
                all_not_null("origin", "flight_date") & is_valid_hhmm("crs_dep_time")
            )
            .withColumn(
                "scheduled_at", epoch_minute_to_timestamp(scheduled_departure_minute())
            )
            .groupBy("origin", window("scheduled_at", "3 hours", "1 hour"))
            .agg(
                count("*").alias("flights"),
                count_if(is_cancelled()).alias("cancelled_flights"),
                count_if(is_flown() & is_late("dep_delay_minutes")).alias(
                    "late_flights"
                ),
                avg(when(is_flown(), col("dep_delay_minutes"))).alias("mean_delay"),
            )
            .withColumn("window_start", col("window.start"))
        )
        return {"periods": build_upsert_writer(window_metrics, self.periods)}

    def result(self) -> DataFrame:
        return self.periods.read()


class DailyClose(StreamJob):
    """Compute the mean delay per carrier and flight date, both as of the daily cutoff and over all records.

    Records that miss the cutoff are also written to a separate output. The cutoff is checked against received_at
    rather than a watermark, so replaying the stream gives the same result.
    """

    max_state_stores = 16

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        close_after_hours: int = CLOSE_AFTER_HOURS,
    ):
        super().__init__(spark, folder)
        self.close_after_hours = close_after_hours
        self.overdue_folder = f"{folder}/overdue"
        self.days = self.table(
            "days",
            "carrier string, flight_date date",
            "timely_flights bigint, overdue_flights bigint, closed_delay double, final_delay double",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        day_start_minute = unix_date("flight_date").cast("bigint") * MINUTES_PER_DAY
        before_cutoff = col("received_at") < epoch_minute_to_timestamp(
            day_start_minute + self.close_after_hours * 60
        )
        flights = filter_flown(stream_df, "carrier", "flight_date", "arr_delay_minutes")
        daily_metrics = flights.groupBy("carrier", "flight_date").agg(
            count_if(before_cutoff).alias("timely_flights"),
            count_if(~before_cutoff).alias("overdue_flights"),
            avg(when(before_cutoff, col("arr_delay_minutes"))).alias("closed_delay"),
            avg("arr_delay_minutes").alias("final_delay"),
        )
        overdue_writer = (
            flights.where(~before_cutoff)
            .writeStream.format("parquet")
            .option("path", self.overdue_folder)
        )
        return {
            "days": build_upsert_writer(daily_metrics, self.days),
            "overdue": overdue_writer,
        }

    def result(self) -> DataFrame:
        return self.days.read()


class CorrectedMonthlyDelay(StreamJob):
    """Aggregate monthly carrier delays using the latest record for each flight.

    The latest records are kept in a state table, and each micro-batch reads only the dates it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.summary = self.table(
            "summary",
            "carrier string, flight_year int, flight_month int",
            "flights bigint, total_delay bigint",
        )
        self.standing = self.table(
            "standing",
            "carrier string, flight_date date, flight_num string, origin string, dest string",
            "record_id bigint, cancelled string, flight_year int, flight_month int, arr_delay_minutes int",
            sort_by=("flight_date", "record_id"),
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        records = stream_df.where(all_not_null(*FLIGHT_KEY)).select(
            *self.standing.schema.names
        )
        return {"summary": records.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        return (
            self.summary.read()
            .where(col("flights") > 0)
            .select("*", mean_delay_from_totals())
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest = checkpoint(get_latest_per_key(batch_df, FLIGHT_KEY, "record_id"))
        existing = self.standing.read().where(build_date_pruning_filter(latest))
        updates = checkpoint(
            filter_newer_rows(latest, existing, FLIGHT_KEY, "record_id")
        )
        superseded = existing.join(
            hint_shuffle_join(updates), list(FLIGHT_KEY), "left_semi"
        )

        def build_delta_columns(sign: int) -> list[Column | str]:
            delay = col("arr_delay_minutes").cast("bigint") * sign
            return [
                *CARRIER_PERIOD,
                lit(sign).alias("flights"),
                delay.alias("total_delay"),
            ]

        monthly_totals = (
            self.summary.read()
            .union(filter_monthly_arrivals(updates).select(build_delta_columns(1)))
            .union(filter_monthly_arrivals(superseded).select(build_delta_columns(-1)))
            .groupBy(*CARRIER_PERIOD)
            .agg(
                F.sum("flights").alias("flights"),
                F.sum("total_delay").alias("total_delay"),
            )
        )
        # Commit the summary first: after a failure between writes, the replay skips it and finds the same updates.
        self.summary.replace(monthly_totals, batch_id=batch_id)
        self.standing.upsert(updates, batch_id=batch_id)
