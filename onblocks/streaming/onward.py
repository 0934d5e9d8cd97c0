"""Streaming join of each trip's first leg to its onward flight, regardless of which record arrives first."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from onblocks.operators.joins import left_range_join
from onblocks.plans.operations.trips import TRIP_END, TRIP_START, select_trip_legs
from onblocks.streaming.job import StreamJob, build_date_pruning_filter
from onblocks.workspace import checkpoint

_CONNECTION_KEY = ["flight_date", "via_airport"]


class OnwardConnections(StreamJob):
    """Match each flight from `start` to the earliest same-day flight to `end` that departs after it arrives.

    Only one departure per minute can be matched, so at most 1,441 are stored per connecting airport and date. Each
    micro-batch matches its own first legs and rematches earlier ones at airports for which it has new departures.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: str = TRIP_START,
        end: str = TRIP_END,
    ):
        super().__init__(spark, folder)
        self.trip = (start, end)
        self.departures = self.table(
            "departures",
            "flight_date date, via_airport string, minute int",
            "record_id bigint, arr_delay_minutes int",
        )
        self.matches = self.table(
            "matches",
            "flight_date date, record_id bigint",
            "via_airport string, minute int, arr_delay_minutes int, "
            "onward struct<record_id: bigint, minute: int, arr_delay_minutes: int>",
            sort_by=("flight_date", "record_id"),
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "matches": select_trip_legs(stream_df, *self.trip).writeStream.foreachBatch(
                self._apply
            )
        }

    def result(self) -> DataFrame:
        return self.matches.read().select(
            "record_id",
            *_CONNECTION_KEY,
            col("onward.record_id").alias("onward_record_id"),
            (col("onward.minute") - col("minute")).alias("wait_minutes"),
            (
                col("arr_delay_minutes").cast("bigint")
                + col("onward.arr_delay_minutes")
            ).alias("trip_delay"),
        )

    def _apply(self, legs_df: DataFrame, batch_id: int) -> None:
        legs_df = checkpoint(legs_df)
        date_filter = build_date_pruning_filter(legs_df)
        second_legs_df = legs_df.where(~col("is_first")).select(
            *self.departures.schema.names
        )
        departures_df = checkpoint(
            self.departures.read()
            .where(date_filter)
            .join(
                legs_df.select(*_CONNECTION_KEY).distinct(),
                _CONNECTION_KEY,
                "left_semi",
            )
            .unionByName(second_legs_df)
            .groupBy(*self.departures.key)
            .agg(
                F.min("record_id").alias("record_id"),
                min_by("arr_delay_minutes", "record_id").alias("arr_delay_minutes"),
            )
        )
        self.departures.upsert(departures_df, batch_id=batch_id)

        # Each departure matches arrivals in the interval [previous departure minute, this departure minute).
        intervals_df = departures_df.select(
            *_CONNECTION_KEY,
            lag("minute", default=0)
            .over(Window.partitionBy(*_CONNECTION_KEY).orderBy("minute"))
            .alias("first_minute"),
            col("minute").alias("end_minute"),
            struct("record_id", "minute", "arr_delay_minutes").alias("onward"),
        )
        first_legs_df = (
            self.matches.read()
            .where(date_filter)
            .join(
                second_legs_df.select(*_CONNECTION_KEY).distinct(),
                _CONNECTION_KEY,
                "left_semi",
            )
            .withColumnRenamed("onward", "matched_before")
            .unionByName(
                legs_df.where("is_first").withColumnRenamed("is_first", "is_new"),
                allowMissingColumns=True,
            )
        )
        matched_df = left_range_join(
            first_legs_df, intervals_df, _CONNECTION_KEY, "minute"
        )
        is_changed = col("is_new") | ~col("onward").eqNullSafe(col("matched_before"))
        self.matches.upsert(matched_df.where(is_changed), batch_id=batch_id)
