"""Detect bursts of late departures at each airport."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when
from pyspark.sql.streaming import DataStreamWriter

from onblocks.functions.clocks import (
    is_valid_hhmm,
    scheduled_departure_minute,
    epoch_minute_to_timestamp,
)
from onblocks.functions.predicates import is_late
from onblocks.operators.records import filter_flown
from onblocks.streaming.job import StreamJob
from onblocks.workspace import checkpoint

GAP_MINUTES = 60


class DelayBursts(StreamJob):
    """Sessionize late departures at most `gap_minutes` apart into bursts. A late-arriving record may merge two bursts.

    Spark's session windows would require a watermark, which drops late data, and would send all rows for a hub airport
    to one task. Instead, each micro-batch is pre-aggregated by airport and time bucket. Buckets are `gap_minutes` wide,
    so all departures in one belong to the same burst. These partial bursts are then merged with nearby stored bursts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = GAP_MINUTES
    ):
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self.bursts = self.table(
            "bursts",
            "origin string, first_minute bigint",
            "last_minute bigint, flights bigint, total_delay bigint",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        departure_minute = scheduled_departure_minute() + col("dep_delay")
        departures = (
            filter_flown(stream_df, "origin", "flight_date")
            .where(is_late("dep_delay") & is_valid_hhmm("crs_dep_time"))
            .select("origin", departure_minute, departure_minute, lit(1), "dep_delay")
            .toDF(*self.bursts.schema.names)
        )
        return {"bursts": departures.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        first_at = epoch_minute_to_timestamp(col("first_minute"))
        last_at = epoch_minute_to_timestamp(col("last_minute"))
        return self.bursts.read().select(
            "origin",
            first_at.alias("first_at"),
            last_at.alias("last_at"),
            "flights",
            "total_delay",
        )

    def _apply(self, departures: DataFrame, batch_id: int) -> None:
        first_minute = col("first_minute")
        last_minute = col("last_minute")
        partial_bursts = checkpoint(
            _merge_bursts(departures, floor(first_minute / self.gap_minutes))
        )
        merge_bounds = partial_bursts.groupBy("origin").agg(
            (F.min(first_minute) - self.gap_minutes).alias("reach_from"),
            (F.max(last_minute) + self.gap_minutes).alias("reach_to"),
        )
        candidates = (
            self.bursts.read()
            .join(merge_bounds, "origin")
            .where(
                (last_minute >= col("reach_from")) & (first_minute <= col("reach_to"))
            )
            .select(*partial_bursts.columns)
        )

        window = Window.partitionBy("origin").orderBy(first_minute)
        previous_end = F.max(last_minute).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        is_burst_start = previous_end.isNull() | (
            first_minute - previous_end > self.gap_minutes
        )
        with_starts = candidates.union(partial_bursts).withColumn(
            "start", when(is_burst_start, first_minute)
        )
        self.bursts.upsert(
            _merge_bursts(with_starts, F.max("start").over(window)),
            deleted_keys=candidates,
            batch_id=batch_id,
        )


def _merge_bursts(partial_bursts: DataFrame, burst_id: Column) -> DataFrame:
    return (
        partial_bursts.withColumn("burst", burst_id)
        .groupBy("origin", "burst")
        .agg(
            F.min("first_minute").alias("first_minute"),
            F.max("last_minute").alias("last_minute"),
            F.sum("flights").alias("flights"),
            F.sum("total_delay").alias("total_delay"),
        )
        .drop("burst")
    )
