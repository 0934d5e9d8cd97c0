"""Track each aircraft's latest location and on-time performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from onblocks.functions.clocks import is_valid_hhmm
from onblocks.functions.predicates import is_late
from onblocks.operators.joins import broadcast_if_small
from onblocks.operators.records import filter_flown
from onblocks.streaming.job import StreamJob
from onblocks.workspace import checkpoint

_LEG_ORDER_TYPE = "struct<flight_date: date, crs_dep_time: string, record_id: bigint>"


class AircraftStatus(StreamJob):
    """Track each aircraft's leg count, latest leg in schedule order, and streak of late legs since it was last on time.

    The last on-time leg only moves forward, so the only history to retain is the late legs after it. A streak is
    unbounded, so these legs are stored as table rows rather than as a list in the aircraft's state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.status = self.table(
            "status",
            "tail_num string",
            f"legs bigint, last_leg struct<place: {_LEG_ORDER_TYPE}, dest: string, arr_delay_minutes: int>, "
            f"last_punctual {_LEG_ORDER_TYPE}, late_run bigint",
        )
        self.late_runs = self.table(
            "late_runs", "record_id bigint", f"tail_num string, place {_LEG_ORDER_TYPE}"
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        leg_order = struct("flight_date", "crs_dep_time", "record_id")
        legs = (
            filter_flown(
                stream_df, "tail_num", "flight_date", "dest", "arr_delay_minutes"
            )
            .where(is_valid_hhmm("crs_dep_time"))
            .select(
                "record_id",
                "tail_num",
                leg_order.alias("place"),
                "dest",
                "arr_delay_minutes",
            )
        )
        return {"status": legs.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        return self.status.read().select(
            "tail_num",
            "legs",
            col("last_leg.place.record_id").alias("last_record_id"),
            col("last_leg.dest").alias("last_airport"),
            col("last_leg.arr_delay_minutes").alias("last_delay"),
            "late_run",
        )

    def _apply(self, legs: DataFrame, batch_id: int) -> None:
        is_late_arrival = is_late("arr_delay_minutes")
        status_updates = legs.select(
            "tail_num",
            lit(1).alias("legs"),
            struct("place", "dest", "arr_delay_minutes").alias("last_leg"),
            when(~is_late_arrival, col("place")).alias("last_punctual"),
            lit(True).alias("is_new"),
        )
        updated_status = checkpoint(
            self.status.read()
            .unionByName(status_updates, allowMissingColumns=True)
            .groupBy("tail_num")
            .agg(
                F.sum("legs").alias("legs"),
                *[
                    F.max(name).alias(name)
                    for name in ("last_leg", "last_punctual", "is_new")
                ],
            )
            .where("is_new")
        )

        late_legs = (
            self.late_runs.read()
            .unionByName(
                legs.where(is_late_arrival).withColumn("is_new", lit(True)),
                allowMissingColumns=True,
            )
            .join(
                broadcast_if_small(updated_status.select("tail_num", "last_punctual")),
                "tail_num",
            )
        )
        in_streak = col("last_punctual").isNull() | (
            col("place") > col("last_punctual")
        )
        streaks = (
            late_legs.where(in_streak)
            .groupBy("tail_num")
            .agg(count("*").alias("late_run"))
        )

        # Commit the status first: after a failure between writes, the replay skips it and finds the same last on-time legs.
        self.status.upsert(
            updated_status.join(streaks, "tail_num", "left").fillna(0, ["late_run"]),
            batch_id=batch_id,
        )
        self.late_runs.upsert(
            late_legs.where(in_streak & col("is_new")),
            deleted_keys=late_legs.where(~in_streak & col("is_new").isNull()),
            batch_id=batch_id,
        )
