"""Base class and helpers for streaming jobs: storage layout, checkpointing and query lifecycle."""

import functools
import operator
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    desc,
    lag,
    lit,
    row_number,
    trunc,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from onblocks.sources.tables import Table

_MAX_DATE_RANGES = 48


class StreamJob(ABC):
    """A job whose checkpoints, state tables and outputs share one folder and must be kept or deleted together."""

    # Spark opens and commits a state store per shuffle partition in every batch. Jobs with little state set a limit.
    max_state_stores: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, fully configured except for checkpoint location and trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the queries. They stop once caught up, unless given a trigger interval like '1 minute'."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(
                _limit_shuffle_partitions(stream_df, self.max_state_stores)
            ).items()
        ]

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Start the queries, await termination and return the result. If any query fails, all are stopped."""
        queries = self.start(stream_df, every)
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def table(
        self,
        name: str,
        key_schema: str,
        value_schema: str,
        sort_by: tuple[str, ...] = (),
    ) -> Table:
        """Return a keyed table stored under the job's folder."""
        key = [column.split()[0] for column in key_schema.split(",")]
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            f"{key_schema}, {value_schema}",
            key,
            sort_by=sort_by,
        )


def _limit_shuffle_partitions(
    stream_df: DataFrame, max_partitions: int | None
) -> DataFrame:
    """Cap the stream's shuffle partitions, using an isolated session if needed so other queries are unaffected."""
    spark = stream_df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    if max_partitions is None or int(spark.conf.get(conf_key)) <= max_partitions:
        return stream_df
    new_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        conf_key: str(max_partitions),
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    view = f"feed_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def build_upsert_writer(aggregated_df: DataFrame, table: Table) -> DataStreamWriter:
    """Build a writer that upserts the groups of a streaming aggregation that changed in each micro-batch."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def build_date_pruning_filter(batch_df: DataFrame) -> Column:
    """Build a flight_date predicate for Parquet data skipping that matches at least the dates in a micro-batch.

    It uses one range per month, so an outlier date does not force a scan of all the history in between. If that gives
    too many ranges, those separated by the smallest gaps are merged.
    """
    day = unix_date("flight_date")
    window = Window.orderBy("first")
    months = batch_df.groupBy(trunc("flight_date", "month")).agg(
        F.min(day).alias("first"), F.max(day).alias("last")
    )
    gap = col("first") - lag("last").over(window)
    ranges = (
        months.withColumn("gap", gap)
        .withColumn(
            "opens",
            row_number().over(Window.orderBy(desc("gap"), "first")) < _MAX_DATE_RANGES,
        )
        .withColumn("range_no", count_if("opens").over(window))
        .groupBy("range_no")
        .agg(F.min("first"), F.max("last"))
        .drop("range_no")
        .collect()
    )
    predicates = (
        col("flight_date").between(
            *[date_from_unix_date(lit(bound)) for bound in bounds]
        )
        for bounds in ranges
    )
    return functools.reduce(operator.or_, predicates, lit(False))
