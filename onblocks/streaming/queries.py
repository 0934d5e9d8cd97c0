"""Queries that run each streaming job in a scratch folder until it has processed all of its input dataset."""

from pyspark.sql import DataFrame, SparkSession

from onblocks.sources.datasets import read_dataset, stream_dataset
from onblocks.sources.keyed_table import restore_keyed_table
from onblocks.streaming.aircraft import AircraftStatus
from onblocks.streaming.bursts import DelayBursts
from onblocks.streaming.figures import AirportWindows, CorrectedMonthlyDelay, DailyClose
from onblocks.streaming.lines import DistinctLines, LiveCorrections, LiveDelayReport
from onblocks.streaming.onward import OnwardConnections
from onblocks.workspace import new_scratch_path


def stream_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute monthly delay metrics for 2007 from a stream of CSV lines."""
    return LiveDelayReport(spark, new_scratch_path(spark)).run(
        stream_dataset(spark, data_dir, "flight_lines")
    )


def stream_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of corrections into the stored table and return each row with its change status."""
    stored_df = read_dataset(spark, data_dir, "stored_flights")
    job = LiveCorrections(
        spark, restore_keyed_table(stored_df, new_scratch_path(spark)).path
    )
    job.run(stream_dataset(spark, data_dir, "correction_lines"))
    return job.changes_since(stored_df)


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of CSV data lines."""
    return DistinctLines(spark, new_scratch_path(spark)).run(
        stream_dataset(spark, data_dir, "flight_lines")
    )


def stream_corrected_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly carrier delays using the latest record for each flight in the stream."""
    return CorrectedMonthlyDelay(spark, new_scratch_path(spark)).run(
        stream_dataset(spark, data_dir, "flight_records")
    )


def stream_airport_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures, cancellations and delays per airport over three-hour sliding windows."""
    return AirportWindows(spark, new_scratch_path(spark)).run(
        stream_dataset(spark, data_dir, "flight_records")
    )


def stream_delay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each airport's late departures into session windows with a one-hour gap."""
    return DelayBursts(spark, new_scratch_path(spark)).run(
        stream_dataset(spark, data_dir, "flight_records")
    )


def stream_onward_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each flight from ORD to the earliest same-day onward flight to JFK."""
    return OnwardConnections(spark, new_scratch_path(spark)).run(
        stream_dataset(spark, data_dir, "flight_records")
    )


def stream_aircraft_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's latest airport, latest delay and current streak of late arrivals."""
    return AircraftStatus(spark, new_scratch_path(spark)).run(
        stream_dataset(spark, data_dir, "flight_records")
    )


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's daily delay, both at the 72-hour cutoff and including late-arriving records."""
    return DailyClose(spark, new_scratch_path(spark)).run(
        stream_dataset(spark, data_dir, "flight_records")
    )
