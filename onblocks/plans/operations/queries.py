"""Entry points that run the operations analyses on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from onblocks.plans.operations import aircraft, airports, connections, trips
from onblocks.sources.datasets import read_dataset


def airport_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's departure delay by weekday and scheduled hour."""
    return airports.compute_hourly_delay_profile(
        read_dataset(spark, data_dir, "flight_records")
    )


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of consecutive days when at least half of an airport's departures were late or cancelled."""
    return airports.find_disruption_periods(
        read_dataset(spark, data_dir, "flight_records")
    )


def departure_queue_taxi_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean taxi-out time by airport and number of departures in the preceding 30 minutes."""
    return airports.compute_taxi_time_by_queue(
        read_dataset(spark, data_dir, "flight_records")
    )


def peak_airborne_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent airborne flights per UTC day and when it occurred."""
    records = read_dataset(spark, data_dir, "flight_records")
    return airports.find_airborne_peaks(
        records, read_dataset(spark, data_dir, "airports")
    )


def two_leg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined delay of same-day, one-stop trips from ORD to JFK between June 2007 and May 2008."""
    return trips.summarise_two_leg_trips(
        read_dataset(spark, data_dir, "flight_records")
    )


def best_connecting_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connecting airport with the lowest mean delay for each origin and destination."""
    return trips.find_best_connections(read_dataset(spark, data_dir, "flight_records"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of connections lost to delays and cancellations per carrier and airport."""
    return connections.count_missed_connections(
        read_dataset(spark, data_dir, "flight_records")
    )


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often an aircraft that arrives late also departs late, per airport."""
    return aircraft.summarise_turnarounds(
        read_dataset(spark, data_dir, "flight_records")
    )


def knock_on_delay_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that started a chain of late-aircraft delays, with each chain's total knock-on delay."""
    return aircraft.find_knock_on_roots(read_dataset(spark, data_dir, "flight_records"))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services mostly cancelled or over 30 minutes late in a month, with a count of consecutive such months."""
    return aircraft.find_chronically_delayed_services(
        read_dataset(spark, data_dir, "flight_records")
    )
