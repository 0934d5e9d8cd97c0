"""Entry points that run the punctuality analyses on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from onblocks.plans.punctuality import distributions, routes, trends
from onblocks.sources.datasets import read_dataset


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's arrival delays by month, quarter and year, with carrier subtotals and a grand total."""
    return trends.rollup(read_dataset(spark, data_dir, "flight_records"))


def carrier_on_time_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by on-time rate within each month."""
    records = read_dataset(spark, data_dir, "flight_records")
    return trends.rank_carriers_by_on_time_rate(
        records, read_dataset(spark, data_dir, "carriers")
    )


def monthly_delay_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month, year-over-year and year-to-date comparisons of each carrier's mean delay."""
    return trends.compare_monthly_delays(
        read_dataset(spark, data_dir, "flight_records")
    )


def rolling_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's daily mean delay with 7-day and 28-day rolling means."""
    return trends.compute_rolling_means(read_dataset(spark, data_dir, "flight_records"))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 90th and 99th percentiles of arrival delay per carrier and month."""
    return distributions.compute_monthly_percentiles(
        read_dataset(spark, data_dir, "flight_records")
    )


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's flights per 15-minute bucket of arrival delay."""
    return distributions.compute_delay_histogram(
        read_dataset(spark, data_dir, "flight_records")
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cancellations by reason, and diversions, per carrier and month."""
    return distributions.summarise_cancellations(
        read_dataset(spark, data_dir, "flight_records")
    )


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's annual delay minutes by the five delay causes."""
    return distributions.compute_delay_cause_shares(
        read_dataset(spark, data_dir, "flight_records")
    )


def worst_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's top ten routes by total delay minutes."""
    return routes.rank_routes_by_total_delay(
        read_dataset(spark, data_dir, "flight_records")
    )


def route_adjusted_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's mean delay with that of its competitors on the same routes in the same months."""
    return routes.compare_with_competitors(
        read_dataset(spark, data_dir, "flight_records")
    )


def state_pair_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and arrival delay by origin and destination state."""
    records = read_dataset(spark, data_dir, "flight_records")
    return routes.summarise_state_pairs(
        records, read_dataset(spark, data_dir, "airports")
    )


def route_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose air time is an outlier relative to their route's median."""
    return routes.find_air_time_outliers(
        read_dataset(spark, data_dir, "flight_records")
    )
