"""Run the estimation jobs on the datasets in a data directory. Any output is written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from onblocks.plans.estimates import sampling, sketches
from onblocks.sources.datasets import read_dataset
from onblocks.workspace import new_scratch_path


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of arrival delay per destination and year."""
    return sketches.approx_arrival_delay_quantiles(
        read_dataset(spark, data_dir, "flight_records")
    )


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft departing each airport per month and per year."""
    monthly_sketches = sketches.write_aircraft_sketches(
        read_dataset(spark, data_dir, "flight_records"), new_scratch_path(spark)
    )
    return sketches.estimate_distinct_aircraft(monthly_sketches)


def approx_frequent_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.5% of all late arrivals."""
    return sketches.frequent_late_routes(
        read_dataset(spark, data_dir, "flight_records")
    )


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 10% sample of flights, stratified by carrier and month."""
    return sampling.stratified_sample(read_dataset(spark, data_dir, "flight_records"))


def bootstrap_delay_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay per carrier and year with a 95% confidence interval."""
    return sampling.bootstrap_intervals(read_dataset(spark, data_dir, "flight_records"))
