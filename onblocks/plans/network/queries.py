"""Entry points that run the network analyses on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from onblocks.plans.network import communities, components, pagerank, paths
from onblocks.sources.datasets import read_dataset


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank, with routes weighted by flight count."""
    return pagerank.pagerank(read_dataset(spark, data_dir, "flight_records"))


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs for each reachable pair of airports."""
    return paths.compute_min_legs(read_dataset(spark, data_dir, "flight_records"))


def least_delay_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the path with the least expected delay from ORD to each airport."""
    return paths.find_least_delay_paths(read_dataset(spark, data_dir, "flight_records"))


def earliest_arrival_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest scheduled arrival from ORD for each day and airport."""
    records = read_dataset(spark, data_dir, "flight_records")
    return paths.find_earliest_arrivals(
        records, read_dataset(spark, data_dir, "airports")
    )


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's monthly route network."""
    return components.find_monthly_components(
        read_dataset(spark, data_dir, "flight_records")
    )


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports that are more densely connected to each other than to the rest of the network."""
    return communities.detect_communities(
        read_dataset(spark, data_dir, "flight_records")
    )
