"""Entry points that run the models on the datasets in a data directory. Trained models are saved to a scratch path."""

from pyspark.sql import DataFrame, SparkSession

from onblocks.plans.models import anomalies, clusters, effects, forecast, prediction
from onblocks.sources.datasets import read_dataset
from onblocks.workspace import new_scratch_path


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late arrival probability at booking time for flights from 2008 on, training on earlier flights."""
    return prediction.late_arrival_chances(
        read_dataset(spark, data_dir, "flight_records"), new_scratch_path(spark)
    )


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay at take-off for flights from 2008 on, training on earlier flights."""
    return prediction.arrival_delay_estimates(
        read_dataset(spark, data_dir, "flight_records"), new_scratch_path(spark)
    )


def carrier_airport_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay of each carrier, origin and month, both raw and adjusted for the other two factors."""
    return effects.compute_adjusted_delays(
        read_dataset(spark, data_dir, "flight_records")
    )


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their share of late departures in the morning, at midday and in the evening."""
    return clusters.cluster_airports_by_delay(
        read_dataset(spark, data_dir, "flight_records")
    )


def monthly_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each carrier's mean arrival delay for the next three months, with a 95% interval."""
    return forecast.forecast_delays(read_dataset(spark, data_dir, "flight_records"))


def delay_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the delay forecast against the actuals for the last three months."""
    return forecast.backtest_forecast(read_dataset(spark, data_dir, "flight_records"))


def unusual_flight_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record's times and delays for anomalies and report the top feature. Higher is more anomalous."""
    return anomalies.compute_anomaly_scores(
        read_dataset(spark, data_dir, "flight_records")
    )
