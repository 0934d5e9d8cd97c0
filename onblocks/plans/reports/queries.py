"""Delay report queries over the datasets in a data directory. Any output is written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from onblocks.plans.reports import (
    keyed_values,
    monthly_delay,
    reconciliation,
    restatement,
)
from onblocks.sources.datasets import read_dataset
from onblocks.workspace import new_scratch_path


def csv_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's 2007 monthly mean arrival delay from CSV lines, rounded up, as a year-to-date vector."""
    return monthly_delay.write_csv_report(
        read_dataset(spark, data_dir, "flight_lines"), new_scratch_path(spark)
    )


def table_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's 2007 monthly mean arrival delay from the keyed table, rounded to nearest, as pairs."""
    stored = read_dataset(spark, data_dir, "stored_flights")
    return monthly_delay.write_table_report(stored, new_scratch_path(spark)).drop(
        "flights"
    )


def carrier_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all twelve months of 2007 in one row per carrier, in both vector and pair format."""
    return monthly_delay.build_annual_report(
        read_dataset(spark, data_dir, "flight_lines")
    )


def monthly_delay_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unrounded monthly summary for every year in the CSV lines, partitioned by year."""
    lines = read_dataset(spark, data_dir, "flight_lines")
    return monthly_delay.write_monthly_summary(lines, new_scratch_path(spark))


def keyed_mean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean delay per carrier_year_month key to two decimal places."""
    return keyed_values.write_key_report(
        read_dataset(spark, data_dir, "keyed_delays"), new_scratch_path(spark)
    )


def keyed_carrier_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report two-decimal monthly means of the pre-keyed delay values, with one row per carrier and year."""
    return keyed_values.build_carrier_year_report(
        read_dataset(spark, data_dir, "keyed_delays")
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV and table reports, attributing differences to rounding and overwritten flights."""
    return reconciliation.reconcile_reports(
        read_dataset(spark, data_dir, "flight_lines")
    )


def refresh_report_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the keyed table's 2007 summary, apply corrections and return the before and after metrics."""
    stored = read_dataset(spark, data_dir, "stored_flights")
    summary = restatement.RestatedSummary(spark, new_scratch_path(spark))
    summary.create(stored)
    summary.refresh(stored, read_dataset(spark, data_dir, "correction_lines"))
    return summary.figures()


def report_revisions_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each value in the 2007 CSV report, by delivery date."""
    return monthly_delay.build_revision_history(
        read_dataset(spark, data_dir, "flight_lines")
    )
