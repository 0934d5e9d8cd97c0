"""Data quality queries over the datasets in a data directory. Any output is written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from onblocks.plans.quality import line_audits, record_audits
from onblocks.sources.datasets import read_dataset
from onblocks.workspace import new_scratch_path


def rejected_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line rejected by the 2007 CSV report, with its rejection reason."""
    return line_audits.write_rejected_lines(
        read_dataset(spark, data_dir, "flight_lines"), new_scratch_path(spark)
    )


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each delivered file and flag whether a strict load would accept it."""
    return line_audits.manifest(read_dataset(spark, data_dir, "flight_lines"))


def overwritten_flights_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines overwritten by the keyed load per carrier and month."""
    return line_audits.overwritten_lines(read_dataset(spark, data_dir, "flight_lines"))


def csv_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 55 fields for missing values, distinct counts, lengths and numeric ranges."""
    return line_audits.profile_fields(read_dataset(spark, data_dir, "flight_lines"))


def stored_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and cells in the stored table that do not match their stored line."""
    return line_audits.find_stale_cells(read_dataset(spark, data_dir, "stored_flights"))


def record_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with inconsistent fields, with one row per violated rule."""
    return record_audits.write_rule_violations(
        read_dataset(spark, data_dir, "flight_records"), new_scratch_path(spark)
    )


def resent_flight_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with multiple records and report whether those records conflict."""
    return record_audits.find_duplicate_flights(
        read_dataset(spark, data_dir, "flight_records")
    )


def carrier_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a carrier has no records."""
    return record_audits.find_reporting_gaps(
        read_dataset(spark, data_dir, "flight_records")
    )


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier and airport codes missing from the lookup tables, suggesting a fix where one is obvious."""
    dataset_names = ("flight_records", "carriers", "airports")
    return record_audits.find_unknown_codes(
        *(read_dataset(spark, data_dir, name) for name in dataset_names)
    )


def corrected_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often corrections change each field of the stored lines."""
    stored = read_dataset(spark, data_dir, "stored_flights")
    return line_audits.count_field_corrections(
        stored, read_dataset(spark, data_dir, "correction_lines")
    )


def feed_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each carrier's latency in days from flight to receipt, to help choose the daily close cutoff."""
    return record_audits.compute_feed_latency(
        read_dataset(spark, data_dir, "flight_records")
    )
