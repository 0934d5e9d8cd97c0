"""Schemas and readers for the Parquet datasets in a data folder. Each is a file or folder named NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from onblocks.layout import FIELD_TYPES

# The record feed has the same fields as a CSV line, but stores minutes and miles as integers.
_RECORD_FIELDS = ", ".join(
    f"{name} {'int' if data_type == 'double' else data_type}"
    for name, data_type in FIELD_TYPES.items()
)

SCHEMAS = {
    "flight_lines": "line_id bigint, file_name string, received_at timestamp, raw_line string",
    "correction_lines": "correction_id bigint, received_at timestamp, raw_line string",
    "flight_records": f"record_id bigint, received_at timestamp, {_RECORD_FIELDS}",
    "stored_flights": (
        "row_key string, entire_row string, carrier string, flight_year string, flight_month string, "
        "arr_delay_minutes string, cancelled string"
    ),
    "keyed_delays": "delay_key string, delay_text string",
    "carriers": "carrier string, carrier_name string",
    "airports": (
        "airport string, city_name string, state_code string, state_fips string, state_name string, wac int, "
        "utc_offset_minutes int"
    ),
}

# A backlog is processed in micro-batches of about this size, which bounds the work lost on an interruption.
BATCH_BYTES = 256 * 2**30


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a dataset's existing and newly added files as a stream."""
    # The file source accepts a single file only as a glob, so wrap the name in braces.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return build_file_stream_reader(spark, SCHEMAS[name], batch_bytes).parquet(pattern)


def build_file_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Build a stream reader for files of any age. By default, Spark ignores files a week older than the newest seen."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
