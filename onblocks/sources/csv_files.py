"""Read flight CSV files into the input schema of all line-based jobs: line_id, file_name, received_at, raw_line."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from onblocks.errors import BadInputError
from onblocks.operators.joins import broadcast_if_small
from onblocks.sources.datasets import BATCH_BYTES, build_file_stream_reader
from onblocks.workspace import create_local_df

# monotonically_increasing_id stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33
# Leaves headroom for compressed splits and for tasks that read many splits sequentially.
_IDS_PER_BYTE = 1024


class InputFile(NamedTuple):
    """The path and size in bytes of an input file."""

    file_name: str
    size: int


def list_input_files(spark: SparkSession, path: str) -> list[InputFile]:
    """Recursively list the files matching a path or glob, sorted by name, without reading their contents."""
    try:
        files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise BadInputError(f"input path does not exist: {path}") from error
    return sorted(
        InputFile(*row)
        for row in files.select("_metadata.file_path", "_metadata.file_size").collect()
    )


def list_input_files_df(spark: SparkSession, path: str) -> DataFrame:
    """Return the input file listing as a DataFrame of file_name and size."""
    return create_local_df(
        spark, list_input_files(spark, path), "file_name string, size bigint"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, folder or glob. line_id increases by file name, then by position in the file."""
    return read_input_files(spark, path, list_input_files(spark, path))


def read_input_files(
    spark: SparkSession, path: str, input_files: Sequence[InputFile], first_id: int = 0
) -> DataFrame:
    """Read the given files under a path, assigning non-consecutive line IDs in input order from `first_id`.

    Assigning IDs needs no sort or counting pass. Each file split gets an ID range derived from its byte offset. A
    line's ID is the range start plus its row number within the task, which never reaches the next range.
    """
    file_names = [input_file.file_name for input_file in input_files]
    id_range_sizes = (
        input_file.size * _IDS_PER_BYTE + _ROWS_PER_TASK for input_file in input_files
    )
    start_ids = itertools.accumulate(id_range_sizes, initial=first_id)
    offsets = create_local_df(
        spark,
        zip(file_names, start_ids, strict=False),
        "file_name string, file_start bigint",
    )

    # A range predicate lets Spark prune files without opening them.
    path_filter = col("_metadata.file_path").between(
        min(file_names, default=""), max(file_names, default="")
    )
    text_df = spark.read.text(path, recursiveFileLookup=True).where(path_filter)
    lines = text_df.select(_position_in_file().alias("place"), *_line_columns())
    return lines.join(broadcast_if_small(offsets), "file_name").select(
        (col("file_start") + col("place")).alias("line_id"),
        "file_name",
        "received_at",
        "raw_line",
    )


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from files arriving in a folder. line_id is a hash of the file path and text, so it is unordered."""
    lines = build_file_stream_reader(spark, "value string", batch_bytes).text(
        folder, recursiveFileLookup=True
    )
    return lines.select(
        xxhash64("_metadata.file_path", "value").alias("line_id"), *_line_columns()
    )


def _line_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("raw_line"),
    ]


def _position_in_file() -> Column:
    return (
        col("_metadata.file_block_start") * _IDS_PER_BYTE
        + monotonically_increasing_id() % _ROWS_PER_TASK
    )
