"""Shared helpers for corpus operators: table loading, text handling, partitioning and checkpointing."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from onblocks.errors import JobError
from onblocks.operators.joins import broadcast_if_small
from onblocks.workspace import checkpoint

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise JobError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def text_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def digest(content: Column) -> Column:
    """Return the binary SHA-256 digest used to identify identical content."""
    return unhex(sha2(content, 256))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has fewer partitions. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add a 0-based `position` column, ordered by file name and then by row order within the file.

    This recovers the order of sorted output: Spark writes it in file name order but reads files back by size.
    """
    split = struct(
        input_file_name(), input_file_block_start(), spark_partition_id()
    ).alias("split")
    row = struct("*").alias("row")
    indexed = df.drop("position").select(
        split, monotonically_increasing_id().alias("id"), row
    )
    split_stats = indexed.groupBy("split").agg(
        count("*").alias("rows"), F.max("id").alias("last_id")
    )
    offset = F.sum("rows").over(Window.orderBy("split")) - 1 - col("last_id")
    offsets = broadcast_if_small(
        materialize(split_stats.select("split", offset.alias("shift")))
    )
    return indexed.join(offsets, "split", "left").select(
        "row.*", (col("id") + col("shift")).alias("position")
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query created in this context ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its upstream shuffle files.

    Also use this before joining an aggregate back on its grouping key: Spark only splits a skewed join key across
    tasks if neither side is being aggregated in the same stage.
    """
    with releasing_shuffles(df.sparkSession):
        return checkpoint(df.select("*"))
