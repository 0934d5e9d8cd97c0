"""Write reports as text files with one tab-separated key-value pair per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from onblocks import folders
from onblocks.errors import OutputExistsError
from onblocks.workspace import checkpoint

NUM_REPORT_FILES = 6


def require_new_folder(spark: SparkSession, folder: str) -> None:
    """Fail fast if the output folder already exists, before any output is computed."""
    if folders.exists(spark, folder):
        raise OutputExistsError(f"output folder exists: {folder}")


def repartition_and_sort(
    report: DataFrame,
    key: str,
    sort_by: Sequence[Column],
    files: int | None = NUM_REPORT_FILES,
) -> DataFrame:
    """Hash-partition by key and sort within partitions. If `files` is None, data size sets the partition count."""
    partitioned = (
        report.repartition(key) if files is None else report.repartition(files, key)
    )
    return partitioned.sortWithinPartitions(*sort_by)


def write_report(
    report: DataFrame,
    folder: str,
    key: str,
    sort_by: Sequence[Column],
    files: int | None = NUM_REPORT_FILES,
) -> DataFrame:
    """Write the key and `report` columns to a new folder and return the rows, checkpointed to avoid recomputation."""
    require_new_folder(report.sparkSession, folder)
    report = checkpoint(report)
    lines = repartition_and_sort(report, key, sort_by, files).select(
        concat_ws("\t", key, "report")
    )
    lines.write.mode("errorifexists").text(folder)
    return report
