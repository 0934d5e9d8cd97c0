"""Resumable, incremental loads of delivered files into the keyed table.

Each run merges its files into the table and records them in the ledger in one commit, so no file is ever merged twice.
The merge keeps the highest line_id per key, so the order of the runs does not matter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from onblocks.operators.joins import broadcast_if_small
from onblocks.operators.keyed_rows import deduplicate_by_row_key
from onblocks.operators.latest import filter_newer_rows
from onblocks.operators.lines import is_data_line
from onblocks.sources.csv_files import list_input_files_df, read_input_files
from onblocks.sources.keyed_table import KeyedTable
from onblocks.workspace import checkpoint


def load_pending_lines(
    lines: DataFrame, table: KeyedTable, max_files: int | None = None
) -> int:
    """Load lines from files not yet in the ledger, up to the first `max_files` by name, and return the file count."""
    pending_files = checkpoint(
        _get_pending_files(lines.select("file_name").distinct(), table, max_files)
    )
    num_files, first_file, last_file = pending_files.agg(
        count("*"), F.min("file_name"), F.max("file_name")
    ).first()
    if num_files:
        # Unlike the join, the range filter is pushed down to the scan, which can then skip previously loaded data.
        lines_in_range = lines.where(col("file_name").between(first_file, last_file))
        _commit_files(
            lines_in_range.join(
                broadcast_if_small(pending_files), "file_name", "left_semi"
            ),
            table,
        )
    return num_files


def load_pending_files(
    input_path: str, table: KeyedTable, max_files: int | None = None
) -> int:
    """Load CSV files not yet in the ledger and return their count. Their line IDs follow those of all earlier runs."""
    spark = table.spark
    pending_files = sorted(
        _get_pending_files(
            list_input_files_df(spark, input_path), table, max_files
        ).collect()
    )
    if pending_files:
        next_line_id = (
            table.read().agg(coalesce(F.max("line_id") + 1, lit(0))).first()[0]
        )
        _commit_files(
            read_input_files(spark, input_path, pending_files, next_line_id), table
        )
    return len(pending_files)


def get_file_load_status(table: KeyedTable) -> DataFrame:
    """Return each committed file's line counts, current row count in the table and number of ledger entries."""
    ledger_stats = (
        table.ledger.read()
        .groupBy("file_name")
        .agg(
            F.max("lines_read").alias("lines_read"),
            F.max("data_lines").alias("data_lines"),
            count("*").cast("int").alias("times_committed"),
        )
    )
    row_counts = table.read().groupBy("file_name").count()
    return ledger_stats.join(row_counts, "file_name", "left").select(
        "file_name",
        "lines_read",
        "data_lines",
        coalesce("count", lit(0)).alias("rows_held"),
        "times_committed",
    )


def _get_pending_files(
    files: DataFrame, table: KeyedTable, max_files: int | None
) -> DataFrame:
    pending_files = files.join(table.ledger.read(), "file_name", "left_anti")
    return (
        pending_files
        if max_files is None
        else pending_files.orderBy("file_name").limit(max_files)
    )


def _commit_files(lines: DataFrame, table: KeyedTable) -> None:
    lines_by_file = lines.groupBy("file_name")
    ledger_entries = lines_by_file.agg(
        count("*").alias("lines_read"), count_if(is_data_line()).alias("data_lines")
    )
    table.merge_files(
        filter_newer_rows(
            deduplicate_by_row_key(lines), table.read(), table.key, "line_id"
        ),
        ledger_entries,
    )
