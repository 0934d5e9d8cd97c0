"""Partial updates to the keyed table: corrections, their version history and monthly backfills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from onblocks.operators.keyed_rows import (
    CELL_COLUMNS,
    get_latest_corrections,
    to_stored_rows,
)
from onblocks.operators.latest import get_latest_per_key, filter_newer_rows
from onblocks.operators.lines import data_lines, is_short_line, prefilter_by_year
from onblocks.operators.sequences import assign_range_slices, with_position_lag_lead
from onblocks.sources.keyed_table import KeyedTable
from onblocks.sources.tables import publish


def apply_corrections(corrections: DataFrame, table: KeyedTable) -> None:
    """Upsert each correction by row key, unless the same or a later correction has already been applied.

    Short lines go to the rejected corrections table. The operation is idempotent, and the result does not depend on
    how corrections are ordered or batched.
    """
    table.rejected_corrections.upsert(corrections.where(is_short_line()).distinct())
    table.upsert(
        filter_newer_rows(
            get_latest_corrections(corrections),
            table.read(),
            table.key,
            "correction_id",
        )
    )


def reload_month(lines: DataFrame, table: KeyedTable, year: str, month: str) -> None:
    """Atomically delete a month's rows and reload them from `lines`. Year and month are matched as exact strings."""
    is_target_month = (col("flight_year") == year) & (col("flight_month") == month)
    month_rows = to_stored_rows(
        data_lines(prefilter_by_year(lines, year)).where(is_target_month),
        "line_id",
        "file_name",
    )
    table.upsert(
        get_latest_per_key(month_rows, table.key, "line_id"),
        deleted_keys=table.read().where(is_target_month),
    )


def write_version_history(
    stored_rows: DataFrame, corrections: DataFrame, table_path: str
) -> DataFrame:
    """Overwrite the version history of corrected rows: the stored line, then each correction that changed it."""
    corrected = (
        to_stored_rows(data_lines(corrections), "correction_id", "received_at")
        .drop(*CELL_COLUMNS)
        .distinct()
    )
    originals = stored_rows.select("row_key", "entire_row").join(
        corrected.select("row_key").distinct(), "row_key"
    )
    history = assign_range_slices(
        corrected.unionByName(originals, allowMissingColumns=True),
        "row_key",
        "correction_id",
    )

    # The stored line has a null correction_id, so it sorts first.
    with_previous = with_position_lag_lead(
        history, "row_key", "correction_id", "entire_row"
    )
    changes = with_previous.where(
        ~col("entire_row").eqNullSafe(col("previous"))
    ).select(*history.columns)
    versions = with_position_lag_lead(
        changes, "row_key", "correction_id", "correction_id"
    ).select(
        "row_key",
        col("position").cast("int").alias("version_no"),
        "entire_row",
        "correction_id",
        "received_at",
        col("following").alias("replaced_by"),
    )
    return publish(versions, table_path)
