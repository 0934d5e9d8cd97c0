"""Full loads that overwrite a table from CSV lines. Headers are dropped and short lines are quarantined."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, struct, when, xxhash64

from onblocks.errors import BadInputError
from onblocks.functions.keys import ROW_KEY_FIELDS
from onblocks.layout import FLIGHT_KEY, REQUIRED_FIELD_COUNT
from onblocks.operators.joins import broadcast_if_small
from onblocks.operators.keyed_rows import to_stored_rows
from onblocks.operators.latest import get_latest_per_key
from onblocks.operators.lines import is_short_line, prepare_lines_for_load, cast_fields
from onblocks.operators.monthly import REPORT_YEAR
from onblocks.plans.reports.monthly_delay import write_table_report
from onblocks.sources.keyed_table import KeyedTable
from onblocks.sources.loaded_tables import FlightTable, TypedTable
from onblocks.sources.text_reports import require_new_folder
from onblocks.workspace import checkpoint

_SALT_BUCKETS = 32
_LINES_PER_SALT = 100_000


class InputValidationResult(NamedTuple):
    """Result of validating the input of a strict load."""

    input_lines: int
    short_lines: int
    first_short_line_id: int | None


class ShortLineError(BadInputError):
    """Raised when a strict load finds a line with too few fields."""

    def __init__(
        self, check: InputValidationResult, file_name: str, line_no: int, raw_line: str
    ):
        super().__init__(
            f"{check.short_lines} of {check.input_lines} lines have under {REQUIRED_FIELD_COUNT} fields; "
            f"the first is line_id {check.first_short_line_id} in {file_name}, line {line_no}: {raw_line!r}"
        )
        self.check = check


def load_keyed(
    lines: DataFrame,
    table: KeyedTable,
    key_fields: Sequence[str] = ROW_KEY_FIELDS,
    files: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the keyed table with the latest line per row key, across all years, and return its contents.

    The ledger is reset to the input files. Pass a listing as `files` to avoid scanning `lines` for the file names.
    """
    rows = to_stored_rows(
        prepare_lines_for_load(lines),
        "line_id",
        "file_name",
        "short_line",
        key_fields=key_fields,
    )
    file_names = (lines if files is None else files).select("file_name").distinct()
    table.start_over(
        get_latest_per_key(rows, ["row_key", "short_line"], "line_id"), file_names
    )
    return table.read()


def load_keyed_strictly(
    lines: DataFrame, table: KeyedTable, files: DataFrame | None = None
) -> InputValidationResult:
    """Overwrite the keyed table only if no line is short. Otherwise raise ShortLineError and write nothing."""
    short_line = when(
        is_short_line(), struct("line_id", "file_name", "raw_line")
    ).alias("short")
    num_lines, num_short, first_short = (
        lines.select(short_line).agg(count("*"), count("short"), F.min("short")).first()
    )
    validation = InputValidationResult(
        num_lines, num_short, first_short.line_id if first_short else None
    )
    if first_short:
        line_no = lines.where(
            (col("file_name") == first_short.file_name)
            & (col("line_id") <= first_short.line_id)
        ).count()
        raise ShortLineError(
            validation, first_short.file_name, line_no, first_short.raw_line
        )
    load_keyed(lines, table, files=files)
    return validation


def exclude_malformed_files(lines: DataFrame) -> DataFrame:
    """Drop all lines from files that contain a short line."""
    malformed_files = checkpoint(
        lines.where(is_short_line()).select("file_name").distinct()
    )
    return lines.join(broadcast_if_small(malformed_files), "file_name", "left_anti")


def load_and_report(
    lines: DataFrame,
    table: KeyedTable,
    output_path: str,
    year: int = REPORT_YEAR,
    files: DataFrame | None = None,
) -> DataFrame:
    """Load the keyed table and, on success, write its delay report to a new directory."""
    require_new_folder(lines.sparkSession, output_path)
    return write_table_report(load_keyed(lines, table, files=files), output_path, year)


def load_per_flight(lines: DataFrame, table: FlightTable) -> DataFrame:
    """Overwrite the table with the latest line per flight key, so distinct flights never overwrite each other."""
    flight_rows = prepare_lines_for_load(lines).select(
        *FLIGHT_KEY, "line_id", col("raw_line").alias("entire_row"), "short_line"
    )
    table.replace(
        get_latest_per_key(
            flight_rows,
            [*FLIGHT_KEY, "short_line"],
            "line_id",
            count("*").alias("lines_seen"),
        )
    )
    return table.read()


def load_typed(lines: DataFrame, table: TypedTable) -> DataFrame:
    """Overwrite the table with all data lines cast to the schema. Invalid fields become null; others are unaffected."""
    # Rebalancing avoids many small files for sparse months. Salting spreads a skewed month across many tasks.
    salt = pmod(xxhash64(floor(col("line_id") / _LINES_PER_SALT)), lit(_SALT_BUCKETS))
    typed_rows = cast_fields(
        prepare_lines_for_load(lines), "line_id", "short_line"
    ).withColumn("salt", salt)
    table.replace(typed_rows.hint("rebalance", "flight_year", "flight_month", "salt"))
    return table.read()
