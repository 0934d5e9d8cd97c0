"""Command-line interface. Every command exits with 0 on success and 1 on failure."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from onblocks.catalog import QUERIES
from onblocks.errors import BadInputError, JobError
from onblocks.operators.monthly import REPORT_YEAR
from onblocks.plans.estimates import sketches
from onblocks.plans.loads import amendments, deliveries, full, key_ranges
from onblocks.plans.models import prediction
from onblocks.plans.quality import line_audits, record_audits
from onblocks.plans.reports import keyed_values, monthly_delay, restatement
from onblocks.session import STREAM_SETTINGS, build_session, apply_default_settings
from onblocks.sources import tables
from onblocks.sources.csv_files import list_input_files_df, read_lines, stream_lines
from onblocks.sources.datasets import read_dataset, stream_dataset
from onblocks.sources.keyed_table import KeyedTable, restore_keyed_table
from onblocks.sources.loaded_tables import FlightTable, TypedTable
from onblocks.sources.text_reports import require_new_folder
from onblocks.streaming.aircraft import AircraftStatus
from onblocks.streaming.bursts import DelayBursts
from onblocks.streaming.figures import AirportWindows, CorrectedMonthlyDelay, DailyClose
from onblocks.streaming.lines import DistinctLines, LiveCorrections, LiveDelayReport
from onblocks.streaming.onward import OnwardConnections
from onblocks.workspace import is_local

DEFAULT_TABLE = "flight_delays"

LINE_STREAMS = {"delay-report": LiveDelayReport, "distinct-lines": DistinctLines}
RECORD_STREAMS = {
    "monthly-delay": CorrectedMonthlyDelay,
    "airport-windows": AirportWindows,
    "delay-bursts": DelayBursts,
    "onward-connections": OnwardConnections,
    "aircraft-status": AircraftStatus,
    "daily-close": DailyClose,
}
PREDICTIONS = {
    "late-arrival": prediction.late_arrival_chances,
    "arrival-delay": prediction.arrival_delay_estimates,
}

_ARGUMENTS = {
    "input": {"help": "a CSV file, a folder of them or a pattern"},
    "output": {"help": "a folder that does not exist yet"},
    "data_dir": {"help": "a folder of Parquet datasets"},
    "path": {"help": "the table's folder"},
    "folder": {"help": "where the job keeps its state; give the same one to resume"},
    "year": {"help": "the year, exactly as the lines write it"},
    "month": {"help": "the month, exactly as the lines write it"},
    "start_key": {"help": "the first row key, inclusive"},
    "stop_key": {"help": "the last row key, exclusive"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that the command 'queries' prints",
    },
    "line_job": {"choices": LINE_STREAMS},
    "record_job": {"choices": RECORD_STREAMS},
    "job": {"choices": {**LINE_STREAMS, **RECORD_STREAMS}},
    "target": {"choices": PREDICTIONS},
    "model": {"help": "a new folder for the trained model"},
    "--first-day": {
        "type": date.fromisoformat,
        "default": prediction.SCORING_START_DATE,
        "help": "the first flight date to predict (default: %(default)s)",
    },
    "--table": {
        "help": f"the keyed table's folder (default: {DEFAULT_TABLE} in spark.sql.warehouse.dir)"
    },
    "--year": {
        "type": int,
        "default": REPORT_YEAR,
        "help": "the year to report on (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a short line and keep the old table",
    },
    "--max-files": {"type": int, "help": "commit this many files at most"},
    "--every": {
        "help": "keep running with a batch at this interval, like '1 minute' (default: catch up and end)"
    },
}

Handler = Callable[[SparkSession, argparse.Namespace], None]

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_register_command("csv-report", "input", "output", "--year")
def _write_csv_report(spark, args):
    """Write each carrier's monthly mean arrival delay from CSV files."""
    monthly_delay.write_csv_report(
        read_lines(spark, args.input), args.output, args.year
    )


@_register_command("load", "input", "--table", "--strict")
def _load(spark, args):
    """Replace the keyed table from CSV files."""
    load_fn = full.load_keyed_strictly if args.strict else full.load_keyed
    load_fn(
        read_lines(spark, args.input),
        _get_table(spark, args),
        files=list_input_files_df(spark, args.input),
    )


@_register_command("table-report", "output", "--table", "--year")
def _write_table_report(spark, args):
    """Write each carrier's monthly mean arrival delay from the keyed table."""
    monthly_delay.write_table_report(
        _get_existing_table(spark, args).read(), args.output, args.year
    )


@_register_command("load-and-report", "input", "output", "--table", "--year")
def _load_and_report(spark, args):
    """Replace the keyed table from CSV files and then write the report from it."""
    lines_df = read_lines(spark, args.input)
    files_df = list_input_files_df(spark, args.input)
    full.load_and_report(
        lines_df, _get_table(spark, args), args.output, args.year, files_df
    )


@_register_command("load-new", "input", "--table", "--max-files")
def _load_incremental(spark, args):
    """Incrementally merge CSV files into the keyed table, skipping files already in its ledger."""
    print(
        deliveries.load_pending_files(
            args.input, _get_table(spark, args), args.max_files
        ),
        "files committed",
    )


@_register_command("reload-month", "input", "year", "month", "--table")
def _reload_month(spark, args):
    """Replace one month of the keyed table from CSV files."""
    amendments.reload_month(
        read_lines(spark, args.input),
        _get_existing_table(spark, args),
        args.year,
        args.month,
    )


@_register_command("restore", "data_dir", "--table")
def _restore(spark, args):
    """Replace the keyed table with the stored_flights dataset."""
    restore_keyed_table(
        read_dataset(spark, args.data_dir, "stored_flights"),
        _get_table(spark, args).path,
    )


@_register_command("correct", "data_dir", "--table")
def _apply_corrections(spark, args):
    """Merge the correction_lines dataset into the keyed table."""
    amendments.apply_corrections(
        read_dataset(spark, args.data_dir, "correction_lines"),
        _get_existing_table(spark, args),
    )


@_register_command("scan", "start_key", "stop_key", "output", "--table")
def _scan(spark, args):
    """Write the flights in a row key range as Parquet."""
    stored_df = _get_existing_table(spark, args).read()
    _write_parquet(
        key_ranges.flights_in_key_range(stored_df, args.start_key, args.stop_key),
        args.output,
    )


@_register_command("compact", "--table")
def _compact(spark, args):
    """Compact the keyed table and its merged changes into a single plain Parquet folder."""
    _get_existing_table(spark, args).compact()


@_register_command("load-flights", "input", "path")
def _load_flights(spark, args):
    """Replace a table with one row per flight, loaded from CSV files."""
    full.load_per_flight(read_lines(spark, args.input), FlightTable(spark, args.path))


@_register_command("load-typed", "input", "path")
def _load_typed(spark, args):
    """Replace a table with all 55 fields as typed columns, loaded from CSV files."""
    full.load_typed(read_lines(spark, args.input), TypedTable(spark, args.path))


@_register_command("summarise", "input", "path")
def _summarise(spark, args):
    """Replace a summary table of delays by carrier and month, covering all years in the CSV files."""
    monthly_delay.write_monthly_summary(read_lines(spark, args.input), args.path)


@_register_command("rejected-lines", "input", "path", "--year")
def _write_rejected_lines(spark, args):
    """Replace a table with the lines rejected by the CSV report."""
    line_audits.write_rejected_lines(
        read_lines(spark, args.input), args.path, args.year
    )


@_register_command("key-report", "data_dir", "output")
def _write_key_report(spark, args):
    """Write the mean for each key in the keyed_delays dataset, rounded to two decimal places."""
    keyed_values.write_key_report(
        read_dataset(spark, args.data_dir, "keyed_delays"), args.output
    )


@_register_command("restate", "data_dir", "folder", "output", "--year")
def _restate(spark, args):
    """Apply correction_lines to a saved summary of stored_flights, and write the original and restated metrics."""
    stored_df = read_dataset(spark, args.data_dir, "stored_flights")
    summary = restatement.RestatedSummary(
        spark, f"{args.folder}/{args.year}", args.year
    )
    if not summary.months.exists():
        summary.create(stored_df)
    summary.refresh(stored_df, read_dataset(spark, args.data_dir, "correction_lines"))
    _write_parquet(summary.figures(), args.output)


@_register_command("version-history", "data_dir", "path")
def _write_version_history(spark, args):
    """Replace a table with the row version history from applying correction_lines to stored_flights."""
    stored_df, corrections_df = (
        read_dataset(spark, args.data_dir, name)
        for name in ("stored_flights", "correction_lines")
    )
    amendments.write_version_history(stored_df, corrections_df, args.path)


@_register_command("rule-violations", "data_dir", "path")
def _write_rule_violations(spark, args):
    """Replace a table with the data quality rule violations in flight_records."""
    record_audits.write_rule_violations(
        read_dataset(spark, args.data_dir, "flight_records"), args.path
    )


@_register_command("aircraft-sketches", "data_dir", "path")
def _write_aircraft_sketches(spark, args):
    """Replace a table with mergeable sketches of departing aircraft by airport and month."""
    sketches.write_aircraft_sketches(
        read_dataset(spark, args.data_dir, "flight_records"), args.path
    )


@_register_command("predict", "target", "data_dir", "model", "output", "--first-day")
def _predict(spark, args):
    """Train and save a model on the earlier flight_records, and write its predictions for the later ones."""
    records_df = read_dataset(spark, args.data_dir, "flight_records")
    _write_parquet(
        PREDICTIONS[args.target](records_df, args.model, args.first_day), args.output
    )


@_register_command("current-folders", "path")
def _print_current_folders(spark, args):
    """Print the folders of a table's current version."""
    print(*tables.current_folders(spark, args.path), sep="\n")


@_register_command("superseded-folders", "path")
def _print_superseded_folders(spark, args):
    """Print the folders of a table's earlier versions, which may be expired."""
    print(*tables.superseded_folders(spark, args.path), sep="\n")


@_register_command("import-lines", "input", "data_dir")
def _import_lines(spark, args):
    """Import CSV files as the flight_lines dataset so they can be queried."""
    _write_parquet(
        read_lines(spark, args.input), f"{args.data_dir}/flight_lines.parquet"
    )


@_register_command("query", "query", "data_dir", "output")
def _run_query(spark, args):
    """Run a query on a data folder and write its result as Parquet."""
    _write_parquet(QUERIES[args.query](spark, args.data_dir), args.output)


@_register_command("stream-lines", "line_job", "input", "folder", "--every")
def _stream_lines(spark, args):
    """Run a streaming job on CSV files as they arrive in a folder."""
    LINE_STREAMS[args.line_job](spark, args.folder).run(
        stream_lines(spark, args.input), args.every
    )


@_register_command("stream-records", "record_job", "data_dir", "folder", "--every")
def _stream_records(spark, args):
    """Run a streaming job on files as they are added to the flight_records dataset."""
    stream_df = stream_dataset(spark, args.data_dir, "flight_records")
    RECORD_STREAMS[args.record_job](spark, args.folder).run(stream_df, args.every)


@_register_command("stream-corrections", "data_dir", "--table", "--every")
def _stream_corrections(spark, args):
    """Merge files into the keyed table as they are added to the correction_lines dataset."""
    stream_df = stream_dataset(spark, args.data_dir, "correction_lines")
    LiveCorrections(spark, _get_existing_table(spark, args).path).run(
        stream_df, args.every
    )


@_register_command("stream-result", "job", "folder", "output")
def _export_stream_result(spark, args):
    """Write a streaming job's current result as Parquet."""
    _write_parquet(
        {**LINE_STREAMS, **RECORD_STREAMS}[args.job](spark, args.folder).result(),
        args.output,
    )


def _get_or_create_session(command: str) -> SparkSession:
    return SparkSession.getActiveSession() or apply_default_settings(
        build_session(f"onblocks {command}"), STREAM_SETTINGS
    )


def _get_table(spark: SparkSession, args: argparse.Namespace) -> KeyedTable:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not args.table and warehouse_dir.startswith("file:") and not is_local(spark):
        raise BadInputError(
            f"give --table, as executors may not share the warehouse at {warehouse_dir}"
        )
    return KeyedTable(spark, args.table or f"{warehouse_dir}/{DEFAULT_TABLE}")


def _get_existing_table(spark: SparkSession, args: argparse.Namespace) -> KeyedTable:
    table = _get_table(spark, args)
    if not table.exists():
        raise BadInputError(f"there is no table at {table.path}")
    return table


def _write_parquet(df: DataFrame, output_path: str) -> None:
    df.write.mode("errorifexists").parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="onblocks", description="Airline on-time analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="Print the name and purpose of every query.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    try:
        args = _build_parser().parse_args(argv)
    except SystemExit as exc:
        return 1 if exc.code else 0

    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return 0

    handler, _ = _COMMANDS[args.command]
    try:
        spark = _get_or_create_session(args.command)
        if "output" in args:
            require_new_folder(spark, args.output)
        handler(spark, args)
    except (JobError, PySparkException, Py4JError) as error:
        print(f"onblocks {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
