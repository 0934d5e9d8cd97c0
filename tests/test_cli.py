"""End-to-end CLI tests. Input lines are synthetic, and some are deliberately malformed."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import onblocks
from onblocks.catalog import QUERIES, get_reference_sql
from onblocks.cli import main
from onblocks.sources.tables import current_folders
from tests.compare import assert_matches_sql
from tests.made_up import (
    HEADER,
    RECEIVED_AT,
    make_line,
    make_record_rows,
    make_stored_row,
    write_datasets,
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def inbox(tmp_path):
    """Input directory with two synthetic flights sharing a row key, so the CSV report shows 15 and the table report 0."""
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        "\n".join([HEADER, make_line(arr_delay_minutes=30), make_line(flight_num=2)])
    )
    return tmp_path / "inbox"


def read_output_text(output_dir: Path) -> str:
    return "".join(file.read_text() for file in sorted(output_dir.glob("part-*")))


def test_csv_report_runs_as_subprocess(inbox, tmp_path):
    command = [
        sys.executable,
        "-m",
        "onblocks",
        "csv-report",
        str(inbox / "a.csv"),
        str(tmp_path / "out"),
    ]
    subprocess.run(
        command,
        cwd=Path(onblocks.__file__).parents[1],
        check=True,
        timeout=300,
        capture_output=True,
    )
    assert (
        read_output_text(tmp_path / "out")
        == "AA\t[15, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]\n"
    )


def test_startup_config_overrides_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_load_then_report_and_scan(spark, run, inbox, tmp_path):
    table_args = ("--table", tmp_path / "table")
    assert run("load", inbox, "--strict", *table_args) == 0
    assert run("table-report", tmp_path / "first", *table_args) == 0
    assert run("load-and-report", inbox, tmp_path / "second", *table_args) == 0
    assert read_output_text(tmp_path / "first") == read_output_text(tmp_path / "second")
    assert read_output_text(tmp_path / "first").startswith("AA\t(1, 0), (2, 0)")

    assert run("scan", "AA_2007", "AA_2008", tmp_path / "scan", *table_args) == 0
    assert spark.read.parquet(str(tmp_path / "scan")).first().flight_num == "2"


def test_failures_return_exit_code_one(run, inbox, tmp_path, capsys):
    table_args = ("--table", tmp_path / "table")
    (inbox / "b.csv").write_text(f"{HEADER}\ncut,off")
    assert run("load", inbox, "--strict", *table_args) == 1
    assert "b.csv, line 2: 'cut,off'" in capsys.readouterr().err
    assert run("load", tmp_path / "nowhere", *table_args) == 1
    assert run("table-report", tmp_path / "out", *table_args) == 1
    assert run("csv-report", inbox, inbox) == 1
    assert run("csv-report", inbox) == 1
    assert not (tmp_path / "table").exists()


def test_updated_table_compacts_to_plain_parquet(spark, run, inbox, tmp_path, capsys):
    table_args = ("--table", tmp_path / "table")
    correction = {
        "correction_id": 1,
        "received_at": RECEIVED_AT,
        "raw_line": make_line(flight_month=3),
    }
    data_dir = write_datasets(
        tmp_path,
        stored_flights=[make_stored_row(carrier="OLD")],
        correction_lines=[correction],
    )
    for command in (
        ["restore", data_dir],
        ["correct", data_dir],
        ["stream-corrections", data_dir],
    ):
        assert run(*command, *table_args) == 0
    for command in (["reload-month", inbox, 2007, 1], ["load-new", inbox], ["compact"]):
        assert run(*command, *table_args) == 0

    capsys.readouterr()
    assert run("current-folders", tmp_path / "table") == 0
    (snapshot_dir,) = capsys.readouterr().out.split()
    assert sorted(
        row.row_key[:9] for row in spark.read.parquet(snapshot_dir).collect()
    ) == ["AA_2007_1", "AA_2007_3"]


@pytest.mark.parametrize(
    ("command", "rows"),
    [("load-flights", 2), ("load-typed", 2), ("summarise", 1), ("rejected-lines", 1)],
)
def test_rerun_replaces_table_built_from_csv_files(
    spark, run, inbox, tmp_path, capsys, command, rows
):
    assert [run(command, inbox, tmp_path / "table") for _ in range(2)] == [0, 0]
    assert [
        run(list_command, tmp_path / "table")
        for list_command in ("current-folders", "superseded-folders")
    ] == [0, 0]
    current, superseded = capsys.readouterr().out.split()
    assert spark.read.parquet(current).count() == rows
    assert superseded < current


@pytest.mark.parametrize("command", ["csv-report", "load-typed", "rejected-lines"])
def test_empty_directory_is_valid_input(run, tmp_path, command):
    (tmp_path / "empty").mkdir()
    assert run(command, tmp_path / "empty", tmp_path / "out") == 0


@pytest.mark.parametrize(
    "command", ["version-history", "rule-violations", "aircraft-sketches"]
)
def test_builds_table_from_data_dir(spark, run, awkward_dir, tmp_path, command):
    assert run(command, awkward_dir, tmp_path) == 0
    assert not spark.read.parquet(*current_folders(spark, str(tmp_path))).isEmpty()


def test_writes_results_from_data_dir(spark, run, awkward_dir, tmp_path):
    assert run("key-report", awkward_dir, tmp_path / "keys") == 0
    assert "Q0_2007_04\t(1, 0), (2, 0), (3, 0), (4, " in read_output_text(
        tmp_path / "keys"
    )

    for name in ("first", "again"):
        assert run("restate", awkward_dir, tmp_path / "summary", tmp_path / name) == 0
    restated_df = spark.read.parquet(str(tmp_path / "again"))
    assert_matches_sql(
        restated_df,
        get_reference_sql(QUERIES["refresh_report_after_corrections"]),
        awkward_dir,
    )

    paths = (awkward_dir, tmp_path / "model", tmp_path / "scores")
    assert run("predict", "arrival-delay", *paths, "--first-day", "2008-01-02") == 0
    assert not spark.read.parquet(str(tmp_path / "scores")).isEmpty()


def test_queries_run_on_imported_files(spark, run, inbox, tmp_path, capsys):
    assert run("import-lines", inbox, tmp_path / "data") == 0
    assert run("query", "delivery_manifest", tmp_path / "data", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).first().data_lines == 2
    assert run("queries") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)


@pytest.mark.parametrize(("job", "rows"), [("delay-report", 2), ("distinct-lines", 3)])
def test_line_stream_ingests_new_csv_files(spark, run, inbox, tmp_path, job, rows):
    assert run("stream-lines", job, inbox, tmp_path / "job") == 0
    (inbox / "b.csv").write_text(
        "\n".join(["junk", make_line(flight_num=2), make_line(flight_month=2)])
    )
    # Simulate a file moved into the directory with an old modification time.
    os.utime(inbox / "b.csv", (10**9, 10**9))
    assert run("stream-lines", job, inbox, tmp_path / "job") == 0
    assert run("stream-result", job, tmp_path / "job", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows


def test_record_stream_produces_aircraft_status(spark, run, tmp_path):
    data_dir = write_datasets(tmp_path, flight_records=make_record_rows([{}]))
    assert run("stream-records", "aircraft-status", data_dir, tmp_path / "job") == 0
    assert (
        run("stream-result", "aircraft-status", tmp_path / "job", tmp_path / "out") == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().last_airport == "LAX"
