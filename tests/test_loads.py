"""Table load and update tests. Input lines are synthetic, and some are deliberately malformed."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from onblocks import folders
from onblocks.cli import main
from onblocks.plans.loads import amendments, deliveries, full, key_ranges
from onblocks.sources.datasets import read_dataset
from onblocks.sources.keyed_table import KeyedTable, restore_keyed_table
from onblocks.sources.loaded_tables import FlightTable, TypedTable
from onblocks.sources.tables import current_folders
from tests.compare import collect_sorted_rows
from tests.made_up import (
    HEADER,
    make_corrections_df,
    make_df,
    make_line,
    make_lines_df,
    make_stored_row,
)


@pytest.fixture
def table(spark, tmp_path):
    """Keyed table seeded with two synthetic flights from an earlier delivery."""
    rows = [
        make_stored_row(arr_delay_minutes=1),
        make_stored_row(carrier="OLD", flight_month=2, arr_delay_minutes=2),
    ]
    return restore_keyed_table(
        make_df(spark, "stored_flights", rows), str(tmp_path / "table")
    )


def collect_delays(table) -> list[tuple]:
    return collect_sorted_rows(
        table.read().select("carrier", "flight_month", "arr_delay_minutes")
    )


def test_full_load_replaces_table_and_quarantines_short_lines(spark, table):
    lines_df = make_lines_df(
        spark,
        [
            HEADER,
            make_line(arr_delay_minutes=5),
            "",
            make_line(arr_delay_minutes=6, flight_num=2),
            "a,b",
        ],
    )
    for _ in range(2):
        full.load_keyed(lines_df, table)
        assert collect_delays(table) == [("AA", "1", "6")]
    assert collect_sorted_rows(table.quarantine().select("line_id", "raw_line")) == [
        (3, ""),
        (5, "a,b"),
    ]


@pytest.mark.parametrize(
    ("load", "table_class"),
    [
        (full.load_keyed, KeyedTable),
        (full.load_per_flight, FlightTable),
        (full.load_typed, TypedTable),
    ],
)
def test_short_lines_do_not_overwrite_flights_or_each_other(
    spark, tmp_path, load, table_class
):
    table = table_class(spark, str(tmp_path))
    assert collect_sorted_rows(
        load(
            make_lines_df(spark, [make_line(), make_line(41), make_line(41)]), table
        ).select("line_id")
    ) == [(1,)]
    assert collect_sorted_rows(table.quarantine()) == [
        (2, "a.csv", make_line(41)),
        (3, "a.csv", make_line(41)),
    ]


def test_corrections_and_compaction_preserve_quarantine(spark, table):
    full.load_keyed(make_lines_df(spark, [make_line(41)]), table)
    amendments.apply_corrections(make_corrections_df(spark, {1: make_line()}), table)
    table.compact()
    assert (collect_delays(table), table.quarantine().count()) == (
        [("AA", "1", "0.00")],
        1,
    )


def test_load_supports_custom_key_columns(spark, table):
    loaded_df = full.load_keyed(
        make_lines_df(spark, [make_line(), make_line(flight_num=2)]),
        table,
        ["carrier", "flight_num"],
    )
    assert collect_sorted_rows(loaded_df.select("row_key")) == [("AA_1",), ("AA_2",)]


@pytest.mark.parametrize("written_by", ["load", "restore", "compaction"])
def test_files_are_range_partitioned_with_disjoint_sorted_keys(
    spark, settings, sample_dir, awkward_dir, table, written_by
):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        if written_by == "load":
            full.load_keyed(read_dataset(spark, sample_dir, "flight_lines"), table)
        elif written_by == "restore":
            restore_keyed_table(
                read_dataset(spark, awkward_dir, "stored_flights"), table.path
            )
        else:
            amendments.apply_corrections(
                read_dataset(spark, sample_dir, "correction_lines"), table
            )
            table.compact()
    (snapshot_dir,) = current_folders(spark, table.path)
    files = sorted(Path(snapshot_dir).glob("section=rows/key_range=*/*.parquet"))
    keys_per_file = [
        pq.ParquetFile(file).read(["row_key"])["row_key"].to_pylist() for file in files
    ]

    assert len(files) > 5
    assert sum(keys_per_file, []) == sorted(set(sum(keys_per_file, [])))
    for file, file_keys in zip(files, keys_per_file, strict=True):
        assert {
            f"key_range={sum(key >= point for point in 'EINT')}" for key in file_keys
        } == {file.parent.name}


def test_strict_load_reports_short_line_and_leaves_table_unchanged(spark, table):
    before = collect_delays(table)
    with pytest.raises(
        full.ShortLineError, match="line_id 2 in a.csv, line 2: '2007,1,3'"
    ):
        full.load_keyed_strictly(
            make_lines_df(spark, [make_line(), "2007,1,3", ""]), table
        )
    assert collect_delays(table) == before

    assert full.load_keyed_strictly(make_lines_df(spark, [HEADER]), table) == (
        1,
        0,
        None,
    )
    assert collect_delays(table) == []


def test_failed_load_leaves_table_unchanged_and_writes_no_report(
    spark, awkward_dir, table, tmp_path
):
    before = collect_delays(table)
    failing_col = when(
        col("file_name") == "a.csv", raise_error("made-up fault")
    ).otherwise(col("raw_line"))
    lines_df = read_dataset(spark, awkward_dir, "flight_lines").withColumn(
        "raw_line", failing_col
    )
    with pytest.raises(PySparkException, match="made-up fault"):
        full.load_and_report(lines_df, table, str(tmp_path / "report"))
    assert collect_delays(table) == before
    assert not (tmp_path / "report").exists()


@pytest.fixture
def stop_after_markers(monkeypatch):
    """Provide a context manager that interrupts a job right after it writes the given number of commit markers."""

    @contextmanager
    def interrupt_after(marker_count: int):
        original_create_marker = folders.create_marker
        marker_paths = []

        def commit_and_interrupt(session, path):
            original_create_marker(session, path)
            marker_paths.append(path)
            if len(marker_paths) == marker_count:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(folders, "create_marker", commit_and_interrupt)
            yield

    return interrupt_after


@pytest.mark.parametrize(("markers", "left"), [(1, [3, 1, 0]), (2, [2, 0, 0])])
def test_interruption_between_ledger_and_table_commits_causes_no_loss_or_duplicates(
    spark, awkward_dir, tmp_path, stop_after_markers, markers, left
):
    lines_df = read_dataset(spark, awkward_dir, "flight_lines")
    baseline, resumed = (
        KeyedTable(spark, str(tmp_path / name)) for name in ("whole", "resumed")
    )
    assert deliveries.load_pending_lines(lines_df, baseline) == 5

    assert (
        deliveries.load_pending_lines(
            lines_df.where(col("file_name") == "damaged.csv"), resumed
        )
        == 1
    )
    with stop_after_markers(markers):
        deliveries.load_pending_lines(lines_df, resumed, max_files=2)
    assert [
        deliveries.load_pending_lines(lines_df, resumed, max_files=3) for _ in range(3)
    ] == left

    assert collect_sorted_rows(resumed.read()) == collect_sorted_rows(baseline.read())
    assert collect_sorted_rows(
        deliveries.get_file_load_status(resumed)
    ) == collect_sorted_rows(deliveries.get_file_load_status(baseline))


def test_later_delivery_takes_precedence_regardless_of_file_name(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table = KeyedTable(spark, str(tmp_path / "table"))
    input_dir.mkdir()
    (input_dir / "m.csv").write_text(
        make_line(arr_delay_minutes=1) + "\n" + make_line(flight_month=2)
    )
    assert deliveries.load_pending_files(str(input_dir), table) == 1
    (input_dir / "a.csv").write_text(make_line(arr_delay_minutes=2))
    (input_dir / "z.csv").write_text(HEADER)
    assert [deliveries.load_pending_files(str(input_dir), table) for _ in range(2)] == [
        2,
        0,
    ]

    assert collect_delays(table) == [("AA", "1", "2"), ("AA", "2", "0.00")]
    assert [
        row[1:] for row in collect_sorted_rows(deliveries.get_file_load_status(table))
    ] == [(1, 1, 1, 1), (2, 2, 1, 1), (1, 0, 0, 1)]


def test_files_are_merged_again_after_full_load_and_take_precedence(
    spark, table, tmp_path
):
    (tmp_path / "new.csv").write_text(make_line(arr_delay_minutes=8))
    assert deliveries.load_pending_files(str(tmp_path / "new.csv"), table) == 1
    full.load_keyed(
        make_lines_df(spark, [make_line(arr_delay_minutes=3)], first_id=2**50), table
    )
    assert deliveries.load_pending_files(str(tmp_path / "new.csv"), table) == 1
    assert collect_delays(table) == [("AA", "1", "8")]


def test_incremental_load_after_full_load_preserves_corrections(
    spark, tmp_path, capsys
):
    input_dir = tmp_path / "inbox"
    table = KeyedTable(spark, str(tmp_path / "table"))
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(make_line(arr_delay_minutes=5))
    assert main(["load", str(input_dir), "--table", table.path]) == 0
    amendments.apply_corrections(
        make_corrections_df(spark, {1: make_line(arr_delay_minutes=99)}), table
    )
    table.compact()
    assert main(["load-new", str(input_dir), "--table", table.path]) == 0
    assert capsys.readouterr().out == "0 files committed\n"
    assert collect_delays(table) == [("AA", "1", "99")]


@pytest.mark.parametrize(
    ("markers", "file_name", "rejected"), [(1, "old.csv", 1), (2, "new.csv", 0)]
)
def test_full_load_atomically_replaces_rows_ledger_and_rejected_corrections(
    spark, table, stop_after_markers, markers, file_name, rejected
):
    full.load_keyed(make_lines_df(spark, [make_line()], "old.csv"), table)
    amendments.apply_corrections(make_corrections_df(spark, {1: "cut"}), table)
    with stop_after_markers(markers):
        full.load_keyed(make_lines_df(spark, [make_line()], "new.csv"), table)
    for component in (table, table.ledger):
        assert collect_sorted_rows(component.read().select("file_name")) == [
            (file_name,)
        ]
    assert table.rejected_corrections.read().count() == rejected


def test_older_correction_does_not_overwrite_newer(spark, table):
    newer_df = make_corrections_df(spark, {8: make_line(arr_delay_minutes=8), 9: "cut"})
    older_df = make_corrections_df(
        spark, {3: make_line(arr_delay_minutes=3), 4: make_line(carrier="NEW")}
    )
    for corrections_df in (newer_df, older_df, newer_df):
        amendments.apply_corrections(corrections_df, table)

    assert collect_delays(table) == [
        ("AA", "1", "8"),
        ("NEW", "1", "0.00"),
        ("OLD", "2", "2"),
    ]
    assert collect_sorted_rows(
        table.rejected_corrections.read().drop("received_at")
    ) == [(9, "cut")]


def test_redelivered_correction_is_not_rewritten(spark, table):
    for _ in range(2):
        amendments.apply_corrections(
            make_corrections_df(spark, {1: make_line()}), table
        )
    assert [
        spark.read.parquet(folder).count()
        for folder in current_folders(spark, table.path)
    ] == [2, 1, 0]


def test_reload_month_preserves_other_months(spark, table):
    lines_df = make_lines_df(
        spark,
        [
            make_line(arr_delay_minutes=9),
            make_line(flight_month=2),
            make_line(flight_month="02"),
        ],
    )
    for _ in range(2):
        amendments.reload_month(lines_df, table, "2007", "2")
        assert collect_delays(table) == [("AA", "1", "1"), ("AA", "2", "0.00")]


def test_history_drops_consecutive_duplicates_but_keeps_reverts(spark, table, tmp_path):
    stored = make_line(arr_delay_minutes=1)
    changed = make_line(arr_delay_minutes=7)
    corrections_df = make_corrections_df(
        spark, {1: stored, 2: changed, 3: changed, 4: stored}
    )
    for _ in range(2):
        history_df = amendments.write_version_history(
            table.read(), corrections_df, str(tmp_path / "history")
        )
    assert collect_sorted_rows(history_df.drop("row_key", "received_at")) == [
        (1, stored, None, 2),
        (2, changed, 2, 4),
        (3, stored, 4, None),
    ]


def test_key_range_scan_includes_start_and_excludes_stop(table):
    start_key, stop_key = (
        key for (key,) in collect_sorted_rows(table.read().select("row_key"))
    )
    assert collect_sorted_rows(
        key_ranges.flights_in_key_range(table.read(), start_key, stop_key)
    ) == [(start_key, "2007-01-01", "1", "ORD", "LAX", "0.00", 1.0)]


@pytest.mark.parametrize("total", [1, 3, 1001, 300_000])
def test_split_points_are_keys_near_quintiles(spark, total):
    # A third of the keys share a long prefix.
    stored_df = spark.range(total).selectExpr(
        "concat(if(id % 3 = 0, 'Q0_2007_12_2007-12-', 'é'), id) AS row_key"
    )
    keys = [key for (key,) in collect_sorted_rows(stored_df)]
    splits = collect_sorted_rows(key_ranges.compute_split_points(stored_df))

    assert [row[0] for row in splits] == [1, 2, 3, 4]
    for split_no, key, rows_below, total_rows in splits:
        assert (keys[rows_below], total_rows) == (key, total)
        assert abs(rows_below - split_no * total / 5) <= 0.01 * total + 1
