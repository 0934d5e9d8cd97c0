import random
from datetime import datetime, time, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from onblocks import folders
from onblocks.catalog import get_reference_sql
from onblocks.session import STREAM_SETTINGS
from onblocks.sources.datasets import read_dataset, stream_dataset
from onblocks.sources.keyed_table import restore_keyed_table
from onblocks.streaming import queries
from onblocks.streaming.aircraft import AircraftStatus
from onblocks.streaming.bursts import DelayBursts
from onblocks.streaming.figures import AirportWindows, CorrectedMonthlyDelay, DailyClose
from onblocks.streaming.job import build_date_pruning_filter
from onblocks.streaming.lines import DistinctLines, LiveCorrections, LiveDelayReport
from onblocks.streaming.onward import OnwardConnections
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import make_record_rows, write_datasets

DISTINCT_LINES_SQL = get_reference_sql(
    queries.stream_distinct_lines, "distinct_data_lines"
)


@pytest.fixture
def rough_ride(spark, awkward, tmp_path, monkeypatch):
    """Run a job on a randomly ordered dataset in four batches, with restarts and an optional crash right after a write."""

    def run_with_restarts(job, dataset: str, crash_after_writes: int | None):
        rows = random.Random(crash_after_writes).sample(
            awkward[dataset], len(awkward[dataset])
        )
        original_create_marker = folders.create_marker
        committed_paths = []

        def write_batches_and_run(*batch_ids: int):
            for batch_id in batch_ids:
                write_datasets(
                    tmp_path / "feed",
                    f"part-{batch_id}",
                    **{dataset: rows[batch_id::4]},
                )
            return job.run(
                stream_dataset(spark, str(tmp_path / "feed"), dataset, batch_bytes=1)
            )

        def commit_and_crash(session, path):
            original_create_marker(session, path)
            committed_paths.append(path)
            if len(committed_paths) == crash_after_writes:
                raise InterruptedError("made-up crash")

        write_batches_and_run(0)
        if crash_after_writes:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(folders, "create_marker", commit_and_crash)
                write_batches_and_run(1)
        else:
            write_batches_and_run(1)
        return write_batches_and_run(2, 3)

    return run_with_restarts


@pytest.fixture
def step_by_step(spark, tmp_path):
    """Add one file of synthetic records to the source, run the job and return its result rows."""
    written_records = []

    def run_next_batch(job_class, *records):
        rows = make_record_rows([*written_records, *records])[len(written_records) :]
        data_dir = write_datasets(
            tmp_path / "feed", f"part-{len(written_records)}", flight_records=rows
        )
        written_records.extend(records)
        return collect_sorted_rows(
            job_class(spark, str(tmp_path / "job")).run(
                stream_dataset(spark, data_dir, "flight_records")
            )
        )

    return run_next_batch


@pytest.mark.parametrize(
    ("job_class", "dataset", "query", "crash_after_writes"),
    [
        (LiveDelayReport, "flight_lines", queries.stream_delay_report, 1),
        (AirportWindows, "flight_records", queries.stream_airport_delay_windows, 1),
        (DelayBursts, "flight_records", queries.stream_delay_bursts, 1),
        (
            CorrectedMonthlyDelay,
            "flight_records",
            queries.stream_corrected_monthly_delay,
            1,
        ),
        (
            CorrectedMonthlyDelay,
            "flight_records",
            queries.stream_corrected_monthly_delay,
            2,
        ),
        (OnwardConnections, "flight_records", queries.stream_onward_connection, 1),
        (OnwardConnections, "flight_records", queries.stream_onward_connection, 2),
        (AircraftStatus, "flight_records", queries.stream_aircraft_status, 1),
        (AircraftStatus, "flight_records", queries.stream_aircraft_status, 2),
    ],
)
def test_result_matches_sql_after_out_of_order_input_and_crash(
    spark,
    rough_ride,
    awkward_dir,
    tmp_path,
    job_class,
    dataset,
    query,
    crash_after_writes,
):
    result = rough_ride(
        job_class(spark, str(tmp_path / "job")), dataset, crash_after_writes
    )
    assert_matches_sql(result, get_reference_sql(query), awkward_dir)


def test_upserts_match_sql_after_out_of_order_input_and_crash(
    spark, rough_ride, awkward_dir, tmp_path
):
    stored_df = read_dataset(spark, awkward_dir, "stored_flights")
    job = LiveCorrections(
        spark, restore_keyed_table(stored_df, str(tmp_path / "table")).path
    )
    rough_ride(job, "correction_lines", 2)
    assert_matches_sql(
        job.changes_since(stored_df),
        get_reference_sql(queries.stream_keyed_upsert),
        awkward_dir,
    )


def test_overdue_records_are_quarantined_exactly_once(
    spark, rough_ride, awkward, awkward_dir, tmp_path
):
    job = DailyClose(spark, str(tmp_path / "job"))
    assert_matches_sql(
        rough_ride(job, "flight_records", 1),
        get_reference_sql(queries.stream_daily_close),
        awkward_dir,
    )

    overdue_ids = [
        (row["record_id"],)
        for row in awkward["flight_records"]
        if row.get("cancelled") == "0.00"
        and {"carrier", "flight_date", "arr_delay_minutes"} <= row.keys()
        if row["received_at"]
        >= datetime.combine(row["flight_date"], time(), timezone.utc)
        + timedelta(hours=72)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(job.overdue_folder).select("record_id")
    ) == sorted(overdue_ids)


def test_state_on_disk_survives_restarts(
    spark, settings, rough_ride, awkward_dir, tmp_path
):
    with settings({**STREAM_SETTINGS, "spark.sql.shuffle.partitions": "5"}):
        result = rough_ride(
            LiveDelayReport(spark, str(tmp_path / "job")), "flight_lines", 0
        )
    assert_matches_sql(
        result, get_reference_sql(queries.stream_delay_report), awkward_dir
    )
    assert list((tmp_path / "job").rglob("*.changelog"))


def test_lines_are_deduplicated_across_restarts_and_crash(
    spark, rough_ride, awkward, awkward_dir, tmp_path
):
    result = rough_ride(DistinctLines(spark, str(tmp_path / "job")), "flight_lines", 1)
    assert not list((tmp_path / "job").rglob("state"))
    assert_matches_sql(result.drop("line_id"), DISTINCT_LINES_SQL, awkward_dir)
    input_lines = {(row["line_id"], row["raw_line"]) for row in awkward["flight_lines"]}
    assert set(collect_sorted_rows(result.select("line_id", "raw_line"))) <= input_lines


def test_distinct_lines_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.stream_distinct_lines(spark, sample_dir).drop("line_id"),
        DISTINCT_LINES_SQL,
        sample_dir,
    )


def test_small_state_job_caps_state_stores_without_changing_session_conf(
    spark, settings, awkward_dir, tmp_path
):
    class ConfCheckingReport(LiveDelayReport):
        def writers(self, stream_df):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
            assert (
                stream_df.sparkSession.conf.get("spark.sql.session.timeZone")
                == "Asia/Tokyo"
            )
            return super().writers(stream_df)

    with settings(
        {
            "spark.sql.shuffle.partitions": "5000",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    ):
        (query,) = ConfCheckingReport(spark, str(tmp_path)).start(
            stream_dataset(spark, awkward_dir, "flight_lines")
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
        query.awaitTermination()
    assert (
        query.lastProgress["stateOperators"][0]["numShufflePartitions"]
        == LiveDelayReport.max_state_stores
    )


def test_date_filter_prunes_gaps_in_batch_spanning_many_months(spark):
    months = spark.range(600).selectExpr(
        "id", "add_months(DATE '2000-01-15', int(id)) AS flight_date"
    )
    batch = months.where("id < 60 OR id >= 540 OR id = 300")
    assert collect_sorted_rows(
        months.where(build_date_pruning_filter(batch))
    ) == collect_sorted_rows(batch)


def test_running_job_processes_new_files_on_arrival(spark, tmp_path):
    job = DailyClose(spark, str(tmp_path / "job"))
    data_dir = write_datasets(tmp_path / "feed")
    active_queries = job.start(
        stream_dataset(spark, data_dir, "flight_records"), every="100 milliseconds"
    )
    try:
        for file_count in (1, 2):
            write_datasets(tmp_path / "staged", flight_records=make_record_rows([{}]))
            staged_file = (
                tmp_path / "staged" / "flight_records.parquet" / "part.parquet"
            )
            staged_file.rename(
                tmp_path
                / "feed"
                / "flight_records.parquet"
                / f"part-{file_count}.parquet"
            )
            for query in active_queries:
                query.processAllAvailable()
            assert job.result().first().overdue_flights == file_count
    finally:
        for query in active_queries:
            query.stop()


def test_out_of_order_record_merges_two_bursts(step_by_step):
    def make_delayed_flight(dep_time):
        return {"crs_dep_time": dep_time, "dep_delay": 20}

    assert [
        row[3]
        for row in step_by_step(
            DelayBursts,
            make_delayed_flight("0800"),
            make_delayed_flight("1000"),
            make_delayed_flight("1101"),
        )
    ] == [1, 1, 1]
    assert [
        row[3] for row in step_by_step(DelayBursts, make_delayed_flight("0900"))
    ] == [3, 1]


def test_cancelling_only_flight_removes_monthly_aggregate(step_by_step):
    assert step_by_step(CorrectedMonthlyDelay, {"arr_delay_minutes": 9}) == [
        ("AA", 2007, 7, 1, 9, 9.0)
    ]
    assert step_by_step(CorrectedMonthlyDelay, {"cancelled": "1.00"}) == []


def test_earlier_onward_flight_replaces_existing_match(step_by_step):
    def make_onward_flight(dep_time):
        return {"origin": "LAX", "dest": "JFK", "dep_time": dep_time}

    assert step_by_step(
        OnwardConnections, {"arr_time": "1000"}, make_onward_flight("1000")
    )[0][3:] == (None, None, None)
    assert step_by_step(OnwardConnections, make_onward_flight("1800"))[0][3:] == (
        3,
        480,
        0,
    )
    assert step_by_step(
        OnwardConnections, make_onward_flight("1001"), make_onward_flight("1001")
    )[0][3:] == (4, 1, 0)


def test_out_of_order_on_time_leg_shortens_delay_streak_but_keeps_aircraft_position(
    step_by_step,
):
    delayed_legs = [
        {"crs_dep_time": dep_time, "arr_delay_minutes": 15}
        for dep_time in ("0600", "1200", "1800")
    ]
    assert step_by_step(AircraftStatus, *delayed_legs) == [("T1", 3, 3, "LAX", 15, 3)]
    assert step_by_step(AircraftStatus, {"crs_dep_time": "0900", "dest": "DEN"}) == [
        ("T1", 4, 3, "LAX", 15, 2)
    ]
