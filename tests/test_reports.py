"""Test the reports and their output files. The lines defined here are synthetic, and some are deliberately malformed."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, when

from onblocks.errors import JobError, OutputExistsError
from onblocks.operators.keyed_rows import deduplicate_by_row_key
from onblocks.plans.quality import line_audits
from onblocks.plans.reports import keyed_values, monthly_delay
from onblocks.plans.reports.restatement import RestatedSummary
from onblocks.plans.stages import queries as stages
from onblocks.sources.datasets import read_dataset
from tests.compare import collect_sorted_rows
from tests.made_up import (
    HEADER,
    make_corrections_df,
    make_df,
    make_line,
    make_lines_df,
    make_stored_row,
)

# Synthetic flights for which the two rounding modes differ and a cancellation overwrites a flight during deduplication.
VALID_LINES = [
    make_line(flight_date="2007-01-01", arr_delay_minutes="10.00"),
    make_line(flight_date="2007-01-02", arr_delay_minutes="10.00"),
    make_line(42, flight_date="2007-01-03", arr_delay_minutes="11.00"),
    make_line(flight_month=2, flight_date="2007-02-01", arr_delay_minutes="2.00"),
    make_line(flight_month="02", flight_date="2007-02-02", arr_delay_minutes="3.00"),
    make_line(flight_month=10, flight_date="2007-10-01", arr_delay_minutes="-2.00"),
    make_line(flight_month=10, flight_date="2007-10-02", arr_delay_minutes="-3.00"),
    make_line(carrier="MQ", flight_month=3, arr_delay_minutes="40.00"),
    make_line(carrier="UA", flight_month=12, origin="", arr_delay_minutes="7.00"),
]
SKIPPED_LINES = {
    "cancelled": make_line(
        carrier="MQ", flight_month=3, arr_delay_minutes="", cancelled="1.00"
    ),
    "short": make_line(41),
    "header": HEADER,
    "bad_year": make_line(carrier="UA", flight_year="2007.0"),
    "other_year": make_line(carrier="UA", flight_year=2008),
    "bad_month": make_line(carrier="UA", flight_month=0),
    "bad_flag": make_line(carrier="UA", flight_month=4, cancelled="0"),
    "missing_field": make_line(carrier="UA", flight_month=5, dest=""),
    "bad_delay": make_line(carrier="UA", flight_month=6, arr_delay_minutes="NaN"),
}


@pytest.fixture
def lines(spark):
    return make_lines_df(spark, [*VALID_LINES, *SKIPPED_LINES.values()])


def format_month_pairs(values_by_month: dict) -> str:
    return ", ".join(
        f"({month}, {values_by_month.get(month, 0)})" for month in range(1, 13)
    )


def read_part_files(output_dir: Path) -> list[list[str]]:
    return [
        file.read_text().splitlines()
        for file in sorted(output_dir.glob("part-*"))
        if file.stat().st_size
    ]


def test_csv_report_rounds_up_and_lists_year_to_date_months(lines):
    assert collect_sorted_rows(monthly_delay.build_csv_report(lines)) == [
        ("AA", 1, 11, "[11, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]"),
        ("AA", 2, 3, "[11, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]"),
        ("AA", 10, -2, "[11, 3, 0, 0, 0, 0, 0, 0, 0, -2, 0, 0]"),
        ("MQ", 3, 40, "[0, 0, 40, 0, 0, 0, 0, 0, 0, 0, 0, 0]"),
        ("UA", 12, 7, "[0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 7]"),
    ]
    assert [
        row[:3]
        for row in collect_sorted_rows(monthly_delay.build_csv_report(lines, year=2008))
    ] == [("UA", 1, 0)]


def test_table_report_rounds_to_nearest_and_omits_overwritten_flights(lines):
    assert collect_sorted_rows(
        monthly_delay.build_table_report(deduplicate_by_row_key(lines))
    ) == [
        ("AA", 1, 3, 10, format_month_pairs({1: 10})),
        ("AA", 2, 2, 3, format_month_pairs({2: 3})),
        ("AA", 10, 2, -2, format_month_pairs({10: -2})),
        ("UA", 12, 1, 7, format_month_pairs({12: 7})),
    ]


def test_all_rejected_lines_are_written_partitioned_by_reason(lines, tmp_path):
    rejected_df = line_audits.write_rejected_lines(lines, str(tmp_path))
    assert collect_sorted_rows(rejected_df.select("reason", "raw_line")) == sorted(
        SKIPPED_LINES.items()
    )
    assert {partition_dir.name for partition_dir in tmp_path.glob("*/reason=*")} == {
        f"reason={reason}" for reason in SKIPPED_LINES
    }


def test_rejected_lines_from_many_partitions_are_all_written_to_few_files(
    lines, tmp_path
):
    replicated_df = lines.withColumn("copy", explode(lit(list(range(50))))).repartition(
        40
    )
    rejected_df = line_audits.write_rejected_lines(replicated_df, str(tmp_path))
    assert rejected_df.count() == 50 * len(SKIPPED_LINES)
    assert len(rejected_df.inputFiles()) <= 4 * len(SKIPPED_LINES)


def test_job_fails_when_line_counts_do_not_reconcile(lines, tmp_path, monkeypatch):
    monkeypatch.setattr(
        line_audits,
        "rejection_reason",
        lambda year: when(col("line_kind") == "short", "short"),
    )
    with pytest.raises(JobError, match="9 accepted and 1 rejected of 18 lines"):
        line_audits.write_rejected_lines(lines, str(tmp_path))


def test_keyed_reports_format_means_with_two_decimals_and_missing_months_as_zero(spark):
    raw_delays = [
        ("Q0_2007_4", "1.005"),
        ("Q0_2007_04", "n/a"),
        ("Q0_2007_5", "-0.001"),
        ("Q0_2007_13", "3"),
        (None, "1"),
    ]
    delays_df = make_df(
        spark,
        "keyed_delays",
        [{"delay_key": key, "delay_text": text} for key, text in raw_delays],
    )
    assert collect_sorted_rows(keyed_values.build_key_report(delays_df)) == [
        ("Q0_2007_04", 4, 0, format_month_pairs({})),
        ("Q0_2007_13", None, 1, format_month_pairs({})),
        ("Q0_2007_4", 4, 1, format_month_pairs({4: "1.01"})),
        ("Q0_2007_5", 5, 1, format_month_pairs({5: "-0.00"})),
    ]
    assert collect_sorted_rows(keyed_values.build_carrier_year_report(delays_df)) == [
        ("Q0", "2007", 2, 2, format_month_pairs({4: "1.01", 5: "-0.00"}))
    ]


@pytest.mark.parametrize(
    ("write", "dataset", "layout", "descending"),
    [
        (
            monthly_delay.write_csv_report,
            "flight_lines",
            stages.csv_report_layout,
            True,
        ),
        (
            monthly_delay.write_table_report,
            "stored_flights",
            stages.table_report_layout,
            False,
        ),
    ],
)
def test_report_files_are_partitioned_and_sorted_by_carrier(
    spark, sample_dir, tmp_path, write, dataset, layout, descending
):
    report = sorted(
        write(read_dataset(spark, sample_dir, dataset), str(tmp_path / "out")).collect()
    )
    files = read_part_files(tmp_path / "out")
    carriers_by_file = [
        sorted({line.split("\t")[0] for line in file}, reverse=descending)
        for file in files
    ]

    assert 1 < len(files) <= 6
    assert sorted(sum(carriers_by_file, [])) == sorted({row.carrier for row in report})
    for file, carriers in zip(files, carriers_by_file, strict=True):
        assert file == [
            f"{carrier}\t{row.report}"
            for carrier in carriers
            for row in report
            if row.carrier == carrier
        ]
    assert [
        f"{row.carrier}\t{row.report}"
        for row in sorted(layout(spark, sample_dir).collect())
    ] == sum(files, [])


def test_each_carrier_has_one_shard(spark, sample_dir):
    shards = stages.report_shards(spark, sample_dir).collect()
    assert len({row.carrier for row in shards}) == len(shards)
    assert {row.file_no for row in shards} <= set(range(6))


def test_month_columns_match_formatted_reports(spark, awkward_dir):
    running_vectors = [
        (*row[:2], str(list(row[2:])))
        for row in collect_sorted_rows(stages.running_year_vectors(spark, awkward_dir))
    ]
    report = monthly_delay.build_csv_report(
        read_dataset(spark, awkward_dir, "flight_lines")
    )
    assert running_vectors == collect_sorted_rows(report.drop("avg_delay"))

    year_vectors = [
        (row[0], format_month_pairs(dict(enumerate(row))))
        for row in collect_sorted_rows(stages.year_vectors(spark, awkward_dir))
    ]
    assert year_vectors == collect_sorted_rows(
        stages.year_as_pair_text(spark, awkward_dir)
    )


def test_report_write_fails_if_output_directory_exists(lines, tmp_path):
    with pytest.raises(OutputExistsError):
        monthly_delay.write_csv_report(lines, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_summary_restatement_is_idempotent_with_out_of_order_batches(spark, tmp_path):
    stored_df = make_df(
        spark,
        "stored_flights",
        [make_stored_row(arr_delay_minutes=10), make_stored_row(flight_month=2)],
    )
    later_batch = make_corrections_df(
        spark,
        {
            5: make_line(arr_delay_minutes=30),
            6: make_line(flight_month=3, arr_delay_minutes=4),
        },
    )
    earlier_batch = make_corrections_df(
        spark,
        {
            1: make_line(arr_delay_minutes=99),
            2: make_line(flight_month=2, cancelled="1.00"),
        },
    )

    RestatedSummary(spark, str(tmp_path)).create(stored_df)
    for corrections in (later_batch, earlier_batch, later_batch):
        RestatedSummary(spark, str(tmp_path)).refresh(stored_df, corrections)
    assert collect_sorted_rows(RestatedSummary(spark, str(tmp_path)).figures()) == [
        ("AA", 1, 1, 1, 10, 30, True),
        ("AA", 2, 1, 0, 0, None, True),
        ("AA", 3, 0, 1, None, 4, True),
    ]
