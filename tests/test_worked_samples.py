"""End-to-end tests of the three core jobs, from CSV to text reports, on two synthetic samples with hand-computed results."""

from onblocks.cli import main
from onblocks.sources.keyed_table import KeyedTable
from tests.made_up import HEADER, make_line
from tests.test_cli import read_output_text
from tests.test_reports import format_month_pairs


def run_load_and_reports(spark, folder, csv_lines, year) -> tuple:
    (folder / "in.csv").write_text("\n".join(csv_lines))
    source_path = str(folder / "in.csv")
    table_path = str(folder / "table")
    year_args = ["--year", str(year)]
    assert (
        main(["csv-report", source_path, str(folder / f"csv{year}"), *year_args]) == 0
    )
    assert main(["load", source_path, "--table", table_path]) == 0
    assert (
        main(
            [
                "table-report",
                str(folder / f"table{year}"),
                "--table",
                table_path,
                *year_args,
            ]
        )
        == 0
    )
    key_ranges = [
        row.key_range for row in KeyedTable(spark, table_path).read().collect()
    ]
    return (
        read_output_text(folder / f"csv{year}"),
        key_ranges,
        read_output_text(folder / f"table{year}"),
    )


def test_load_and_reports_with_duplicate_keys(spark, tmp_path):
    common_fields = {"carrier": "WN", "origin": "IND", "flight_date": "2007-10-02"}
    flights = [(4, "30.00"), (4, "0.00"), (5, "0.00"), (5, "0.00"), (6, "0.00")]
    csv_lines = [
        make_line(**common_fields, flight_month=month, arr_delay_minutes=delay)
        for month, delay in flights
    ]
    assert run_load_and_reports(spark, tmp_path, csv_lines, 2007) == (
        "WN\t[0, 0, 0, 15, 0, 0, 0, 0, 0, 0, 0, 0]\n" * 3,
        [4, 4, 4],
        f"WN\t{format_month_pairs({})}\n" * 3,
    )


def test_reports_include_only_requested_year(spark, tmp_path):
    common_fields = {"carrier": "UA", "flight_year": 1988, "flight_month": 10}
    delays = [0, 0, 12, 62, 162, 9, 0, 0, 1, 0, 6, 4, 0, 38, 12, 0, 0, 7, 8]
    csv_lines = [
        make_line(
            **common_fields, flight_date=f"1988-10-{day}", arr_delay_minutes=delay
        )
        for day, delay in enumerate(delays, 10)
    ]
    assert run_load_and_reports(spark, tmp_path, [HEADER, *csv_lines], 2007) == (
        "",
        [4] * 19,
        "",
    )
    assert run_load_and_reports(spark, tmp_path, [HEADER, *csv_lines], 1988) == (
        "UA\t[0, 0, 0, 0, 0, 0, 0, 0, 0, 17, 0, 0]\n",
        [4] * 19,
        f"UA\t{format_month_pairs({10: 17})}\n",
    )
