"""CSV parsing and file reading tests. Input lines are synthetic, and some are deliberately malformed."""

import csv
import gzip
import math
import random
import re
from datetime import date

import pytest

from onblocks.errors import BadInputError
from onblocks.layout import FIELD_TYPES, FIELDS
from onblocks.operators.lines import is_short_line, parse_lines
from onblocks.plans.loads.queries import csv_to_typed_table
from onblocks.plans.stages.queries import stored_line_fields
from onblocks.sources.csv_files import read_lines
from onblocks.sources.datasets import read_dataset
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import HEADER, make_line, make_lines_df


def reference_parse_line(text: str) -> tuple:
    fields = next(csv.reader([text]), [])
    kind = "short" if len(fields) < 42 else "header" if fields[0] == "Year" else "data"
    return (kind, *(fields + [""] * 55)[:55])


def typed_by_hand(text: str, kind: str):
    try:
        if kind == "string":
            return text or None
        if kind == "date":
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        if kind == "double":
            return (
                float(text) if text.isascii() and math.isfinite(float(text)) else None
            )
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            else None
        )
    except ValueError:
        return None


def test_parser_matches_python_csv_module_on_random_lines(spark):
    rng = random.Random(0)

    # Generate fuzz input, randomly truncated to leave unclosed quotes.
    def make_random_field() -> str:
        if rng.random() < 0.5:
            return (
                '"'
                + "".join(
                    rng.choices(
                        ["a", " ", ",", '""', "é", "😀", "\0"], k=rng.randrange(4)
                    )
                )
                + '"'
            )
        return "".join(rng.choices("a #\t😀\0'", k=rng.randrange(3)))

    raw_lines = [
        ",".join(
            make_random_field()
            for _ in range(rng.choice([1, 40, 41, 42, 43, 55, 56, 60]))
        )
        for _ in range(3000)
    ]
    raw_lines += [text[: -rng.randrange(1, 6)] for text in raw_lines] + [
        HEADER,
        "Year,Quarter",
        "",
    ]
    lines_df = make_lines_df(spark, raw_lines, first_id=0)

    expected = [
        (index, *reference_parse_line(text)) for index, text in enumerate(raw_lines)
    ]
    assert_same_rows(
        collect_sorted_rows(
            parse_lines(lines_df).select("line_id", "line_kind", *FIELDS)
        ),
        expected,
    )
    assert collect_sorted_rows(lines_df.where(is_short_line()).select("line_id")) == [
        row[:1] for row in expected if row[1] == "short"
    ]


def test_parses_very_long_lines_without_truncation(spark):
    city = 'a,"' * 40000
    parsed_df = parse_lines(
        make_lines_df(
            spark, [make_line(50000), make_line(origin_city=city), '"' * 100001]
        )
    ).orderBy("line_id")
    assert [(row.line_kind, row.dest) for row in parsed_df.collect()] == [
        ("data", "LAX"),
        ("data", "LAX"),
        ("short", ""),
    ]
    assert parsed_df.collect()[1].origin_city == city


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_typed_table_matches_reference_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = read_dataset(spark, data_dir, "flight_lines").collect()
    parsed_lines = [(row.line_id, reference_parse_line(row.raw_line)) for row in lines]
    expected = [
        (line_id, *map(typed_by_hand, row[1:], FIELD_TYPES.values()))
        for line_id, row in parsed_lines
        if row[0] == "data"
    ]

    typed_df = csv_to_typed_table(spark, data_dir)
    assert typed_df.dtypes == [("line_id", "bigint"), *FIELD_TYPES.items()]
    assert_same_rows(collect_sorted_rows(typed_df), expected)
    assert all(
        re.search("/flight_year=[^/]+/flight_month=[^/]+/part-", file)
        for file in typed_df.inputFiles()
    )


def test_stored_line_fields_match_reference_parser(spark, awkward, awkward_dir):
    expected = [
        (row["row_key"], *reference_parse_line(row["entire_row"]))
        for row in awkward["stored_flights"]
    ]
    assert_same_rows(
        collect_sorted_rows(stored_line_fields(spark, awkward_dir)), expected
    )


@pytest.mark.parametrize(
    ("split_bytes", "tasks"), [(3000, 1000), (3000, 1), (2**27, 1000)]
)
def test_line_ids_are_ordered_by_file_name_and_position_across_splits(
    spark, settings, tmp_path, split_bytes, tasks
):
    line_counts = {
        "a é%.csv": 5000,
        "b.csv.gz": 3000,
        "c.csv": 3,
        "d.csv": 0,
        "e.csv": 1000,
    }
    lines_by_file = {
        name: [f"{name} {index}" if index % 7 else "" for index in range(count)]
        for name, count in line_counts.items()
    }
    for name, lines in lines_by_file.items():
        content = "".join(text + "\r\n" for text in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    split_conf = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": 1,
        "maxPartitionNum": tasks,
    }
    with settings(
        {f"spark.sql.files.{name}": value for name, value in split_conf.items()}
    ):
        rows = sorted(
            read_lines(spark, str(tmp_path)).select("line_id", "raw_line").collect()
        )
    assert [row.raw_line for row in rows] == [
        text for lines in lines_by_file.values() for text in lines
    ]
    assert len({row.line_id for row in rows}) == len(rows)


def test_reads_files_recursively(spark, tmp_path):
    (tmp_path / "later").mkdir()
    (tmp_path / "first.csv").write_text("one")
    (tmp_path / "later" / "second.csv").write_text("two")
    assert [
        row.raw_line
        for row in read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    ] == ["one", "two"]


def test_missing_input_raises_error(spark, tmp_path):
    with pytest.raises(BadInputError, match="nowhere"):
        read_lines(spark, str(tmp_path / "nowhere"))
