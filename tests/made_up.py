"""Test data builders. All flights are synthetic, and malformed lines are intentional."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from onblocks.layout import DELAY_CAUSES, FIELD_TYPES, FIELDS
from onblocks.sources.datasets import SCHEMAS
from onblocks.workspace import create_local_df

RECEIVED_AT = datetime(2008, 1, 1, tzinfo=timezone.utc)
HEADER = '"Year",' + "".join(f'"{name}",' for name in FIELDS[1:])

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULT_LINE = {
    "flight_year": "2007",
    "flight_month": "1",
    "flight_date": "2007-01-01",
    "carrier": "AA",
    "flight_num": "1",
    "origin": "ORD",
    "origin_city": 'Lake "Shore", IL',
    "dest": "LAX",
    "arr_delay_minutes": "0.00",
    "cancelled": "0.00",
}
_DEFAULT_RECORD = {
    "received_at": RECEIVED_AT,
    "flight_year": 2007,
    "flight_month": 7,
    "flight_date": date(2007, 7, 1),
    "carrier": "AA",
    "flight_num": "1",
    "tail_num": "T1",
    "origin": "ORD",
    "dest": "LAX",
    "crs_dep_time": "0900",
    "dep_delay": 0,
    "arr_delay": 0,
    "arr_delay_minutes": 0,
    "cancelled": "0.00",
}


def make_line(fields: int = 56, **overrides) -> str:
    """Build a CSV line with the given number of fields, defaulting to an on-time flight in January 2007."""
    field_values = {
        name: str({**_DEFAULT_LINE, **overrides}.get(name, "")) for name in FIELDS
    }
    csv_fields = [
        (
            '"' + text.replace('"', '""') + '"'
            if FIELD_TYPES[name] == "string" or "," in text
            else text
        )
        for name, text in field_values.items()
    ]
    return ",".join((csv_fields + [""] * fields)[:fields])


def make_stored_row(fields: int = 56, **values) -> dict:
    """Build a stored flight row whose row key and column values match its CSV line."""
    values = {name: str(value) for name, value in {**_DEFAULT_LINE, **values}.items()}
    row_key = "_".join(
        values[name]
        for name in ("carrier", "flight_year", "flight_month", "flight_date", "origin")
    )
    return {**values, "row_key": row_key, "entire_row": make_line(fields, **values)}


def make_df(spark, dataset: str, rows):
    """Create a DataFrame from dict rows using the dataset's schema."""
    column_names = _arrow_schema(dataset).names
    return create_local_df(
        spark,
        [[row.get(name) for name in column_names] for row in rows],
        SCHEMAS[dataset],
    )


def make_lines_df(spark, lines, file_name: str = "a.csv", first_id: int = 1):
    """Create a flight_lines DataFrame with line IDs assigned in input order."""
    rows = [
        (line_id, file_name, RECEIVED_AT, line)
        for line_id, line in enumerate(lines, first_id)
    ]
    return create_local_df(spark, rows, SCHEMAS["flight_lines"])


def make_corrections_df(spark, lines_by_id: dict):
    """Create a correction_lines DataFrame from a mapping of correction ID to raw line."""
    return create_local_df(
        spark,
        [
            (correction_id, RECEIVED_AT, line)
            for correction_id, line in lines_by_id.items()
        ],
        SCHEMAS["correction_lines"],
    )


def make_record_rows(records) -> list[dict]:
    """Build records with IDs starting at 1, each defaulting to an on-time flight in July 2007."""
    return [
        {"record_id": record_id, **_DEFAULT_RECORD, **overrides}
        for record_id, overrides in enumerate(records, 1)
    ]


def make_line_rows(lines) -> list[dict]:
    """Build rows from strings or dicts with a raw_line key. By default, IDs start at 1 and all rows share one file."""
    partial_rows = [
        {"raw_line": line} if isinstance(line, str) else line for line in lines
    ]
    return [
        {"line_id": line_id, "file_name": "a.csv", "received_at": RECEIVED_AT, **row}
        for line_id, row in enumerate(partial_rows, 1)
    ]


def make_records_df(spark, records):
    return make_df(spark, "flight_records", make_record_rows(records))


def write_datasets(folder: Path, part: str = "part", **datasets) -> str:
    """Write one Parquet part file per dataset under the folder. Datasets with no rows given get an empty file."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(datasets.get(name, []), _arrow_schema(name))
        pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def generate_edge_case_datasets(seed: int) -> dict[str, list[dict]]:
    """Generate random datasets with low-cardinality carriers, airports and dates to force ties and key collisions."""
    rng = random.Random(seed)
    hot_key_fields = {
        "carrier": "Q0",
        "flight_month": "12",
        "flight_date": "2007-12-31",
    }

    def generate_line() -> str:
        if rng.random() < 1 / 3:
            return make_line(
                **hot_key_fields,
                arr_delay_minutes=rng.choice("123"),
                flight_num=rng.choice("12"),
            )
        if rng.random() < 0.03:
            return HEADER
        return make_line(
            rng.choice([56] * 9 + [42, 43, 55, 58]), **_generate_edge_case_fields(rng)
        )

    def generate_malformed_line() -> str:
        line = generate_line()
        return rng.choice(
            [
                "",
                " ",
                "-- junk --",
                make_line(41),
                line[: rng.randrange(len(line))],
                line + '"',
            ]
        )

    def generate_received_at() -> datetime:
        return RECEIVED_AT + timedelta(hours=rng.randrange(-48, 120))

    file_names = ["a.csv", "A.csv", "b 1.csv", "damaged.csv"]
    file_lines = [(rng.choice(file_names), generate_line()) for _ in range(1500)] + [
        ("headers.csv", HEADER)
    ]
    file_lines += [("damaged.csv", generate_malformed_line()) for _ in range(60)]
    flight_lines = [
        {
            "line_id": line_id,
            "file_name": file_name,
            "received_at": generate_received_at(),
            "raw_line": line,
        }
        for line_id, (file_name, line) in zip(
            rng.sample(range(-99, 2**40), len(file_lines)), file_lines, strict=True
        )
    ]

    corrections = [
        {
            "correction_id": correction_id,
            "received_at": generate_received_at(),
            "raw_line": (
                generate_line if correction_id % 9 else generate_malformed_line
            )(),
        }
        for correction_id in rng.sample(range(-99, 2**40), 400)
    ]
    stored_rows = [
        make_stored_row(
            rng.choice([56] * 20 + [41, 42]), **_generate_edge_case_fields(rng)
        )
        for _ in range(900)
    ]
    for row in rng.sample(stored_rows, 120):
        row.update(
            rng.choice(
                [{"cancelled": "0.00"}, {"flight_year": "2007"}, {"flight_month": "12"}]
            )
        )
        row.update(
            rng.choice(
                [
                    {},
                    {},
                    {"carrier": "XX"},
                    {"row_key": row["row_key"] + "x"},
                    {"flight_month": ""},
                ]
            )
        )

    records = [_generate_edge_case_record(rng) for _ in range(2000)]
    records += [dict(rng.choice(records[:3])) for _ in range(150)]
    for record_id, record in zip(
        rng.sample(range(-99, 2**40), len(records)), records, strict=True
    ):
        record.update(record_id=record_id, received_at=generate_received_at())

    delay_keys = [
        "Q0_2007_4",
        "Q0_2007_04",
        "Q0_2007_+4",
        "Q0_2007_12_x",
        "q0_2008_1",
        "Q0_2007",
        "Q0_2007_13",
        "__1",
        "",
    ]
    delay_keys += [
        None,
        "Q0_2007_ 4",
        *(f"K{number}_2007_{number % 12 + 1}" for number in range(150)),
    ]
    return {
        "flight_lines": flight_lines,
        "correction_lines": corrections + rng.sample(corrections, 40),
        "stored_flights": list(
            {
                row["row_key"]: row
                for row in [make_stored_row(**hot_key_fields), *stored_rows]
            }.values()
        ),
        "flight_records": records,
        "keyed_delays": [
            {
                "delay_key": rng.choice(delay_keys),
                "delay_text": rng.choice([*_DELAY_TEXTS, None]),
            }
            for _ in range(500)
        ],
        "carriers": [
            {"carrier": "Q0", "carrier_name": "Quay Air"},
            {"carrier": "AA"},
            {"carrier": "É1"},
        ],
        "airports": [
            {"airport": "ORD", "state_code": "IL", "utc_offset_minutes": -360},
            {"airport": "JFK", "state_code": "NY", "utc_offset_minutes": -300},
            {"airport": "AAA", "state_code": "NY", "utc_offset_minutes": 570},
            {"airport": "BBB", "utc_offset_minutes": 0},
            {"airport": "CCC", "state_code": "unknown"},
        ],
    }


_DELAY_TEXTS = [
    "0.00",
    "1.005",
    "0.125",
    "-0.001",
    "-2.5",
    "2.5",
    ".1",
    "0.2",
    "7.",
    "+3",
    " 8.00 ",
    "1.2e1",
    "-0",
]
_DELAY_TEXTS += ["", " ", "n/a", "NaN", "Infinity", "7,5", "1d", "0x1p3", "1e999", "٣"]


def _generate_edge_case_fields(rng: random.Random) -> dict:
    def sample_value(common_values, edge_cases):
        return rng.choice(common_values if rng.random() < 0.85 else edge_cases)

    fields = {
        "flight_year": sample_value(
            ["2007"], ["2008", "02007", "+2007", "2007.0", " 2007", "", "99999999999"]
        ),
        "flight_month": sample_value(
            ["1", "2", "10", "12"], ["0", "13", "07", " 7", "", "-1", "012"]
        ),
        "flight_date": sample_value(
            [f"2007-12-{day}" for day in range(26, 32)],
            ["", " ", "2007-02-30", "2007-1-5"],
        ),
        "carrier": sample_value(
            ["Q0", "AA", "E", "T1"], ["", "q0", "Q0 ", "9E", "É1", "ｚ", "😀", 'a"b,c']
        ),
        "flight_num": sample_value(["1", "2"], [""]),
        "origin": sample_value(["ORD", "AAA", "BBB"], ["", "ord"]),
        "dest": sample_value(["JFK", "CCC"], ["", " "]),
        "arr_delay_minutes": sample_value(_DELAY_TEXTS[:13], _DELAY_TEXTS),
        "cancelled": sample_value(["0.00"], ["1.00", "1.00", "1", "0", "0.0", ""]),
        "airline_id": sample_value(["70001"], ["2147483648", "-2147483648"]),
    }
    if rng.random() < 0.03:
        # Force a row key collision between different carrier and year values.
        fields.update(
            flight_year="2007",
            flight_month="12",
            flight_date="12_x",
            origin="ORD",
            carrier="U_2007",
        )
        fields.update(rng.choice([{}, {"carrier": "U", "flight_year": "2007_2007"}]))
    return fields


def _generate_edge_case_record(rng: random.Random) -> dict:
    def generate_hhmm() -> str:
        minute = rng.randrange(48) * 30 + rng.choice([0, 0, 0, 1, 29])
        edge_cases = ["2400", "2400", "0000", "2401", "0960", "930", "", "12:0"]
        return (
            f"{minute // 60:02d}{minute % 60:02d}"
            if rng.random() < 0.93
            else rng.choice(edge_cases)
        )

    def generate_airport() -> str:
        return rng.choice(
            ["ORD"] * 20
            + ["JFK", "AAA", "BBB"] * 8
            + ["CCC", "CCC", " aaa", "", "pool", "ｚ", "😀"]
        )

    def generate_delay() -> int:
        return rng.choice(
            [
                -31,
                -15,
                -1,
                0,
                0,
                1,
                10,
                11,
                14,
                15,
                30,
                31,
                31,
                45,
                60,
                61,
                120,
                200,
                1500,
            ]
        )

    flight_date = date(2007, 12, 30) + timedelta(
        days=rng.choice([0, 1, 1, 2, 2, 3] * 4 + [-365, -212, -213, 9, 29, 153])
    )
    record = {
        "flight_date": flight_date,
        "flight_year": rng.choice([flight_date.year] * 20 + [2007]),
        "flight_month": rng.choice([flight_date.month] * 20 + [0, 13, 2]),
        "carrier": rng.choice(["Q0"] * 20 + ["AA"] * 8 + ["q0 ", "", "é1", "😀"]),
        "flight_num": rng.choice("112"),
        "tail_num": rng.choice(
            ["T1"] * 8 + ["T2", "T3", "t1", "", f"R{rng.randrange(30)}"]
        ),
        "cancelled": rng.choice(["0.00"] * 25 + ["1.00", "1.00", "0", "1", ""]),
        "cancellation_code": rng.choice("ABCDa"),
        "diverted": rng.choice(["0.00"] * 9 + ["1.00", "0"]),
        "air_time": rng.choice(
            [60, 61, 62, 63, 64] * 5 + [0, -5, 1, 67, 68, 1440, 1441]
        ),
        "crs_elapsed_time": rng.choice([0, 29, 30, 30, 60, 300, 900]),
        "actual_elapsed_time": rng.choice([80, 81]),
        "taxi_out": rng.choice([0, 10, 15]),
        "taxi_in": 5,
        "distance": rng.choice([100, 500]),
        "arr_del15": rng.choice([0, 1, 2]),
        **{name: generate_airport() for name in ("origin", "dest")},
        **{
            name: generate_hhmm()
            for name in ("crs_dep_time", "dep_time", "crs_arr_time", "arr_time")
        },
        **{
            name: generate_delay()
            for name in (
                "dep_delay",
                "dep_delay_minutes",
                "arr_delay",
                "arr_delay_minutes",
            )
        },
        **{f"{cause}_delay": rng.choice([0, 0, 15, 30, -1]) for cause in DELAY_CAUSES},
    }
    if rng.random() < 0.01:
        int_columns = [
            "arr_delay",
            "arr_delay_minutes",
            "taxi_in",
            "late_aircraft_delay",
            "distance",
            "flight_year",
        ]
        record.update(dict.fromkeys(int_columns, rng.choice([2**31 - 1, -(2**31)])))
    return {name: value for name, value in record.items() if rng.random() > 0.03}


def _arrow_schema(dataset: str) -> pa.Schema:
    columns = (column.split() for column in SCHEMAS[dataset].split(","))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
