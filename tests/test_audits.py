"""Audit and reconciliation tests with hand-computed results. Inputs are synthetic, and many are deliberately invalid."""

from datetime import date, datetime, timezone

from tests.made_up import HEADER, RECEIVED_AT, make_line, make_stored_row
from tests.test_reports import format_month_pairs

# Five flights: the first two share a row key, as do the next two.
COLLIDING_LINES = [
    make_line(
        carrier="WN", flight_month=month, flight_num=flight_num, arr_delay_minutes=delay
    )
    for month, flight_num, delay in [
        (4, 1, "30.00"),
        (4, 2, "0.00"),
        (5, 3, "0.00"),
        (5, 3, "0.00"),
        (6, 5, "0.00"),
    ]
]


def received_on(day: int, hour: int) -> dict:
    return {"received_at": datetime(2007, 7, day, hour, tzinfo=timezone.utc)}


def test_manifest_attributes_duplicates_to_later_line(answer):
    early = make_line()
    late = make_line(flight_date="2007-03-09")
    invalid_date = make_line(flight_date="2007-02-30")
    file_lines = [
        ("b", HEADER),
        ("b", early),
        ("a", early),
        ("a", late),
        ("b", late),
        ("b", late),
        ("a", ""),
    ]
    file_lines += [("c", HEADER), ("d", invalid_date)]
    assert answer(
        "delivery_manifest",
        lines=[{"file_name": name, "raw_line": line} for name, line in file_lines],
    ) == [
        ("a", 3, 1, 0, 2, 1, date(2007, 1, 1), date(2007, 3, 9), False),
        ("b", 4, 0, 1, 3, 2, date(2007, 1, 1), date(2007, 3, 9), True),
        ("c", 1, 0, 1, 0, 0, None, None, False),
        ("d", 1, 0, 0, 1, 0, None, None, True),
    ]


def test_overwrite_audit_distinguishes_overwritten_lines_from_lost_flights(answer):
    same_key_lines = [
        make_line(),
        make_line(flight_num=2),
        make_line(cancelled="0"),
        make_line(cancelled="1.00"),
    ]
    assert answer(
        "overwritten_flights_audit", lines=COLLIDING_LINES + same_key_lines
    ) == [
        ("AA", "2007", "1", 4, 3, 1, 2),
        ("WN", "2007", "4", 2, 1, 1, 0),
        ("WN", "2007", "5", 2, 1, 0, 0),
        ("WN", "2007", "6", 1, 0, 0, 0),
    ]


def test_reconciliation_splits_difference_into_rounding_and_data_loss(answer):
    other_lines = [
        make_line(arr_delay_minutes=2.2),
        make_line(cancelled="1.00"),
        make_line(carrier="B", arr_delay_minutes=-2.5),
    ]
    assert answer("report_reconciliation", lines=COLLIDING_LINES + other_lines) == [
        ("AA", 1, 1, 3, 0, None, 1, None),
        ("B", 1, 1, -2, 1, -2, 0, 0),
        ("WN", 4, 2, 15, 1, 0, 0, 15),
        ("WN", 5, 2, 0, 1, 0, 0, 0),
        ("WN", 6, 1, 0, 1, 0, 0, 0),
    ]


def test_cell_audit_compares_values_as_strings(answer):
    rows = [
        make_stored_row(),
        {**make_stored_row(origin="B"), "cancelled": "0", "carrier": ""},
        make_stored_row(41, origin="C"),
    ]
    assert [
        (key[-1], *rest)
        for key, *rest in answer("stored_cell_audit", stored_flights=rows)
    ] == [
        ("B", "cancelled", "0", "0.00"),
        ("B", "carrier", "", "AA"),
        ("C", "entire_row", make_line(41, origin="C"), None),
    ]


def test_field_profile_counts_code_points_and_treats_whitespace_as_value(answer):
    lines = [
        make_line(arr_delay_minutes=text)
        for text in ("", " ", "-2", "-2", "1e2", "NaN", "éééé")
    ]
    profile = answer(
        "csv_field_profile", lines=[*lines, HEADER, make_line(41), make_line(42)]
    )
    assert len(profile) == 55
    assert profile[37] == (37, 1, 7, 6, 4, 4, -2.0, 100.0)
    assert profile[54] == (54, 8, 0, 0, 0, 0, None, None)


def test_rules_trigger_independently_and_ignore_nulls(answer):
    causes = {
        "carrier_delay": 1,
        "weather_delay": 0,
        "nas_delay": 0,
        "security_delay": 0,
    }
    violations = {
        "period": {"flight_year": None, "flight_month": 8},
        "delay_minutes": {"arr_delay": -3, "arr_delay_minutes": -3},
        "late_flag": {"arr_delay": 15, "arr_delay_minutes": 15, "arr_del15": 0},
        "elapsed": {
            "actual_elapsed_time": 4,
            "taxi_out": 1,
            "air_time": 1,
            "taxi_in": 1,
        },
        "causes": {**causes, "late_aircraft_delay": 0},
        "flag": {"cancelled": None, "diverted": "0"},
        "cancelled_arrived": {"cancelled": "1.00"},
        "clock": {"arr_time": "2401"},
    }
    valid_records = [
        causes,
        {"actual_elapsed_time": 4, "taxi_out": 1},
        {"arr_time": "2400", "flight_date": None},
    ]
    assert answer("record_rule_checks", [*violations.values(), *valid_records]) == list(
        enumerate(violations, 1)
    )


def test_resend_conflicts_treat_null_as_distinct_outcome(answer):
    records = [
        {"arr_delay_minutes": None},
        {},
        {},
        *[{"dest": "DEN"}] * 2,
        *[{"flight_num": None}] * 2,
        {"dest": "X"},
    ]
    assert [row[4:] for row in answer("resent_flight_conflicts", records)] == [
        ("DEN", 2, 1, 4, 5, 0, 0),
        ("LAX", 3, 2, 1, 3, None, 0),
    ]


def test_detects_gaps_between_reported_days(answer):
    days = [
        date(2008, 2, 27),
        date(2008, 2, 28),
        date(2008, 2, 28),
        date(2008, 3, 1),
        date(2008, 3, 5),
        None,
    ]
    assert answer(
        "carrier_reporting_gaps",
        [*({"flight_date": day} for day in days), {"carrier": "B"}],
    ) == [
        ("AA", date(2008, 2, 29), date(2008, 2, 29), 1),
        ("AA", date(2008, 3, 2), date(2008, 3, 4), 3),
    ]


def test_code_suggestions_use_only_matching_lookup_table(answer):
    records = [
        {},
        {"carrier": " aa"},
        {"carrier": " aa", "origin": None},
        {"dest": "aa"},
        {"origin": "\tORD"},
    ]
    lookups = {
        "carriers": [{"carrier": "AA"}],
        "airports": [{"airport": "ORD"}, {"airport": "LAX"}],
    }
    assert answer("unknown_code_audit", records, **lookups) == [
        ("carrier", " aa", 2, 2, "AA"),
        ("dest", "aa", 1, 4, None),
        ("origin", "\tORD", 1, 5, None),
    ]


def test_field_counts_use_only_latest_correction_per_stored_row(answer):
    lines_by_id = {
        2: make_line(tail_num="T9", dest="", arr_delay_minutes=4),
        1: make_line(flight_num=7),
        3: make_line(origin="NEW"),
    }
    corrections = [
        {"correction_id": correction_id, "received_at": RECEIVED_AT, "raw_line": line}
        for correction_id, line in lines_by_id.items()
    ]
    assert answer(
        "corrected_field_counts",
        stored_flights=[make_stored_row()],
        correction_lines=corrections,
    ) == [
        ("arr_delay_minutes", 0, 0, 1),
        ("dest", 0, 1, 0),
        ("tail_num", 1, 0, 0),
    ]


def test_latency_is_measured_in_utc_days(answer):
    records = [
        received_on(1, 0),
        received_on(1, 23),
        received_on(2, 0),
        {**received_on(2, 0), "flight_date": date(2007, 7, 3)},
        {"flight_date": None},
    ]
    assert answer("feed_latency_profile", records) == [
        ("AA", -1, 1, 0.25),
        ("AA", 0, 2, 0.75),
        ("AA", 1, 1, 1.0),
    ]


def test_report_is_revised_for_each_delivery_day_with_valid_lines(answer):
    deliveries = [
        (received_on(1, 1), 1),
        (received_on(1, 23), 2),
        (received_on(9, 0), 9),
        (received_on(20, 0), "n/a"),
    ]
    lines = [
        {**received, "raw_line": make_line(arr_delay_minutes=delay)}
        for received, delay in deliveries
    ]
    assert answer("report_revisions_by_delivery", lines=lines) == [
        ("AA", 1, date(2007, 7, 1), 2, 2, 2, None),
        ("AA", 1, date(2007, 7, 9), 1, 3, 4, 2),
    ]


def test_carrier_year_report_uses_both_rounding_modes(answer):
    lines = [
        make_line(flight_month=month, arr_delay_minutes=delay)
        for month, delay in [(1, 10), ("01", 10.2), (10, -2.5), (13, 9)]
    ]
    vector = "[11, 0, 0, 0, 0, 0, 0, 0, 0, -2, 0, 0]"
    assert answer("carrier_year_report", lines=lines) == [
        ("AA", 3, 2, vector, format_month_pairs({1: 10, 10: -2}))
    ]


def test_all_years_report_groups_by_reported_period(answer):
    year_delays = [(1988, 1), (2007, -1), ("02007", 4), ("2007.0", 9)]
    lines = [
        make_line(flight_year=year, arr_delay_minutes=delay)
        for year, delay in year_delays
    ]
    monthly_delays = answer("monthly_delay_all_years", lines=lines)
    assert monthly_delays == [
        ("AA", 1988, 1, 1, 1.0, 1.0),
        ("AA", 2007, 1, 2, 3.0, 1.5),
    ]


def test_key_range_balance_includes_empty_ranges_and_breaks_ties_by_smallest_carrier(
    answer,
):
    cells = [
        ("9E", "9E", "ab"),
        ("Dz", "", "é"),
        ("E", "E", "x"),
        ("_", "b", "x"),
        ("a", "b", "x"),
        ("T", "a", "x"),
    ]
    rows = [
        {"row_key": key, "carrier": carrier, "entire_row": text}
        for key, carrier, text in cells
    ]
    assert answer("key_range_balance", stored_flights=rows) == [
        (0, 2, 4, "9E", "Dz", "", 1),
        (1, 1, 1, "E", "E", "E", 1),
        (2, 0, 0, None, None, None, 0),
        (3, 0, 0, None, None, None, 0),
        (4, 3, 3, "T", "a", "b", 2),
    ]
