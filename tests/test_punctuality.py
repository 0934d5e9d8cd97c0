"""Test punctuality metrics on small synthetic datasets against hand-calculated results."""

from datetime import date

CANCELLED = {"cancelled": "1.00"}


def make_delayed_records(*minutes, **overrides):
    return [{"arr_delay_minutes": delay, **overrides} for delay in minutes]


def test_rollup_derives_quarters_and_computes_subtotals(answer):
    records = (
        make_delayed_records(14, 15, flight_month=3, flight_quarter=4)
        + make_delayed_records(1, flight_month=4)
        + make_delayed_records(10, carrier="aa")
    )
    assert answer(
        "delay_rollup",
        [*records, CANCELLED, {"flight_month": 13}, *make_delayed_records(None)],
    ) == [
        ("all", None, None, None, None, 4, 1, 40, 10.0),
        ("carrier", "AA", None, None, None, 3, 1, 30, 10.0),
        ("carrier", "aa", None, None, None, 1, 0, 10, 10.0),
        ("month", "AA", 2007, 1, 3, 2, 1, 29, 14.5),
        ("month", "AA", 2007, 2, 4, 1, 0, 1, 1.0),
        ("month", "aa", 2007, 3, 7, 1, 0, 10, 10.0),
        ("quarter", "AA", 2007, 1, None, 2, 1, 29, 14.5),
        ("quarter", "AA", 2007, 2, None, 1, 0, 1, 1.0),
        ("quarter", "aa", 2007, 3, None, 1, 0, 10, 10.0),
        ("year", "AA", 2007, None, None, 3, 1, 30, 10.0),
        ("year", "aa", 2007, None, None, 1, 0, 10, 10.0),
    ]


def test_equal_on_time_rates_tie_and_null_delays_are_not_on_time(answer):
    records = (
        make_delayed_records(14, 15)
        + make_delayed_records(0, 0, None, carrier="B")
        + make_delayed_records(0, carrier="B", **CANCELLED)
    )
    records += make_delayed_records(0, carrier="C") + make_delayed_records(
        99, carrier="D"
    )
    assert answer(
        "carrier_on_time_ranking",
        records,
        carriers=[{"carrier": "AA", "carrier_name": "Alpha"}],
    ) == [
        (2007, 7, "AA", "Alpha", 2, 1, 0.5, 2),
        (2007, 7, "B", None, 4, 2, 0.5, 2),
        (2007, 7, "C", None, 1, 1, 1.0, 1),
        (2007, 7, "D", None, 1, 0, 0.0, 4),
    ]


def test_monthly_change_does_not_forward_fill_missing_months(answer):
    records = make_delayed_records(
        8, flight_year=2006, flight_month=12
    ) + make_delayed_records(0, 0, 6, flight_month=1)
    records += make_delayed_records(10, flight_month=3) + make_delayed_records(
        4, flight_month=12
    )
    assert answer("monthly_delay_change", records) == [
        ("AA", 2006, 12, 1, 8.0, None, None, 8.0),
        ("AA", 2007, 1, 3, 2.0, 8.0, None, 2.0),
        ("AA", 2007, 3, 1, 10.0, None, None, 4.0),
        ("AA", 2007, 12, 1, 4.0, None, 8.0, 4.0),
    ]


def test_rolling_windows_use_calendar_days(answer):
    delays_by_day = {1: (0, 6), 7: (12,), 8: (2,), 28: (5,), 29: (1,)}
    records = [
        row
        for day, minutes in delays_by_day.items()
        for row in make_delayed_records(*minutes, flight_date=date(2007, 7, day))
    ]
    assert [
        (row[1].day, *row[2:]) for row in answer("rolling_carrier_delay", records)
    ] == [
        (1, 2, 3.0, 2, 3.0, 2, 3.0),
        (7, 1, 12.0, 3, 6.0, 3, 6.0),
        (8, 1, 2.0, 2, 7.0, 4, 5.0),
        (28, 1, 5.0, 1, 5.0, 5, 5.0),
        (29, 1, 1.0, 2, 3.0, 4, 5.0),
    ]


def test_percentiles_are_not_interpolated(answer):
    records = make_delayed_records(
        -3, 0, 0, 1, 2, 30, 40, 50, 60, 700
    ) + make_delayed_records(9, 5, None, carrier="B")
    assert answer("delay_percentiles", records) == [
        ("AA", 2007, 7, 10, 2, 60, 700, 700),
        ("B", 2007, 7, 2, 5, 9, 9, 9),
    ]


def test_histogram_rounds_down_clamps_and_includes_empty_bins(answer):
    records = [
        {"arr_delay": minutes} for minutes in (-500, -16, -15, -1, 0, 14, 15, 999, None)
    ]
    assert [row[1:] for row in answer("delay_histogram", records)] == [
        (-2, 2, 0.25),
        (-1, 2, 0.5),
        (0, 2, 0.75),
        (1, 1, 0.875),
        *((bin_index, 0, 0.875) for bin_index in range(2, 12)),
        (12, 1, 1.0),
    ]


def test_counts_cancellations_by_code_and_invalid_flags(answer):
    records = [
        {**CANCELLED, "cancellation_code": code} for code in ("A", "B", "B", "a", None)
    ]
    records += [
        {"cancelled": "1", "cancellation_code": "C"},
        {"cancelled": None},
        {"diverted": "1.00"},
    ]
    assert answer("cancellation_rates", records) == [
        ("AA", 2007, 7, 8, 5, 2, 1, 2, 0, 0, 2, 1, 0.625)
    ]


def test_cause_shares_ignore_negative_minutes_and_are_null_for_zero_total(answer):
    records = (
        make_delayed_records(15, carrier_delay=30, weather_delay=-9)
        + make_delayed_records(20, nas_delay=10)
        + make_delayed_records(14, nas_delay=99)
    )
    rows = answer("delay_cause_shares", records + make_delayed_records(15, carrier="B"))
    assert [row[2:] for row in rows[:5]] == [
        ("carrier", 1, 30, 0.75),
        ("late_aircraft", 0, 0, 0.0),
        ("nas", 1, 10, 0.25),
        ("security", 0, 0, 0.0),
        ("weather", 0, 0, 0.0),
    ]
    assert [(row[0], *row[3:]) for row in rows[5:]] == [("B", 0, 0, None)] * 5


def test_worst_routes_are_ranked_by_total_delay_then_airport_code(answer):
    records = make_delayed_records(3, 3, origin="Z") + [
        row for dest in "kJIHGFEDCB" for row in make_delayed_records(5, dest=dest)
    ]
    assert [row[1:] for row in answer("worst_routes_per_carrier", records)] == [
        (1, "Z", "LAX", 2, 6, 3.0),
        *((rank, "ORD", dest, 1, 5, 5.0) for rank, dest in enumerate("BCDEFGHIJ", 2)),
    ]


def test_route_benchmark_uses_other_carriers_in_same_month(answer):
    records = (
        make_delayed_records(10, 20)
        + make_delayed_records(99, dest="DEN")
        + make_delayed_records(0, carrier="B")
        + make_delayed_records(6, carrier="C")
    )
    assert answer(
        "route_adjusted_carrier_delay",
        records + make_delayed_records(1, carrier="D", flight_month=8),
    ) == [
        ("AA", 3, 2, 15.0, 3.0),
        ("B", 1, 1, 0.0, 12.0),
        ("C", 1, 1, 6.0, 10.0),
        ("D", 1, 0, None, None),
    ]


def test_unmatched_and_null_airports_default_to_unknown_state(answer):
    airports = [
        {"airport": code, "state_code": state}
        for code, state in (("ORD", "IL"), ("LAX", "CA"), ("X", None))
    ]
    records = (
        make_delayed_records(2, 4)
        + make_delayed_records(9, carrier=None)
        + make_delayed_records(1, dest="lax")
        + make_delayed_records(7, origin=None, dest="X", carrier=None)
    )
    assert answer("state_pair_delay", records, airports=airports) == [
        ("IL", "CA", 3, 1, 5.0, 0.75),
        ("IL", "unknown", 1, 1, 1.0, 0.25),
        ("unknown", "unknown", 1, 0, 7.0, 1.0),
    ]


def test_outliers_use_interpolated_median_and_minimum_mad_of_one(answer):
    air_times_by_dest = {
        "EVEN": (100, 101, 102, 105, 106, 200),
        "FLAT": (50, 50, 50, 55, 44),
        "FEW": (1, 1, 1, 900, None),
    }
    records = [
        {"dest": dest, "air_time": minutes}
        for dest, air_times in air_times_by_dest.items()
        for minutes in air_times
    ]
    outliers = answer("route_time_outliers", records)
    assert outliers == [
        (6, "ORD", "EVEN", 200, 103.5, 2.5),
        (11, "ORD", "FLAT", 44, 50, 0),
    ]


def test_departure_at_2400_counts_in_last_hour_of_same_day(answer):
    departures = (("2400", 15), ("2300", 14), ("0000", 0), ("2460", 9), ("0000", None))
    records = [
        {"crs_dep_time": dep_time, "dep_delay_minutes": minutes, "day_of_week": 1}
        for dep_time, minutes in departures
    ]
    assert answer("airport_hourly_delay", records) == [
        ("ORD", 7, 0, 1, 0.0, 0.0),
        ("ORD", 7, 23, 2, 14.5, 0.5),
    ]


def test_disruption_spells_group_consecutive_days_meeting_count_and_rate_thresholds(
    answer,
):
    delayed = {"dep_delay": 15}
    undisrupted = {"dep_delay": None}
    records_by_day = {
        1: [delayed, CANCELLED, undisrupted, undisrupted],
        2: [delayed, delayed],
        4: [delayed, delayed],
        5: [delayed],
        6: [delayed, delayed, undisrupted, undisrupted, undisrupted],
    }
    records = [
        {**row, "flight_date": date(2007, 7, day)}
        for day, rows in records_by_day.items()
        for row in rows
    ]
    assert answer("airport_disruption_spells", records) == [
        ("ORD", date(2007, 7, 1), date(2007, 7, 2), 2, 6, 4),
        ("ORD", date(2007, 7, 4), date(2007, 7, 4), 1, 2, 2),
    ]


def test_turnarounds_exclude_leg_whose_latest_record_is_cancelled(answer):
    def make_leg(dep_time, origin, dest, dep_delay, arr_delay, **overrides):
        return dict(
            crs_dep_time=dep_time,
            origin=origin,
            dest=dest,
            dep_delay=dep_delay,
            arr_delay=arr_delay,
            **overrides
        )

    records = [
        make_leg("0600", "A", "B", 0, 40),
        make_leg("0700", "B", "X", 1, 1),
        make_leg("0700", "B", "X", 1, 1, **CANCELLED),
    ]
    records += [
        make_leg("0900", "B", "C", 25, 15),
        make_leg("1200", "C", "A", -4, None),
        make_leg("1500", "A", "B", 30, 30),
    ]
    records += [make_leg("0600", "B", "A", 30, 30, flight_date=date(2007, 7, 2))]
    assert answer("aircraft_turnarounds", records) == [
        ("B", 1, 1, 1, 25),
        ("C", 1, 1, 0, 0),
    ]


def test_chronic_delay_streak_spans_years_and_resets_at_exactly_half_late(answer):
    chronic_delays = (31, 31, 31, 30, None)
    delays_by_month = {
        (2006, 12): chronic_delays,
        (2007, 1): chronic_delays,
        (2007, 2): (*chronic_delays, 0),
        (2007, 3): chronic_delays,
    }
    delays_by_month[2007, 4] = (99,) * 4
    records = [
        row
        for (y, m), minutes in delays_by_month.items()
        for row in make_delayed_records(*minutes, flight_year=y, flight_month=m)
    ]
    assert [row[4:] for row in answer("chronically_late_flights", records)] == [
        (2006, 12, 5, 3, 1),
        (2007, 1, 5, 3, 2),
        (2007, 3, 5, 3, 1),
    ]
