"""Test hand-calculated boundary cases and hubs with too many flights for a pairwise join."""

from datetime import date, datetime, timedelta

import pytest

from onblocks.plans.operations import aircraft, airports, connections, trips
from tests.compare import collect_sorted_rows
from tests.made_up import make_df, make_records_df

FLIGHTS_EACH_WAY = 300_000


@pytest.fixture
def busy_hub(spark):
    """Generate synthetic flights forming 90 billion connections at one hub on one day. A third arrive an hour late."""
    return spark.range(2 * FLIGHTS_EACH_WAY).selectExpr(
        "id AS record_id",
        "'Q0' AS carrier",
        "date'2007-07-01' AS flight_date",
        "'0.00' AS cancelled",
        "if(id % 2 = 0, 'ORD', 'HUB') AS origin",
        "if(id % 2 = 0, 'HUB', 'JFK') AS dest",
        *[f"'1000' AS {name}" for name in ("crs_arr_time", "arr_time")],
        *[f"'1100' AS {name}" for name in ("crs_dep_time", "dep_time")],
        *[
            f"if(id % 6 = 0, 60, 0) AS {name}"
            for name in ("arr_delay", "arr_delay_minutes")
        ],
        "0 AS dep_delay",
    )


def test_busy_hub_connections_are_counted_without_pairwise_join(busy_hub):
    pairs = FLIGHTS_EACH_WAY**2
    assert collect_sorted_rows(trips.summarise_two_leg_trips(busy_hub)) == [
        (date(2007, 7, 1), "HUB", pairs, pairs * 20, 20.0, 20.0)
    ]
    assert collect_sorted_rows(trips.find_best_connections(busy_hub)) == [
        ("ORD", "JFK", "HUB", pairs, 20.0, 1)
    ]
    assert collect_sorted_rows(connections.count_missed_connections(busy_hub)) == [
        ("Q0", "HUB", pairs, 0, pairs // 3, 1 / 3)
    ]


def test_layover_and_transfer_bounds(spark):
    inbound = {"dest": "HUB", "crs_arr_time": "1000", "arr_delay": 11}
    departures = [
        ("1029", 0),
        ("1030", 0),
        ("1030", 1),
        ("1031", None),
        ("1300", 0),
        ("1301", 0),
    ]
    outbound = [
        {"origin": "HUB", "crs_dep_time": dep_time, "dep_delay": delay}
        for dep_time, delay in departures
    ]
    cancelled = {"origin": "HUB", "crs_dep_time": "1030", "cancelled": "1.00"}
    assert collect_sorted_rows(
        connections.count_missed_connections(
            make_records_df(spark, [inbound, *outbound, cancelled])
        )
    ) == [("AA", "HUB", 5, 1, 1, 0.4)]


def test_self_loop_flight_connects_to_its_duplicate_but_not_itself(spark):
    self_loop = {
        "origin": "HUB",
        "dest": "HUB",
        "crs_arr_time": "1000",
        "crs_dep_time": "1100",
        "arr_delay": 50,
    }
    assert (
        collect_sorted_rows(
            connections.count_missed_connections(make_records_df(spark, [self_loop]))
        )
        == []
    )
    assert collect_sorted_rows(
        connections.count_missed_connections(make_records_df(spark, [self_loop] * 2))
    ) == [("AA", "HUB", 2, 0, 2, 1.0)]
    min_transfer_df = make_records_df(spark, [{**self_loop, "arr_delay": 40}] * 2)
    assert collect_sorted_rows(
        connections.count_missed_connections(min_transfer_df)
    ) == [("AA", "HUB", 2, 0, 0, 0.0)]


def test_departure_queue_spans_midnight(spark):
    departures = [("2335", 0), ("2336", 0), ("2400", 6), ("2300", 66)]
    records = [
        {"crs_dep_time": dep_time, "dep_delay": delay, "taxi_out": 10}
        for dep_time, delay in departures
    ]
    assert collect_sorted_rows(
        airports.compute_taxi_time_by_queue(make_records_df(spark, records))
    ) == [("ORD", 0, 1, 10), ("ORD", 1, 3, 10)]


def test_flight_counts_on_each_airborne_day_excluding_landing_minute(spark):
    lookup = make_df(
        spark, "airports", [{"airport": "ORD", "utc_offset_minutes": -360}]
    )

    def collect_peaks(*air_times):
        records = [
            {"crs_dep_time": "1700", "taxi_out": 0, "air_time": minutes}
            for minutes in air_times
        ]
        return [
            row[1:]
            for row in collect_sorted_rows(
                airports.find_airborne_peaks(make_records_df(spark, records), lookup)
            )
        ]

    assert collect_peaks(60) == [(1, datetime(2007, 7, 1, 23))]
    assert collect_peaks(60, 61) == [
        (2, datetime(2007, 7, 1, 23)),
        (1, datetime(2007, 7, 2)),
    ]


def test_knock_on_delay_chain_spans_multiple_months(spark):
    shuttle_legs = [
        {
            "flight_date": date(2007, 11, 20) + timedelta(days=leg),
            "origin": "AB"[leg % 2],
            "dest": "BA"[leg % 2],
            "arr_delay": 0 if leg in (2, 5, 89) else 9,
            "late_aircraft_delay": 2,
        }
        for leg in range(91)
    ]
    assert collect_sorted_rows(
        aircraft.find_knock_on_roots(make_records_df(spark, shuttle_legs))
    ) == [
        (1, "T1", "A", 2, 4, 3),
        (4, "T1", "B", 2, 4, 6),
        (7, "T1", "A", 83, 166, 90),
    ]
