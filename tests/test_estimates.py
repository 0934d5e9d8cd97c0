import bisect
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from onblocks.operators.records import (
    CARRIER_PERIOD,
    filter_flown,
    filter_monthly_arrivals,
)
from onblocks.plans.estimates import sampling, sketches
from onblocks.sources.datasets import read_dataset
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import make_records_df


@pytest.fixture(params=["sample_dir", "awkward_dir", "large groups"])
def records(spark, request):
    if request.param != "large groups":
        return read_dataset(
            spark, request.getfixturevalue(request.param), "flight_records"
        )
    # Synthetic groups, large enough that the sketches are no longer exact.
    return spark.range(120_000).selectExpr(
        "id AS record_id",
        "'0.00' AS cancelled",
        "'Q0' AS carrier",
        "'ORD' AS origin",
        "'JFK' AS dest",
        "2007 AS flight_year",
        "int(id % 3 + 1) AS flight_month",
        "string(id % 50000) AS tail_num",
        "int(pmod(hash(id), 9000)) AS arr_delay",
        "int(pow(pmod(hash(id), 100) / 10, 3)) AS arr_delay_minutes",
    )


def collect_values_by_key(df, key_cols, value_col) -> dict:
    return {
        tuple(row[:-1]): sorted(row[-1])
        for row in df.groupBy(*key_cols).agg(collect_list(value_col)).collect()
    }


def test_quantiles_are_observed_delays_within_rank_tolerance(records):
    key_cols = ("dest", "flight_year")
    groups = collect_values_by_key(
        filter_flown(records, *key_cols, "arr_delay"), key_cols, "arr_delay"
    )
    estimates = sketches.approx_arrival_delay_quantiles(records).collect()
    assert {row[:2]: row.flights for row in estimates} == {
        group: len(delays) for group, delays in groups.items()
    }
    for row in estimates:
        delays, tolerance = groups[row[:2]], 0.005 * row.flights + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect.bisect_left(delays, value) + 1
            max_rank = bisect.bisect_right(delays, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.flights <= max_rank + tolerance
            )


def test_monthly_and_yearly_distinct_aircraft_estimates_are_within_tolerance(
    records, tmp_path
):
    valid_df = filter_flown(records, "origin", "flight_year", "tail_num").where(
        "flight_month BETWEEN 1 AND 12"
    )
    key_cols = ("origin", "flight_year", "flight_month")
    groups = collect_values_by_key(
        valid_df.union(valid_df.withColumn("flight_month", lit(0))),
        key_cols,
        "tail_num",
    )
    sketches_df = sketches.write_aircraft_sketches(records, str(tmp_path))
    estimates = sketches.estimate_distinct_aircraft(sketches_df).collect()

    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 20_000
    assert {row[:3]: row.flights for row in estimates} == {
        group: len(tail_nums) for group, tail_nums in groups.items()
    }
    for row in estimates:
        assert row.aircraft == pytest.approx(len(set(groups[row[:3]])), rel=0.05)


@pytest.mark.parametrize(("others", "routes"), [(199, 2), (200, 1)])
def test_frequent_route_half_percent_threshold_is_inclusive(spark, others, routes):
    late_flights = [
        {"arr_delay_minutes": 15, "dest": dest} for dest in ["JFK"] + ["LAX"] * others
    ]
    assert (
        sketches.frequent_late_routes(make_records_df(spark, late_flights)).count()
        == routes
    )


def test_stratified_sample_selects_lowest_hashes_per_carrier_month(records):
    month_window = Window.partitionBy(*CARRIER_PERIOD)
    flight_count = F.count("*").over(month_window)
    sample_hash = pmod(xxhash64("record_id", lit(0)), lit(2**62))
    expected_df = (
        filter_monthly_arrivals(records)
        .withColumn("sample_weight", flight_count / ceil(flight_count / 10))
        .withColumn(
            "drawn",
            row_number().over(month_window.orderBy(sample_hash))
            <= ceil(flight_count / 10),
        )
        .where("drawn")
        .select("record_id", *CARRIER_PERIOD, "arr_delay_minutes", "sample_weight")
    )
    assert_same_rows(
        collect_sorted_rows(sampling.stratified_sample(records.repartition(3))),
        collect_sorted_rows(expected_df),
    )


def test_stratified_sample_estimates_mean_delay(spark, sample_dir):
    records_df = filter_monthly_arrivals(
        read_dataset(spark, sample_dir, "flight_records")
    )
    mean, stddev, count = records_df.selectExpr(
        "avg(arr_delay_minutes)", "std(arr_delay_minutes)", "count(*)"
    ).first()
    delays, weights = np.array(
        [row[-2:] for row in sampling.stratified_sample(records_df).collect()]
    ).T
    assert weights.sum() == pytest.approx(count)
    assert abs(np.average(delays, weights=weights) - mean) < 5 * stddev / math.sqrt(
        len(delays)
    )


def test_bootstrap_intervals_match_row_level_resampling(records):
    key_cols = ("carrier", "flight_year")
    groups = collect_values_by_key(
        filter_flown(records, *key_cols, "arr_delay_minutes"),
        key_cols,
        "arr_delay_minutes",
    )
    intervals = collect_sorted_rows(sampling.bootstrap_intervals(records))
    assert {row[:2] for row in intervals} == set(groups)
    assert (
        collect_sorted_rows(sampling.bootstrap_intervals(records.repartition(3)))
        == intervals
    )

    rng = np.random.default_rng(0)
    for *group, flight_count, mean, low, high in intervals:
        delays = np.array(groups[tuple(group)], float)
        assert (flight_count, mean) == (len(delays), pytest.approx(delays.mean()))
        assert delays.min() <= low <= high <= delays.max()
        if flight_count >= 100:
            means = [rng.choice(delays, flight_count).mean() for _ in range(2000)]
            std_error = delays.std() / math.sqrt(flight_count)
            assert [low, high] == pytest.approx(
                np.quantile(means, [0.025, 0.975]), abs=1.25 * std_error
            )
