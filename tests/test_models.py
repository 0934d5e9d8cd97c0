import itertools
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from onblocks.catalog import get_reference_sql
from onblocks.errors import JobError
from onblocks.operators.records import filter_flown
from onblocks.plans.models import (
    anomalies,
    clusters,
    effects,
    forecast,
    prediction,
    queries,
)
from onblocks.sources.datasets import read_dataset
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.made_up import make_records_df

IN_SCORING_PERIOD = {"flight_date": date(2008, 3, 1)}


@pytest.fixture
def sample(spark, sample_dir):
    return read_dataset(spark, sample_dir, "flight_records")


def with_altered_labels(records_df):
    """Add 500 minutes to arrival delays in the scoring period (2008 onward)."""
    is_scored = col("flight_date") >= prediction.SCORING_START_DATE
    label_cols = ("arr_delay", "arr_delay_minutes")
    return records_df.withColumns(
        {name: col(name) + when(is_scored, 500).otherwise(0) for name in label_cols}
    )


def test_late_arrival_model_meets_auc_threshold_without_label_leakage(sample, tmp_path):
    scored_pdf = prediction.late_arrival_chances(
        sample, str(tmp_path / "one")
    ).toPandas()
    late_count = scored_pdf.was_late.sum()
    auc = (
        scored_pdf.late_probability.rank()[scored_pdf.was_late].mean()
        - (late_count + 1) / 2
    ) / (len(scored_pdf) - late_count)
    assert auc > 0.65
    assert scored_pdf.late_probability.mean() == pytest.approx(
        scored_pdf.was_late.mean(), abs=0.05
    )

    rescored_df = prediction.late_arrival_chances(
        with_altered_labels(sample), str(tmp_path / "two")
    ).drop("was_late")
    assert_same_rows(
        collect_sorted_rows(rescored_df),
        scored_pdf.drop(columns="was_late").itertuples(index=False),
    )


def test_arrival_delay_model_beats_departure_delay_baseline_without_label_leakage(
    sample, tmp_path
):
    flights_pdf = filter_flown(
        sample, "flight_date", "dep_delay", "arr_delay"
    ).toPandas()
    added_delay = flights_pdf.arr_delay - flights_pdf.dep_delay
    is_training = flights_pdf.flight_date < prediction.SCORING_START_DATE
    scored_pdf = prediction.arrival_delay_estimates(
        sample, str(tmp_path / "one")
    ).toPandas()
    assert set(scored_pdf.record_id) == set(flights_pdf.record_id[~is_training])
    baseline_mae = (
        (added_delay[~is_training] - added_delay[is_training].mean()).abs().mean()
    )
    assert (
        scored_pdf.arr_delay - scored_pdf.predicted_delay
    ).abs().mean() < 0.8 * baseline_mae

    rescored_df = prediction.arrival_delay_estimates(
        with_altered_labels(sample), str(tmp_path / "two")
    ).drop("arr_delay")
    assert_same_rows(
        collect_sorted_rows(rescored_df),
        scored_pdf.drop(columns="arr_delay").itertuples(index=False),
    )


@pytest.mark.parametrize(
    "predict", [prediction.late_arrival_chances, prediction.arrival_delay_estimates]
)
@pytest.mark.parametrize("delay", [0, 60])
def test_model_trained_on_one_flight_scores_unseen_feature_values(
    spark, tmp_path, predict, delay
):
    unseen_record = {
        **IN_SCORING_PERIOD,
        "carrier": None,
        "origin": "new",
        "crs_dep_time": "x",
        "distance": -(2**31),
        "taxi_out": 999,
    }
    records_df = make_records_df(
        spark,
        [
            {"arr_delay": delay, "arr_delay_minutes": delay},
            IN_SCORING_PERIOD,
            unseen_record,
        ],
    )
    expected = (
        delay if predict is prediction.arrival_delay_estimates else float(delay >= 15)
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(predict(records_df, str(tmp_path / "model")))
    ] == pytest.approx([expected] * 2)


@pytest.mark.parametrize(
    "predict", [prediction.late_arrival_chances, prediction.arrival_delay_estimates]
)
def test_scores_are_finite_for_edge_cases_and_empty_without_training_data(
    spark, awkward_dir, tmp_path, predict
):
    scored_rows = collect_sorted_rows(
        predict(
            read_dataset(spark, awkward_dir, "flight_records"), str(tmp_path / "model")
        )
    )
    assert scored_rows and np.isfinite([row[-1] for row in scored_rows]).all()
    assert (
        collect_sorted_rows(
            predict(
                make_records_df(spark, [IN_SCORING_PERIOD]), str(tmp_path / "unused")
            )
        )
        == []
    )


def test_regression_is_robust_to_outliers_and_extrapolates_long_taxi_times(
    spark, tmp_path
):
    inliers = [
        {"taxi_out": taxi, "arr_delay": taxi - 15 + noise}
        for taxi in range(5, 45)
        for noise in (-4, 0, 4)
    ]
    # Synthetic recording errors: one in a feature and one in the label.
    outliers = [{"taxi_out": 9999, "arr_delay": 0}, {"taxi_out": 10, "arr_delay": 9000}]
    records_df = make_records_df(
        spark,
        [
            *inliers,
            *outliers,
            *({**IN_SCORING_PERIOD, "taxi_out": taxi} for taxi in (300, 301)),
        ],
    )
    delay_at_300, delay_at_301 = (
        row[-1]
        for row in collect_sorted_rows(
            prediction.arrival_delay_estimates(records_df, str(tmp_path / "model"))
        )
    )
    assert delay_at_300 == pytest.approx(285, rel=0.07)
    assert delay_at_301 - delay_at_300 == pytest.approx(1, rel=0.07)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_effects_match_closed_form_ridge_solution(spark, request, folder):
    records_df = read_dataset(spark, request.getfixturevalue(folder), "flight_records")
    valid_df = filter_flown(records_df, "carrier", "origin", "arr_delay_minutes").where(
        "flight_month BETWEEN 1 AND 12"
    )
    flights_pdf = valid_df.selectExpr(
        "carrier", "origin", "string(flight_month) AS month", "arr_delay_minutes"
    ).toPandas()
    delays = flights_pdf.pop("arr_delay_minutes").astype(float)
    design = pd.get_dummies(flights_pdf, prefix_sep="=", dtype=float).assign(base=1.0)
    penalties = np.diag(np.where(design.columns == "base", 0.0, 50.0))
    coefficients = pd.Series(
        np.linalg.solve(design.T @ design + penalties, design.T @ delays),
        design.columns,
    )

    expected = []
    for factor in flights_pdf:
        other_cols = [name for name in design if not name.startswith(f"{factor}=")]
        baseline = (design[other_cols] @ coefficients[other_cols]).mean()
        for value, group in delays.groupby(flights_pdf[factor]):
            expected.append(
                (
                    factor,
                    value,
                    len(group),
                    group.mean(),
                    baseline + coefficients[f"{factor}={value}"],
                )
            )
    assert_same_rows(
        collect_sorted_rows(effects.compute_adjusted_delays(records_df)), expected
    )


def test_effects_stay_accurate_for_high_cardinality_factors(spark):
    # With one flight per origin, each origin's deviation from the overall mean of 51 shrinks to 1/51 of its raw value.
    records_df = make_records_df(
        spark,
        [
            {"origin": f"O{index}", "arr_delay_minutes": index % 2 * 102}
            for index in range(5000)
        ],
    )
    origins_df = (
        effects.compute_adjusted_delays(records_df)
        .where("factor = 'origin'")
        .select("raw_delay", "adjusted_delay")
    )
    assert_same_rows(
        collect_sorted_rows(origins_df), [(0.0, 50.0), (102.0, 52.0)] * 2500
    )


def test_effects_raise_error_when_not_converged(sample):
    with pytest.raises(JobError, match="did not settle"):
        effects.compute_adjusted_delays(sample, max_passes=2)


def test_constant_delays_produce_zero_effects(spark):
    records_df = make_records_df(
        spark, [{"carrier": code, "arr_delay_minutes": 7} for code in ("A=1", "")]
    )
    assert collect_sorted_rows(effects.compute_adjusted_delays(records_df)) == [
        ("carrier", "", 1, 7.0, 7.0),
        ("carrier", "A=1", 1, 7.0, 7.0),
        ("month", "7", 2, 7.0, 7.0),
        ("origin", "ORD", 2, 7.0, 7.0),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_airports_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records_df = read_dataset(spark, data_dir, "flight_records")
    clusters_df = clusters.cluster_airports_by_delay(records_df)
    assert_matches_sql(
        clusters_df.drop("cluster_no"),
        get_reference_sql(queries.airport_delay_clusters, "late_shares"),
        data_dir,
    )
    assert collect_sorted_rows(
        clusters.cluster_airports_by_delay(records_df.repartition(3))
    ) == collect_sorted_rows(clusters_df)

    rows = np.array([row[1:] for row in collect_sorted_rows(clusters_df)])
    points = rows[:, :3]
    labels = rows[:, 3].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
            for label in range(4)
        ]
    )
    assigned_distances = distances[labels, np.arange(len(points))]
    assert assigned_distances == pytest.approx(distances.min(axis=0))
    assert (assigned_distances**2).sum() <= 0.7 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    flights = [
        {"origin": code, "dep_delay": delay}
        for code, delay in (("A", 15), ("B", 0), ("C", 15))
    ] * 20
    clusters_df = clusters.cluster_airports_by_delay(
        make_records_df(spark, [*flights, {"origin": "rare"}])
    )
    assert collect_sorted_rows(clusters_df) == [
        ("A", 1.0, 1.0, 1.0, 1),
        ("B", 0.0, 0.0, 0.0, 0),
        ("C", 1.0, 1.0, 1.0, 1),
    ]


def test_forecast_recovers_level_and_seasonality(spark):
    rng = random.Random(0)
    levels = {"A": 10, "B": 25, "C": 40}
    seasonality = {12: 12, 1: 6}
    months = [date(year, month, 1) for year in (2006, 2007) for month in range(1, 13)][
        :-1
    ]
    flights = [
        {
            "carrier": code,
            "flight_date": day,
            "arr_delay_minutes": levels[code] + seasonality.get(day.month, 0) + noise,
        }
        for code, day in itertools.product(levels, months)
        for noise in rng.choices(range(-8, 9), k=150)
    ]
    forecasts = forecast.forecast_delays(make_records_df(spark, flights)).collect()

    periods = [(2007, 12), (2008, 1), (2008, 2)]
    assert sorted(row[:3] for row in forecasts) == [
        (code, *period) for code in levels for period in periods
    ]
    for row in forecasts:
        expected = levels[row.carrier] + seasonality.get(row.flight_month, 0)
        assert row.forecast_delay == pytest.approx(expected, abs=1.5)
        assert row.low_delay < expected < row.high_delay


def test_forecast_beats_naive_baseline_on_held_out_months(sample):
    backtest_pdf = forecast.backtest_forecast(sample).toPandas()
    assert set(backtest_pdf.flight_month) == {4, 5, 6}
    mae = (
        backtest_pdf[["forecast_delay", "last_known_delay"]]
        .sub(backtest_pdf.actual_delay, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_delay < 0.9 * mae.last_known_delay
    assert (
        backtest_pdf.actual_delay.between(
            backtest_pdf.low_delay, backtest_pdf.high_delay
        ).mean()
        > 0.85
    )


@pytest.mark.parametrize(
    ("day", "copies"),
    [(date(2070, 1, 5), 1), (date(2008, 7, 5), 1), (date(2070, 1, 5), 900)],
)
def test_forecast_and_backtest_ignore_outlier_dates(spark, sample, day, copies):
    dirty_df = sample.union(
        make_records_df(spark, [{"carrier": "Q0", "flight_date": day}] * copies)
    )
    for job in (forecast.forecast_delays, forecast.backtest_forecast):
        assert_same_rows(
            collect_sorted_rows(job(dirty_df)), collect_sorted_rows(job(sample))
        )


def test_injected_anomalies_score_highest_on_expected_measure(sample):
    normal_df = (
        filter_flown(sample, "air_time", "taxi_in", "dep_time")
        .where("abs(arr_delay) < 5")
        .sort("record_id")
        .limit(1)
    )
    # Errors to inject into copies of a normal record, keyed by the measure expected to flag each one.
    injected_errors = {
        "taxi_in": {"taxi_in": 9000, "actual_elapsed_time": None},
        "elapsed_for_its_parts": {"taxi_in": 9000},
        "delay_minutes_for_delay": {"arr_delay_minutes": 8000},
        "air_time_for_distance": {"distance": 900_000},
    }
    records_df = sample
    for record_id, values in enumerate(injected_errors.values()):
        overrides = {
            name: lit(value)
            for name, value in {**values, "record_id": record_id}.items()
        }
        records_df = records_df.union(normal_df.withColumns(overrides))

    scores_pdf = anomalies.compute_anomaly_scores(records_df).toPandas()
    assert len(scores_pdf) == records_df.count()
    assert scores_pdf.score.notna().all() and scores_pdf.score.median() < 1.5
    assert dict(
        scores_pdf.nlargest(4, "score")[["record_id", "oddest_measure"]].values
    ) == dict(enumerate(injected_errors))
