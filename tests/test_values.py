import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array_intersect, col, size

from onblocks.functions.clocks import hhmm_to_minute_of_day
from onblocks.functions.keys import key_month, key_range
from onblocks.functions.minute_blocks import (
    block_ids_containing,
    block_ids_covering_range,
)
from onblocks.functions.tallies import (
    exact_mean,
    mean_as_double,
    round_nearest,
    round_up,
    agg_sum_count,
    sum_as_double,
    two_decimals,
)
from onblocks.functions.values import as_date, as_integer, as_number
from onblocks.workspace import create_local_df


def evaluate(spark, expression, inputs, data_type="string") -> dict:
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", expression(col("value"))).collect())


@pytest.mark.parametrize(
    ("expression", "readable", "unreadable"),
    [
        (
            as_integer,
            {"07": 7, "+7": 7, "-2147483648": -(2**31)},
            [" 7", "7\n", "7.0", "", "2147483648", "٣", None],
        ),
        (
            as_number,
            {" 8.00 ": 8.0, "1.2e1": 12.0, ".5": 0.5, "-7.": -7.0},
            ["NaN", "inf", "7,5", "1d", "1e999", "."],
        ),
        (
            as_date,
            {"2008-02-29": date(2008, 2, 29)},
            ["2007-02-29", "2007-1-05", "2007-01-05 ", "0000-01-01", "2007"],
        ),
        (
            key_month,
            {"Q0_2007_04": 4, "Q0_2007_12_x": 12, "__1": 1},
            ["Q0_2007", "Q0_2007_0", "Q0_2007_13", None],
        ),
        (
            key_range,
            {
                "9E": 0,
                "Dz": 0,
                "E": 1,
                "I_": 2,
                "Q0": 3,
                "T": 4,
                "_2007": 4,
                "aa": 4,
                "É": 4,
            },
            [],
        ),
        (
            lambda _: hhmm_to_minute_of_day("value"),
            {"0000": 0, "2359": 1439, "2400": 1440},
            ["2401", "0960", "930", "+930"],
        ),
    ],
)
def test_parses_valid_strings_and_returns_null_for_invalid(
    spark, expression, readable, unreadable
):
    expected = {**readable, **dict.fromkeys(unreadable)}
    assert evaluate(spark, expression, expected) == expected


def test_rounding(spark):
    expected_up = {10.1: 11, 10.0: 10, -2.5: -2, 1e30: 2**31 - 1, None: None}
    expected_nearest = {
        2.5: 3,
        -2.5: -2,
        10.4: 10,
        -2.6: -3,
        -1e30: -(2**31),
        None: None,
    }
    assert evaluate(spark, round_up, expected_up, "double") == expected_up
    assert (
        evaluate(spark, round_nearest, expected_nearest, "double") == expected_nearest
    )


def test_two_decimals_rounds_half_away_from_zero(spark):
    values = [
        Decimal(thousandths) / 1000 for thousandths in range(-4995, 200000, 10)
    ] + [Decimal("-0.001")]
    expected = {
        float(value): str(value.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in values
    }
    assert evaluate(spark, two_decimals, expected, "double") == expected


def test_mean_avoids_floating_point_error_when_rounding_up(spark):
    delays = [2.2, 0.6, 0.2]
    assert (delays[0] + delays[1] + delays[2]) / 3 > 1
    df = create_local_df(spark, [(delay,) for delay in delays], "delay double")
    assert df.agg(round_up(mean_as_double(agg_sum_count("delay")))).first()[0] == 1


@pytest.mark.parametrize(
    ("delays", "expected"),
    [
        ([10000000, -9999999.99], (1, 0, "0.01")),
        ([20000000.3, -10000000.1, -10000000.2], (0, 0, "0.00")),
        ([1.7e308, -7.5, -1.7e308], (-2, -2, "-2.50")),
        ([99999999.5, 99999999.5, 99999999.5], (100000000, 100000000, "99999999.50")),
        ([-99999999.5, -99999999.5], (-99999999, -99999999, "-99999999.50")),
        ([1e8, -6e7, -4e7], (0, 0, "0.00")),
        ([1e8, -6e7, -6e7], (-6666666, -6666667, "-6666666.67")),
        ([2e9, 1e-18], (1000000001, 1000000000, "1000000000.00")),
        ([2e25, -0.01], (2**31 - 1, 2**31 - 1, "1" + "0" * 25 + ".00")),
    ],
)
def test_large_delays_cancel_and_round_exactly(spark, delays, expected):
    df = create_local_df(spark, [(float(delay),) for delay in delays], "delay double")
    mean_df = df.agg(exact_mean(agg_sum_count("delay")).alias("mean"))
    rounded_cols = [
        round_fn(col("mean")) for round_fn in (round_up, round_nearest, two_decimals)
    ]
    assert mean_df.select(rounded_cols).first() == expected


def test_exact_mean_matches_fraction_arithmetic_across_magnitudes(spark):
    rng = random.Random(0)
    groups = [
        [
            f"{rng.randint(-999, 999)}e{rng.choice([-9, -2, 0, 6, 7, 8, 14])}"
            for _ in range(rng.randint(1, 7))
        ]
        for _ in range(300)
    ]
    delays = [
        (group_id, float(value))
        for group_id, values in enumerate(groups)
        for value in values
    ]
    df = create_local_df(spark, delays, "no int, x double")
    for group_id, mean in (
        df.groupBy("no").agg(exact_mean(agg_sum_count("x"))).collect()
    ):
        actual = Fraction(mean) * 10**18
        expected = sum(map(Fraction, groups[group_id])) / len(groups[group_id]) * 10**18
        assert (math.floor(actual), math.ceil(actual)) == (
            math.floor(expected),
            math.ceil(expected),
        )


def test_agg_sum_count_handles_extreme_values_and_nulls(spark):
    df = create_local_df(spark, [(1e300,), (3.0,), (None,), (1e-300,)], "delay double")
    sum_count = agg_sum_count("delay")
    assert tuple(df.agg(sum_count["flights"], sum_as_double(sum_count)).first()) == (
        3,
        1e300,
    )


@pytest.mark.parametrize("length", [1, 2, 64, 151])
def test_minute_shares_exactly_one_block_with_each_containing_range(spark, length):
    pairs_df = spark.range(300 * 500).selectExpr(
        "int(id % 300) AS first", "int(id DIV 300) AS minute"
    )
    shared_block_ids = array_intersect(
        block_ids_containing(col("minute"), length),
        block_ids_covering_range(col("first"), length),
    )
    in_range = col("minute").between(col("first"), col("first") + length - 1)
    assert pairs_df.where(size(shared_block_ids) != in_range.cast("int")).isEmpty()
