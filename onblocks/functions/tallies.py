"""Exact counts, sums and means of delays parsed from text.

Floating-point sums depend on row order, and a difference in the last bit can shift a rounded mean by a whole minute.
To keep results deterministic, each delay is formatted with 18 decimal places and split into limbs (fixed-width digit
groups), and each limb is summed as an integer. The resulting sum/count struct contains:

* `flights`: the number of delays.
* `limbs`: the per-limb sums, least significant first. They can hold the sum of a trillion finite doubles of any size.

Sum/count structs can be persisted, merged and subtracted. Limbs are only combined in the long division for the mean.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    count,
    expr,
    floor,
    lit,
    when,
)

_LIMB_TYPE = "decimal(38, 0)"
SUM_COUNT_TYPE = f"struct<flights: bigint, limbs: array<{_LIMB_TYPE}>>"

_DECIMALS, _LIMB_DIGITS, _LIMBS = 18, 26, 13
_LIMB_BASE = 10**_LIMB_DIGITS
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

# High-precision decimal division is slow, so drop the high-order zero limbs.
_USED_LIMBS_SQL = "slice(tally.limbs, 1, 1 + array_max(transform(tally.limbs, (limb, number) -> if(limb = 0, 0, number))))"

# Computes sum / count as a string with 18 decimal places, plus a sticky digit that is 1 for a nonzero remainder. The
# magnitude is whichever of the sum and its negation has a non-negative final carry; long division starts at that carry.
_QUOTIENT_SQL = f"""tally -> transform(
    filter(
        transform(array(1, -1), sign -> aggregate(
            {_USED_LIMBS_SQL},
            named_struct('sign', sign, 'carry', 0::{_LIMB_TYPE}, 'limbs', array()::array<{_LIMB_TYPE}>),
            (done, limb) -> named_struct(
                'sign', sign,
                'carry', ((limb * sign + done.carry - pmod(limb * sign + done.carry, {_LIMB_BASE})) / {_LIMB_BASE})::{_LIMB_TYPE},
                'limbs', array_prepend(done.limbs, pmod(limb * sign + done.carry, {_LIMB_BASE})::{_LIMB_TYPE})))),
        carried -> carried.carry >= 0),
    size -> if(size.sign < 0, '-', '') || aggregate(
        array_prepend(size.limbs, size.carry),
        named_struct('rest', 0::{_LIMB_TYPE}, 'digits', ''),
        (done, limb) -> transform(array(done.rest * {_LIMB_BASE} + limb), part -> named_struct(
            'rest', (part % tally.flights)::{_LIMB_TYPE},
            'digits', done.digits || lpad(
                ((part - part % tally.flights) / tally.flights)::{_LIMB_TYPE}::string, {_LIMB_DIGITS}, '0')))[0],
        done -> regexp_replace(done.digits, '^0*(.+)(.{{{_DECIMALS}}})$', '$1.$2')
            || if(done.rest > 0, '1', '0')))[0]"""

# Rounding needs only three decimal places. To round up, trailing nines become zeros and the preceding digit is incremented.
_TWO_DECIMALS_SQL = """mean -> transform(
    array(regexp_replace(mean || '000', '-?(.+)[.](...).*', '0$1$2')),
    digits -> regexp_extract(mean, '^-?', 0) || regexp_replace(
        if(
            right(digits, 1) < '5',
            digits,
            regexp_extract(digits, '(.*)[0-8]9*.$')
                || translate(regexp_extract(digits, '.*([0-8]9*.)$'), '0123456789', '1234567890')),
        '^0*(.+)(..).$',
        '$1.$2'))[0]"""

_CLAMP_TO_INT_SQL = f"""mean -> CASE
    WHEN double(mean) > {_INT_MAX} THEN {_INT_MAX}
    WHEN double(mean) < {_INT_MIN} THEN {_INT_MIN}
    ELSE mean::decimal(30, {_DECIMALS + 1}) END"""


def agg_sum_count(delay_col: str, weight: str = "1") -> Column:
    """Aggregate delays into a sum/count struct, ignoring nulls. Each row counts `weight` times; -1 retracts it."""
    digits_sql = f"replace(format_string('%.{_DECIMALS}f', abs({delay_col})), '.')"
    limb_exprs = [
        f"""sum(CASE WHEN abs({delay_col}) >= 1e{_LIMB_DIGITS * i - _DECIMALS} THEN
            substring({digits_sql}, -{_LIMB_DIGITS * (i + 1)}, {_LIMB_DIGITS})::{_LIMB_TYPE}
            * if({delay_col} < 0, -{weight}, {weight}) END)""" for i in range(_LIMBS)
    ]
    return _build_sum_count(f"sum(nvl2({delay_col}, {weight}, 0))", limb_exprs)


def agg_sum_count_by(
    df: DataFrame, group_cols: Sequence[str], delay_col: str
) -> DataFrame:
    """Compute each group's sum/count struct as `delays`. Pre-aggregates so only distinct delays are split into limbs."""
    counts_df = df.groupBy(*group_cols, delay_col).agg(count("*").alias("times"))
    return counts_df.groupBy(*group_cols).agg(
        agg_sum_count(delay_col, "times").alias("delays")
    )


def merge_sum_counts(sum_count_col: str, window_sql: str | None = None) -> Column:
    """Merge sum/count structs across a group, or over a SQL window specification if given, ignoring nulls."""
    over_clause = f"OVER ({window_sql})" if window_sql else ""
    limb_exprs = [
        f"sum({sum_count_col}.limbs[{i}]) {over_clause}" for i in range(_LIMBS)
    ]
    return _build_sum_count(f"sum({sum_count_col}.flights) {over_clause}", limb_exprs)


def sum_as_double(sum_count: Column) -> Column:
    """Return the sum from a sum/count struct as the nearest double."""
    return mean_as_double(sum_count.withField("flights", lit(1)))


def exact_mean(sum_count: Column) -> Column:
    """Return the mean as a decimal string that rounds the same way as the true mean, or null if there are no delays."""
    return when(sum_count["flights"] > 0, _apply(_QUOTIENT_SQL, sum_count))


def mean_as_double(sum_count: Column) -> Column:
    """Return the mean from a sum/count struct as the nearest double, or null if there are no delays."""
    return exact_mean(sum_count).cast("double")


def round_up(mean: Column) -> Column:
    """Round to a whole minute toward positive infinity."""
    return ceil(_apply(_CLAMP_TO_INT_SQL, mean)).cast("int")


def round_nearest(mean: Column) -> Column:
    """Round to the nearest minute, with ties toward positive infinity: 2.5 becomes 3 and -2.5 becomes -2."""
    return floor(_apply(_CLAMP_TO_INT_SQL, mean) + expr("0.5BD")).cast("int")


def two_decimals(mean: Column) -> Column:
    """Round a decimal string to two places, e.g. '15.00', with ties away from zero. A negative mean keeps its sign."""
    return _apply(_TWO_DECIMALS_SQL, mean.cast("string"))


def _apply(lambda_sql: str, value: Column) -> Column:
    """Apply a SQL lambda to `value`, which is evaluated once no matter how often the lambda references it."""
    return call_function("transform", array(value), expr(lambda_sql))[0]


def _build_sum_count(count_sql: str, limb_exprs: list[str]) -> Column:
    limbs_sql = f"transform(array({', '.join(limb_exprs)}), limb -> coalesce(limb, 0))"
    return expr(
        f"named_struct('flights', coalesce({count_sql}, 0), 'limbs', {limbs_sql})"
    )
