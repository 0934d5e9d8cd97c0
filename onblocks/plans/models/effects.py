"""Ridge regression estimates of carrier, origin and month effects on arrival delay."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    substr,
    substring_index,
)

from onblocks.errors import JobError
from onblocks.functions.predicates import has_calendar_month
from onblocks.operators.records import (
    delay_aggregates,
    filter_flown,
    mean_delay_from_totals,
)
from onblocks.workspace import checkpoint, create_local_df

# Maps each factor to its source column.
FACTORS = {"carrier": "carrier", "origin": "origin", "month": "flight_month"}

# Convergence tolerance for each preconditioned residual, relative to the largest mean delay.
_TOLERANCE = 1e-12


def compute_adjusted_delays(
    records: DataFrame, penalty: float = 50.0, max_passes: int = 1000
) -> DataFrame:
    """Return the raw mean delay per carrier, origin and month, and the predicted mean if all flights had that level.

    The model is a ridge regression with one effect per factor level, minimising the squared errors plus `penalty`
    times the squared effects. Raises `JobError` if the solver does not converge within `max_passes` iterations.
    """
    levels = array(
        *[
            concat(lit(f"{factor}="), col(name).cast("string"))
            for factor, name in FACTORS.items()
        ]
    )
    # Flight counts and delay totals per pair of levels are sufficient to build the normal equations.
    level_pairs = checkpoint(
        filter_flown(records, "carrier", "origin", "arr_delay_minutes")
        .where(has_calendar_month())
        .groupBy(*FACTORS.values())
        .agg(*delay_aggregates())
        .withColumn("level", explode(levels))
        .withColumn("other", explode(levels))
        .groupBy("level", "other")
        .agg(
            F.sum("flights").alias("flights"), F.sum("total_delay").alias("total_delay")
        )
    )
    level_effects = (
        level_pairs.where("level = other")
        .join(_fit_effects(level_pairs, penalty, max_passes), "level")
        .withColumn("factor", substring_index("level", "=", 1))
    )
    # Predictions average to the overall mean, so fixing a factor replaces its mean effect with that level's effect.
    factor_window = Window.partitionBy("factor")
    baseline_total = col("total_delay") - col("effect") * col("flights")
    return level_effects.select(
        "factor",
        substr("level", length("factor") + 2).alias("factor_value"),
        "flights",
        mean_delay_from_totals().alias("raw_delay"),
        (
            F.sum(baseline_total).over(factor_window)
            / F.sum("flights").over(factor_window)
            + col("effect")
        ).alias("adjusted_delay"),
    )


def _fit_effects(level_pairs: DataFrame, penalty: float, max_passes: int) -> DataFrame:
    """Solve the normal equations by conjugate gradients. The matrix stays distributed; only vectors are collected."""
    totals = level_pairs.where("level = other").toArrow().sort_by("level")
    levels = totals["level"].to_pylist()
    flights = totals["flights"].to_numpy()
    delays = totals["total_delay"].to_numpy()
    total_flights = max(flights.sum() // len(FACTORS), 1)

    def to_effects_df(effects: np.ndarray) -> DataFrame:
        return create_local_df(
            level_pairs.sparkSession,
            zip(levels, effects, strict=True),
            "level string, effect double",
        )

    def matvec(effects: np.ndarray) -> np.ndarray:
        terms = level_pairs.join(
            to_effects_df(effects).toDF("other", "effect"), "other"
        )
        sums = (
            terms.groupBy("level")
            .agg(F.sum(col("flights") * col("effect")))
            .toArrow()
            .sort_by("level")
        )
        # The second term accounts for the intercept, which absorbs the effect common to all flights.
        return (
            sums[1].to_numpy()
            - flights * (flights @ effects / total_flights)
            + penalty * effects
        )

    def has_converged(residual: np.ndarray) -> bool:
        return bool(
            (
                np.abs(residual) / diagonal
                <= _TOLERANCE * np.abs(delays / flights).max(initial=1)
            ).all()
        )

    rhs = delays - flights * (delays.sum() / len(FACTORS) / total_flights)
    diagonal = flights + penalty
    effects, residual, direction, prev_rho = np.zeros(len(levels)), rhs, 0.0, 1.0
    for _ in range(max_passes):
        if has_converged(residual):
            # The running residual accumulates rounding error, so confirm convergence against the true residual.
            residual, direction = rhs - matvec(effects), 0.0
            if has_converged(residual):
                return to_effects_df(effects)
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
        prev_rho = rho
        matrix_product = matvec(direction)
        step_size = rho / (direction @ matrix_product)
        effects, residual = (
            effects + step_size * direction,
            residual - step_size * matrix_product,
        )
    raise JobError(f"the delay effects did not settle in {max_passes} passes")
