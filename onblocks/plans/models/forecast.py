"""Forecasts of each carrier's monthly mean arrival delay."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    months_between,
    sequence,
    sqrt,
    struct,
    trunc,
    var_pop,
    year,
)

from onblocks.operators.records import filter_flown
from onblocks.workspace import checkpoint

# Monthly exponential decay factor for the weights used to estimate a carrier's level.
_DECAY = 0.9
# Pseudo-count of flights that shrinks seasonal effects and carrier levels toward the overall mean.
_PRIOR_FLIGHTS = 30
_Z_95 = 1.96

# Active months have at least this share of the flight-weighted mean monthly volume. A longer gap starts a new segment.
_MIN_TRAFFIC_SHARE = 0.05
_MAX_GAP_MONTHS = 12


def forecast_delays(
    records: DataFrame, horizon: int = 3, last_month: date | None = None
) -> DataFrame:
    """Forecast each carrier's mean delay, with a 95% interval, for the `horizon` months after `last_month`.

    `last_month` defaults to the last active month of the busiest continuous segment; later records are ignored.

    A forecast combines the carrier's level with the seasonal effect of the calendar month. A carrier's history covers
    each calendar month only once or twice, so seasonality is pooled across carriers. It is either additive or
    multiplicative, whichever fits the history better. The interval is estimated from historical residuals.
    """
    history = checkpoint(_monthly_history(records))
    return _forecast(
        history,
        horizon,
        last_month.replace(day=1) if last_month else _find_latest_active_month(history),
    )


def backtest_forecast(records: DataFrame, horizon: int = 3) -> DataFrame:
    """Hold out the last `horizon` months and return their forecasts with the actuals and a naive baseline."""
    history = checkpoint(_monthly_history(records))
    last_month = _find_latest_active_month(history, months_back=horizon)
    actuals = history.select(
        "carrier", *_year_month_columns(), "flights", col("delay").alias("actual_delay")
    )
    naive_baseline = (
        history.where(col("month") <= lit(last_month))
        .groupBy("carrier")
        .agg(max_by("delay", "month").alias("last_known_delay"))
    )
    forecasts = _forecast(history, horizon, last_month).join(naive_baseline, "carrier")
    return forecasts.join(actuals, ["carrier", "flight_year", "flight_month"])


def _monthly_history(records: DataFrame) -> DataFrame:
    """Aggregate flights and mean delay by carrier and month of `flight_date`, as the reported month may be wrong."""
    return (
        filter_flown(records, "carrier", "flight_date", "arr_delay_minutes")
        .groupBy("carrier", trunc("flight_date", "month").alias("month"))
        .agg(count("*").alias("flights"), avg("arr_delay_minutes").alias("delay"))
    )


def _find_latest_active_month(history: DataFrame, months_back: int = 0) -> date | None:
    """Return the busiest segment's last active month minus `months_back`, ignoring sparse or isolated outlier dates."""
    flights = col("flights").cast("double")
    month = col("month")
    monthly_totals = history.groupBy("month").agg(F.sum("flights").alias("flights"))
    weighted_mean_volume = (
        monthly_totals.agg(F.sum(flights * flights) / F.sum(flights)).first()[0] or 0
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy("month")
    is_new_segment = (
        months_between(month, lag(month).over(month_window)) > _MAX_GAP_MONTHS
    )
    segments = (
        monthly_totals.where(flights >= _MIN_TRAFFIC_SHARE * weighted_mean_volume)
        .withColumn("stretch", count_if(is_new_segment).over(month_window))
        .groupBy("stretch")
        .agg(struct(F.sum(flights), F.max(month).alias("last")).alias("traffic"))
    )
    return segments.agg(add_months(F.max("traffic")["last"], -months_back)).first()[0]


def _year_month_columns() -> list[Column]:
    return [year("month").alias("flight_year"), F.month("month").alias("flight_month")]


def _forecast(history: DataFrame, horizon: int, last_month: date | None) -> DataFrame:
    cutoff = lit(last_month).cast("date")
    history = history.where(col("month") <= cutoff).withColumn(
        "flight_month", F.month("month")
    )
    flights, delay = col("flights"), col("delay")
    overall_mean, variance = (
        history.agg(F.sum(flights * delay) / F.sum(flights), var_pop(delay))
        .fillna(0.0)
        .first()
    )

    fits = checkpoint(_fit_level_and_season(history, overall_mean, cutoff))
    prediction = (
        overall_mean
        + col("level")
        + coalesce("season", lit(0.0)) * _coupling_factor("level")
    )
    squared_error = (delay - prediction) ** 2
    losses = fits.groupBy("coupling").agg(
        F.sum(flights * squared_error).alias("misfit")
    )
    best_fit = fits.where(
        col("coupling")
        == losses.agg(F.min(struct("misfit", "coupling"))["coupling"]).first()[0]
    )

    # Add the overall variance as one extra squared error to keep the interval wide for short histories.
    margin = _Z_95 * sqrt((F.sum(squared_error) + variance) / count("*"))
    forecast_cols = {
        "forecast_delay": prediction,
        "low_delay": prediction - col("margin"),
        "high_delay": prediction + col("margin"),
    }
    return (
        best_fit.groupBy("carrier", "coupling", "level")
        .agg(margin.alias("margin"), count("*").cast("int").alias("history_months"))
        .withColumn("months_ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumn("month", add_months(cutoff, "months_ahead"))
        .select("*", *_year_month_columns())
        .join(
            best_fit.select("flight_month", "season").distinct(), "flight_month", "left"
        )
        .select(
            "carrier",
            "flight_year",
            "flight_month",
            "months_ahead",
            *[
                greatest(expr, lit(0.0)).alias(name)
                for name, expr in forecast_cols.items()
            ],
            "history_months",
        )
    )


def _fit_level_and_season(
    history: DataFrame, overall_mean: float, cutoff: Column
) -> DataFrame:
    """Return the history once per `coupling`, adding the month's `season` and the carrier's `level` above the mean.

    A coupling of 0 gives additive seasonality, and a coupling of 1 / `overall_mean` gives multiplicative seasonality.
    """
    flights = col("flights")
    deviation = col("delay") - overall_mean
    carrier_window = Window.partitionBy("coupling", "carrier")
    month_window = Window.partitionBy("coupling", "flight_month")

    recency = F.pow(_DECAY, months_between(cutoff, "month"))
    # Scale the weights to sum to Kish's effective sample size (ESS), so they are comparable to the prior pseudo-count.
    ess_scale = F.sum(flights * recency).over(carrier_window) / (
        F.sum(flights * recency**2).over(carrier_window) + 1e-9
    )

    def estimate_effect(
        residual: Column, weight: Column, scale: Column | int, window: WindowSpec
    ) -> Column:
        return F.sum(weight * residual).over(window) / (
            F.sum(weight * scale).over(window) + _PRIOR_FLIGHTS
        )

    return (
        history.withColumn("coupling", explode(lit([0.0, 1 / max(overall_mean, 1.0)])))
        .withColumn("usual", estimate_effect(deviation, flights, 1, carrier_window))
        .withColumn("weight", flights * recency * ess_scale)
        .withColumn(
            "season",
            estimate_effect(
                deviation - col("usual"),
                flights,
                _coupling_factor("usual"),
                month_window,
            ),
        )
        .withColumn(
            "level",
            estimate_effect(
                deviation - col("season"),
                col("weight"),
                _coupling_factor("season"),
                carrier_window,
            ),
        )
    )


def _coupling_factor(other_effect_col: str) -> Column:
    return greatest(1 + col("coupling") * col(other_effect_col), lit(0.0))
