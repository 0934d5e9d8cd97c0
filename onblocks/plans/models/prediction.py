"""Flight delay prediction at booking time and at take-off.

Training saves a model to a new directory and scoring loads it from there, so the two can run as separate jobs.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, month, weekday, when

from onblocks.functions.clocks import hhmm_to_minute_of_day
from onblocks.functions.predicates import is_late
from onblocks.operators.records import filter_flown
from onblocks.workspace import checkpoint

SCORING_START_DATE = date(2008, 1, 1)

CRUISE_MILES_PER_MINUTE = 8

_NUM_HASHED_FEATURES = 2**14
# L2 regularisation: shrinks carrier, airport and hour effects toward zero, like a Gaussian prior with this precision.
_PRIOR_PRECISION = 20

# Scale of the Cauchy loss: a flight with a residual of this size gets half weight.
_HALF_WEIGHT_MINUTES = 30
_IRLS_ITERATIONS = 3


def train_late_arrival_model(flights: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression that predicts `was_late` from features known at booking time.

    Flights with identical features and label are aggregated into one weighted row, so the optimiser scans far fewer rows.
    """
    features = _booking_features()
    training_df = checkpoint(
        flights.withColumns(features)
        .groupBy(*features, col("was_late").cast("double").alias("label"))
        .agg(count("*").alias("flights"))
    )
    total_flights = training_df.agg(F.sum("flights")).first()[0]
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
    )
    classifier = LogisticRegression(
        family="binomial",
        weightCol="flights",
        regParam=_PRIOR_PRECISION / total_flights,
        standardization=False,
        tol=1e-4,
    )
    Pipeline(stages=[hasher, classifier]).fit(training_df).save(model_path)


def with_late_probability(flights: DataFrame, model_path: str) -> DataFrame:
    """Add `late_probability`, the predicted probability of a late arrival.

    Null and invalid feature values are ignored. An unseen value has no effect unless its hash collides with a known one.
    """
    scored_df = PipelineModel.load(model_path).transform(
        flights.withColumns(_booking_features())
    )
    return scored_df.select(
        *flights.columns,
        vector_to_array(col("probability"))[1].alias("late_probability")
    )


def late_arrival_chances(
    records: DataFrame, model_path: str, first_scored_day: date = SCORING_START_DATE
) -> DataFrame:
    """Train on flights before `first_scored_day` and return the late probability and actual outcome for the rest."""
    flights = filter_flown(records, "flight_date", "arr_delay_minutes").withColumn(
        "was_late", is_late("arr_delay_minutes")
    )
    scored_df = _train_and_score(
        flights,
        first_scored_day,
        model_path,
        train_late_arrival_model,
        with_late_probability,
        "late_probability",
    )
    return scored_df.select("record_id", "was_late", "late_probability")


def train_arrival_delay_model(flights: DataFrame, model_path: str) -> None:
    """Fit and save a linear regression of the delay added between gate departure and arrival.

    The Cauchy loss, minimised by iteratively reweighted least squares (IRLS), makes the fit robust to recording errors,
    so outliers need not be dropped. The initial weights use taxi-out time minus schedule slack as the prediction.
    """
    features = _takeoff_features()
    en_route_delay = col("arr_delay").cast("double") - col("dep_delay")
    training_df = flights.withColumns({**features, "label": en_route_delay})
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    pipeline = Pipeline(
        stages=[
            assembler,
            LinearRegression(solver="normal", regParam=1e-6, weightCol="weight"),
        ]
    )

    predictions = training_df.withColumn(
        "prediction", col("input_taxi") - col("input_slack")
    )
    weight = 1 / (1 + ((col("label") - col("prediction")) / _HALF_WEIGHT_MINUTES) ** 2)
    for _ in range(_IRLS_ITERATIONS):
        model = pipeline.fit(
            predictions.select(*features, "label", weight.alias("weight"))
        )
        predictions = model.transform(training_df)
    model.save(model_path)


def with_predicted_delay(flights: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_delay`, the predicted signed arrival delay for flights with a known departure delay."""
    scored_df = PipelineModel.load(model_path).transform(
        flights.withColumns(_takeoff_features())
    )
    return scored_df.select(
        *flights.columns,
        (col("dep_delay") + col("prediction")).alias("predicted_delay")
    )


def arrival_delay_estimates(
    records: DataFrame, model_path: str, first_scored_day: date = SCORING_START_DATE
) -> DataFrame:
    """Train on flights before `first_scored_day` and return the predicted and actual arrival delay for the rest."""
    flights = filter_flown(records, "flight_date", "dep_delay", "arr_delay")
    scored_df = _train_and_score(
        flights,
        first_scored_day,
        model_path,
        train_arrival_delay_model,
        with_predicted_delay,
        "predicted_delay",
    )
    return scored_df.select("record_id", "arr_delay", "predicted_delay")


def _train_and_score(
    flights: DataFrame,
    first_scored_day: date,
    model_path: str,
    train_fn: Callable[[DataFrame, str], None],
    score_fn: Callable[[DataFrame, str], DataFrame],
    score_col: str,
) -> DataFrame:
    training_df = flights.where(col("flight_date") < first_scored_day)
    if training_df.isEmpty():
        return training_df.withColumn(score_col, lit(None).cast("double"))
    train_fn(training_df, model_path)
    return score_fn(flights.where(col("flight_date") >= first_scored_day), model_path)


def _schedule_slack() -> Column:
    """Return the scheduled elapsed time minus the estimated cruise time, in minutes."""
    return col("crs_elapsed_time") - col("distance") / CRUISE_MILES_PER_MINUTE


def _booking_features() -> dict[str, Column]:
    return {
        "input_carrier": col("carrier"),
        "input_origin": col("origin"),
        "input_month": month("flight_date"),
        "input_weekday": weekday("flight_date"),
        "input_hour": floor(hhmm_to_minute_of_day("crs_dep_time") / 60),
        "input_slack": floor(_schedule_slack() / 5),
    }


def _takeoff_features() -> dict[str, Column]:
    """Return the take-off features, imputing nulls as 0 with indicator columns so they get a separate intercept."""
    slack = _schedule_slack()
    has_taxi = col("taxi_out").isNotNull()
    has_schedule = slack.isNotNull()
    return {
        "input_has_taxi": when(has_taxi, 1).otherwise(0),
        "input_taxi": when(has_taxi, col("taxi_out")).otherwise(0),
        "input_has_schedule": when(has_schedule, 1).otherwise(0),
        "input_slack": when(has_schedule, slack).otherwise(0),
        "input_distance": when(has_schedule, col("distance")).otherwise(0),
    }
