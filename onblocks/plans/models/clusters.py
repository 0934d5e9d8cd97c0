"""K-means clustering of airports by their share of late departures in each period of the day."""

import itertools

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    when,
)

from onblocks.errors import JobError
from onblocks.functions.clocks import is_valid_hhmm
from onblocks.functions.predicates import is_late
from onblocks.operators.records import filter_flown
from onblocks.workspace import checkpoint

# Inclusive range of scheduled departure times (HHMM) for each share column.
DAY_PERIODS = {
    "morning_share": ("0000", "1059"),
    "midday_share": ("1100", "1659"),
    "evening_share": ("1700", "2400"),
}

# K-means initialisation is seeded per partition, so fixed partitioning makes clusters independent of the input's.
_POINT_PARTITIONS = 4
# Run several times, since a single run occasionally wastes a cluster on a few outliers.
_KMEANS_RUNS = 3
_MAX_KMEANS_RUNS = 30


def late_shares(records: DataFrame, min_flights: int = 20) -> DataFrame:
    """Return each origin's share of late departures per period of the day, using its overall share for empty periods."""
    late_flag = is_late("dep_delay").cast("int")
    share_cols = [
        coalesce(
            avg(when(col("crs_dep_time").between(*time_range), late_flag)),
            avg(late_flag),
        ).alias(name)
        for name, time_range in DAY_PERIODS.items()
    ]
    return (
        filter_flown(records, "origin", "dep_delay")
        .where(is_valid_hhmm("crs_dep_time"))
        .groupBy("origin")
        .agg(count("*").alias("flights"), *share_cols)
        .where(col("flights") >= min_flights)
        .drop("flights")
    )


def cluster_airports_by_delay(records: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each origin's late shares and k-means cluster, numbered from most to least punctual. No cluster is empty."""
    points = checkpoint(
        late_shares(records)
        .repartition(_POINT_PARTITIONS, "origin")
        .sortWithinPartitions("origin")
    )
    distances = array(
        *[
            sum(
                (col(name) - share) ** 2
                for name, share in zip(DAY_PERIODS, centroid, strict=True)
            )
            for centroid in sorted(
                _fit_centroids(points, num_clusters),
                key=lambda centroid: (sum(centroid), centroid),
            )
        ]
    ).cast("array<double>")
    return points.withColumn(
        "cluster_no", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    distinct_points = (
        points.select(*DAY_PERIODS).distinct().limit(num_clusters + 1).collect()
    )
    if len(distinct_points) <= num_clusters:
        return [list(point) for point in distinct_points]

    vectors = points.select(array_to_vector(array(*DAY_PERIODS)).alias("features"))
    models = (
        KMeans(k=num_clusters, seed=seed, tol=0.0, maxIter=300).fit(vectors)
        for seed in range(_MAX_KMEANS_RUNS)
    )
    valid_models = itertools.islice(
        (model for model in models if min(model.summary.clusterSizes) > 0), _KMEANS_RUNS
    )
    best_model = min(
        valid_models,
        key=lambda model: round(model.summary.trainingCost, 9),
        default=None,
    )
    if best_model is None:
        raise JobError(
            f"each of {_MAX_KMEANS_RUNS} starts left one of the {num_clusters} clusters empty"
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
