"""Weighted PageRank of airports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from onblocks.operators.joins import broadcast_if_small
from onblocks.plans.network.graph import build_route_edges
from onblocks.workspace import checkpoint, create_local_df

_TELEPORT_NODE = "pool"
_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    records: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each airport's departure count and PageRank score after a fixed number of iterations. Scores sum to 1.

    Score that is redistributed uniformly, from damping or from dangling nodes (airports without departures), is held
    in a virtual teleport node shared equally by all airports. Each iteration is then a single join and aggregation,
    with no total to collect to the driver in between.
    """
    routes = build_route_edges(records)
    endpoints = routes.selectExpr("origin AS airport", "flights").union(
        routes.select("dest", lit(0))
    )
    airports = checkpoint(
        endpoints.groupBy("airport").agg(F.sum("flights").alias("departures"))
    )
    uniform_share = 1 / max(airports.count(), 1)

    route_share = (
        damping * col("flights") / F.sum("flights").over(Window.partitionBy("origin"))
    )
    teleport_share = when(col("departures") > 0, 1 - damping).otherwise(1.0)
    airport_edges = routes.select(
        _airport_node("origin"),
        _airport_node("dest").alias("target"),
        route_share.alias("share"),
    ).union(
        airports.select(_airport_node("airport"), lit(_TELEPORT_NODE), teleport_share)
    )
    teleport_edges = airport_edges.groupBy(lit(_TELEPORT_NODE), "target").agg(
        F.sum("share") * uniform_share
    )
    transitions = broadcast_if_small(checkpoint(airport_edges.union(teleport_edges)))

    scores = create_local_df(
        records.sparkSession, [(_TELEPORT_NODE, 1.0)], "node string, score double"
    )
    for iteration in range(1, iterations + 1):
        contributions = (
            scores.join(transitions, "node")
            .groupBy("target")
            .agg(F.sum(col("score") * col("share")))
        )
        scores = contributions.toDF("node", "score")
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = checkpoint(scores)

    teleport_score = (
        scores.where(col("node") == _TELEPORT_NODE).agg(F.sum("score")).first()[0]
        or 0.0
    )
    return (
        airports.select("*", _airport_node("airport"))
        .join(scores, "node", "left")
        .select(
            "airport",
            "departures",
            (coalesce("score", lit(0.0)) + teleport_score * uniform_share).alias(
                "score"
            ),
        )
    )


def _airport_node(airport_col: str) -> Column:
    return concat(lit("airport "), airport_col).alias("node")
