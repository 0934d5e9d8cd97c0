"""Airport community detection using the Louvain method (Blondel et al., 2008) with parallel moves.

Nodes move to a neighbouring community that increases modularity. Communities then become the nodes of a coarser graph,
until no move improves modularity, and a final refinement phase reassigns individual airports. The result depends on
move order, so several copies of the graph are processed in parallel, each in a different order, and the best is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    every,
    explode,
    first,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from onblocks.plans.network.graph import explode_bidirectional_edge, build_route_edges
from onblocks.workspace import checkpoint

_COPIES = 4
# Coarsen the graph once the total modularity gain of all candidate moves is at most this threshold.
_MIN_GAIN_PER_PASS = 0.01


def detect_communities(records: DataFrame) -> DataFrame:
    """Return each airport's inbound plus outbound flight count and its community, labelled by smallest airport code."""
    routes = build_route_edges(records).select(
        explode_bidirectional_edge("origin", "dest"), "flights"
    )
    total_degree = routes.agg(F.sum("flights")).first()[0] or 1
    endpoint_ids = {
        endpoint: struct("copy", col(endpoint).alias("airport"))
        for endpoint in ("node", "neighbour")
    }
    edges = _sum_edge_weights(
        routes.withColumn("copy", explode(lit(list(range(_COPIES))))).withColumns(
            endpoint_ids
        )
    )

    coarse_edges = edges
    membership = _init_singleton_communities(edges)
    while (
        communities := _move_nodes(
            coarse_edges, _init_singleton_communities(coarse_edges), total_degree
        )
    ) is not None:
        membership = checkpoint(_relabel(membership, communities, "group"))
        coarse_edges = _sum_edge_weights(
            _relabel(
                _relabel(coarse_edges, communities, "node"), communities, "neighbour"
            )
        )
    refined_nodes = _move_nodes(edges, membership, total_degree)
    final_nodes = (
        _score_moves(edges, membership, total_degree)
        if refined_nodes is None
        else refined_nodes
    )

    copy_scores = final_nodes.groupBy("node.copy").agg(F.sum("hold").alias("hold"))
    best_copy = copy_scores.agg(F.max(struct("hold", "copy"))["copy"]).first()[0]
    community = (
        F.min("node.airport").over(Window.partitionBy("group")).alias("community")
    )
    return final_nodes.where(col("node.copy") == best_copy).select(
        "node.airport", col("size").alias("flights"), community
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return checkpoint(
        edges.groupBy("node", "neighbour").agg(F.sum("flights").alias("flights"))
    )


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.sum("flights").alias("size"))
        .withColumn("group", col("node"))
    )


def _relabel(df: DataFrame, communities: DataFrame, column: str) -> DataFrame:
    labels = communities.select(col("node").alias(column), col("group").alias("label"))
    return df.join(labels, column).drop(column).withColumnRenamed("label", column)


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, total_degree: int
) -> DataFrame | None:
    """Run the local moving phase and return the reassigned nodes, or None if no move improves modularity."""
    has_moved = False
    while True:
        nodes = _score_moves(edges, nodes, total_degree)
        potential_gain = (
            2
            * (nodes.agg(F.sum("move.gain")).first()[0] or 0)
            / total_degree**2
            / _COPIES
        )
        if potential_gain <= (_MIN_GAIN_PER_PASS if has_moved else 0):
            return nodes if has_moved else None
        nodes, has_moved = _apply_moves(nodes), True


def _score_moves(edges: DataFrame, nodes: DataFrame, total_degree: int) -> DataFrame:
    """Add each node's affinity to its current community (`hold`) and its best `move`, if any has a positive gain.

    Affinity is the edge weight between a node and a community minus the weight expected from their degrees, scaled to
    an integer. Modularity increases monotonically with the sum of `hold` over all nodes.
    """
    membership = nodes.select(
        "node",
        "size",
        "group",
        F.sum("size").over(Window.partitionBy("group")).alias("total"),
    )
    # A zero-weight self-loop ensures that a node's own community is scored even if it has no neighbours there.
    adjacency = edges.where("node != neighbour").select("node", "neighbour", "flights")
    adjacency = adjacency.union(nodes.select("node", "node", lit(0)))
    targets = membership.selectExpr("node AS neighbour", "group AS target", "total")
    by_target = (
        adjacency.join(targets, "neighbour")
        .repartition("node")
        .groupBy("node", "target", "total")
    )
    candidates = by_target.agg(F.sum("flights").alias("flights")).join(
        nodes.select("node", "size", "group"), "node"
    )

    is_current = col("target") == col("group")
    other_members_degree = col("total") - when(is_current, col("size")).otherwise(0)
    affinity = (
        _to_decimal("flights") * total_degree
        - _to_decimal("size") * other_members_degree
    )
    candidates = candidates.withColumn(
        "hold", F.max(when(is_current, affinity)).over(Window.partitionBy("node"))
    )
    gain = affinity - col("hold")
    jitter = 1 + pmod(xxhash64("node", "target", "total"), lit(1000)) / 2000
    move = struct(
        (gain * jitter).alias("priority"), "node", "target", gain.alias("gain")
    )
    return checkpoint(
        candidates.groupBy("node", "size", "group", "hold").agg(
            F.max(when(gain > 0, move)).alias("move")
        )
    )


def _apply_moves(nodes: DataFrame) -> DataFrame:
    """Apply a batch of moves guaranteed to increase modularity together. The highest-priority move always qualifies.

    Each community only loses or only gains nodes, as set by its top-priority move, so no node follows a departing
    neighbour. A move's gain must also exceed a penalty for all higher-priority moves involving its source or target.
    """
    endpoints = nodes.where(col("move").isNotNull()).select(
        "size", "move", posexplode(array("group", "move.target")).alias("takes", "side")
    )
    priority_window = Window.partitionBy("side").orderBy(desc("move"))
    endpoints = endpoints.withColumn(
        "agreed", col("takes") == first("takes").over(priority_window)
    )
    endpoints = endpoints.withColumn(
        "ahead", F.sum("size").over(priority_window) - col("size")
    )
    candidates = endpoints.groupBy("size", "move").agg(
        every("agreed").alias("agreed"), F.sum("ahead").alias("ahead")
    )
    accepted_moves = candidates.where(
        col("agreed") & (col("move.gain") > _to_decimal("size") * col("ahead"))
    )
    nodes_with_targets = nodes.join(
        accepted_moves.select("move.node", "move.target"), "node", "left"
    )
    return nodes_with_targets.select(
        "node", "size", coalesce("target", "group").alias("group")
    )


def _to_decimal(column: str) -> Column:
    return col(column).cast("decimal(18, 0)")
