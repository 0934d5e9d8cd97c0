"""Connected components of each carrier's monthly route network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least

from onblocks.operators.iteration import iterate_until_converged
from onblocks.operators.records import (
    CARRIER_PERIOD,
    ROUTE,
    filter_flown,
    filter_valid_carrier_period,
)
from onblocks.plans.network.graph import explode_bidirectional_edge
from onblocks.workspace import checkpoint


def find_monthly_components(records: DataFrame) -> DataFrame:
    """Return the component label (its smallest airport code) and component size per carrier, month and airport.

    All networks are contracted at once by large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The number of iterations is logarithmic rather than linear in the path length.
    """
    routes = checkpoint(
        filter_flown(filter_valid_carrier_period(records), *ROUTE)
        .select(*CARRIER_PERIOD, *ROUTE)
        .distinct()
    )
    # At convergence each component is a star: every node except the centre has the centre as its only neighbour.
    not_converged = (col("least") < col("node")) & (col("least") != col("neighbour"))
    stars = iterate_until_converged(
        _build_neighbourhoods(routes, *ROUTE), _contract_stars, not_converged
    )

    self_loops = routes.where("origin = dest").select(*CARRIER_PERIOD, *ROUTE)
    return (
        stars.select(*CARRIER_PERIOD, col("node").alias("airport"), "least")
        .union(self_loops)
        .groupBy(*CARRIER_PERIOD, "airport")
        .agg(F.min("least").alias("component"))
        .withColumn(
            "component_size",
            count("*").over(Window.partitionBy(*CARRIER_PERIOD, "component")),
        )
    )


def _build_neighbourhoods(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions, with `least` set to the minimum of the node and all its neighbours."""
    min_node = least(
        "node", F.min("neighbour").over(Window.partitionBy(*CARRIER_PERIOD, "node"))
    )
    return (
        edges.where(col(src_col) != col(dst_col))
        .select(*CARRIER_PERIOD, explode_bidirectional_edge(src_col, dst_col))
        .repartition(*CARRIER_PERIOD, "node")
        .distinct()
        .withColumn("least", min_node)
    )


def _contract_stars(neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours (large-star), then itself and smaller ones (small-star), to its minimum."""
    large_star = neighbourhoods.where("neighbour > node").select(
        *CARRIER_PERIOD, "neighbour", "least"
    )
    small_star = large_star.withColumn(
        "centre", F.min("least").over(Window.partitionBy(*CARRIER_PERIOD, "neighbour"))
    )
    return _build_neighbourhoods(
        small_star.withColumn("leaf", explode(array("neighbour", "least"))),
        "leaf",
        "centre",
    )
