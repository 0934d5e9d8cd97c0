"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from onblocks.llm.corpus import materialize

_EDGES_PER_TASK = 2**20


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column numeric edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. The number of iterations grows with the logarithm of the component size, and
    adjacency lists are never built.
    """
    edges = materialize(_canonicalise_edges(edge_list))
    # Edge rows are narrow and their count never grows, so size the partition count from the initial edges.
    n_partitions = max(
        edge_list.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _EDGES_PER_TASK,
    )
    edges = edges.coalesce(n_partitions)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(_large_star(edges, n_partitions), n_partitions)
        ).coalesce(n_partitions)
    return edges


def with_root(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the `root` of each row's node. An isolated node is its own root."""
    return df.join(components.toDF(node_col, "root"), node_col, "left").withColumn(
        "root", coalesce("root", node_col)
    )


def with_component_id(
    df: DataFrame, node_col: str, components: DataFrame, id_col: str
) -> DataFrame:
    """Add `component_id`, the minimum value of `id_col` within each connected component."""
    rooted = with_root(df, node_col, components)
    component_ids = materialize(
        rooted.groupBy("root").agg(F.min(id_col).alias("component_id"))
    )
    return rooted.join(component_ids, "root").drop("root")


def _canonicalise_edges(edge_list: DataFrame) -> DataFrame:
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    return edges.where(col("node") != col("root")).distinct()


def _find_min_neighbours(edges: DataFrame, n_partitions: int) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(F.min("root").alias("least")).coalesce(n_partitions)
    )


def _large_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    joined = edges.join(
        _find_min_neighbours(edges, n_partitions).toDF("root", "least"), "root", "left"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    endpoint = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _canonicalise_edges(
        edges.join(_find_min_neighbours(edges, n_partitions), "node").select(
            endpoint.alias("other"), "least"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.select(
        "node", lit(1).alias("as_leaf"), lit(0).alias("as_root")
    ).union(edges.select("root", lit(0), lit(1)))
    role_counts = roles.groupBy("node").agg(
        (F.sum("as_leaf") + F.max("as_root")).alias("uses")
    )
    return role_counts.where(col("uses") > 1).count() == 0
