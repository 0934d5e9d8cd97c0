"""Routes and airports as a weighted graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, struct

from onblocks.operators.records import ROUTE, filter_flown
from onblocks.workspace import checkpoint


def build_route_edges(records: DataFrame) -> DataFrame:
    """Build and checkpoint the directed route edges, weighted by number of `flights` and excluding self-loops."""
    return checkpoint(
        filter_flown(records, *ROUTE)
        .where("origin != dest")
        .groupBy(*ROUTE)
        .agg(count("*").alias("flights"))
    )


def explode_bidirectional_edge(src_col: str, dst_col: str) -> Column:
    """Explode an edge into two (`node`, `neighbour`) rows, one per direction."""
    directions = ((src_col, dst_col), (dst_col, src_col))
    return inline(
        array(
            *[
                struct(col(a).alias("node"), col(b).alias("neighbour"))
                for a, b in directions
            ]
        )
    )
