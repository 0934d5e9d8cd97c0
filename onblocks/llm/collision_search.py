"""Approximate nearest neighbour search using query-aware LSH with collision counting (Huang et al., 2015).

Each shard sorts its vectors along many random projections. A vector collides with a query on a projection if it falls
within a window centred on the query. Windows grow with the search radius, which replaces rehashing into wider buckets
(virtual rehashing). Exact cosine similarity is computed only for vectors that collide on enough projections.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from onblocks.llm.corpus import materialize
from onblocks.llm.vectors import as_vectors, to_unit_matrix

# Maximum Euclidean distance between two unit vectors.
_MAX_DISTANCE = 2.0
_INITIAL_RADIUS = 0.25

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: `lines` random projections, each with a window half-width of `reach` times the search radius.

    A vector within the radius is missed with probability at most `miss_rate`. Set it to 0 for an exact search.
    """

    lines: int = 128
    reach: float = 1.5
    miss_rate: float = 0.02
    seed: int = 0

    def threshold(self) -> int:
        """Return a candidate's minimum collision count: the `miss_rate` quantile for a vector exactly at the radius."""
        p = math.erf(self.reach / math.sqrt(2))
        binomial_pmf = (
            math.comb(self.lines, n) * p**n * (1 - p) ** (self.lines - n)
            for n in range(self.lines)
        )
        return sum(cdf < self.miss_rate for cdf in accumulate(binomial_pmf))


class ProjectionIndex:
    """Per-shard index that stores, for each random projection, the sorted values and each vector's rank."""

    def __init__(self, vectors: np.ndarray, config: LshConfig):
        self._lines = np.random.default_rng(config.seed).standard_normal(
            (config.lines, vectors.shape[1])
        )
        projections = self._lines @ vectors.T
        order = np.argsort(projections, axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._places, order, np.arange(len(vectors)), axis=1)

    def windows(
        self, queries: np.ndarray, half_widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start rank and size of the window for each query and projection."""
        projections = list(zip(self._sorted, self._lines @ queries.T))
        starts = np.array(
            [
                np.searchsorted(values, centres - half_widths)
                for values, centres in projections
            ]
        )
        stops = np.array(
            [
                np.searchsorted(values, centres + half_widths, side="right")
                for values, centres in projections
            ]
        )
        return starts.T.astype(self._places.dtype), (stops - starts).T.astype(
            self._places.dtype
        )

    def collisions(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Count how many of a single query's windows contain each vector."""
        # Ranks are unsigned, so a rank below the window start wraps around to a large value and fails the check.
        in_window = self._places - starts[:, None] < sizes[:, None]
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(in_window))
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: LshConfig = LshConfig(),
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query by cosine similarity.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score`. Both inputs need `vec_id` and `embedding`;
    other columns are ignored. Each block of about `block_rows` queries is searched against each shard of about
    `shard_rows` vectors. Ties go to the smaller `vec_id`.

    A query never matches its own id, and has fewer than `k` results only if no more vectors are eligible. Rows with a
    null id or a vector that cannot be normalised are dropped, and duplicate rows count once. Queries with the same id
    share one result list, and vectors of different dimensions are never compared.
    """
    corpus_df, query_df = (
        materialize(as_vectors(df).dropna().distinct()) for df in (embeddings, queries)
    )
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    n_shards = corpus_df.count() // shard_rows + 1
    # Extra query blocks keep all cores busy on small inputs without affecting the results.
    n_blocks = max(query_df.count() // block_rows + 1, -(-2 * parallelism // n_shards))

    def hash_bucket(n_buckets: int) -> Column:
        return pmod(xxhash64("vec_id", "vector"), lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def group_rows(df: DataFrame, shard: Column, block: Column):
        keyed = df.select(
            "*",
            size("vector").alias("length"),
            shard.alias("shard"),
            block.alias("block"),
        )
        return keyed.groupBy("length", "shard", "block")

    cogrouped = group_rows(
        corpus_df, hash_bucket(n_shards), explode_buckets(n_blocks)
    ).cogroup(group_rows(query_df, explode_buckets(n_shards), hash_bucket(n_blocks)))
    neighbours = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, config),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def measure_recall(
    results: DataFrame, embeddings: DataFrame, queries: DataFrame, k: int = 5
) -> float:
    """Compute recall@k of `results` for the given queries, using brute-force search as the ground truth."""
    exact = find_nearest_neighbours(
        embeddings, queries, k, LshConfig(lines=1, miss_rate=0)
    )
    hits = results.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
    recall = exact.join(hits, ["query_id", "vec_id"], "left").agg(
        try_divide(count("hit"), count("*"))
    )
    return recall.fillna(1.0).first()[0]


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, config: LshConfig
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = to_unit_matrix(shard["vector"])
    query_ids = query_block["vec_id"].to_numpy()
    queries = to_unit_matrix(query_block["vector"])
    index = ProjectionIndex(vectors, config)
    threshold = config.threshold()

    results = []
    pending = list(range(len(queries)))
    radius = np.full(len(queries), _INITIAL_RADIUS)
    while pending:
        windows = zip(
            pending, *index.windows(queries[pending], config.reach * radius[pending])
        )
        pending = []
        for query, starts, sizes in windows:
            candidates = np.flatnonzero(
                (index.collisions(starts, sizes) >= threshold)
                & (ids != query_ids[query])
            )
            # Sum row by row so that identical vectors get bit-identical scores.
            scores = (vectors[candidates] * queries[query]).sum(axis=1)
            top_k = np.argsort(-scores, kind="stable")[:k]
            kth_distance = (
                math.sqrt(max(0, 2 - 2 * scores[top_k[-1]]))
                if len(top_k) == k
                else math.inf
            )
            if kth_distance <= radius[query]:
                results.append(
                    (
                        np.full(len(top_k), query_ids[query]),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
            else:
                radius[query] = (
                    min(kth_distance, 2 * radius[query])
                    if radius[query] < _MAX_DISTANCE
                    else math.inf
                )
                pending.append(query)
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )
