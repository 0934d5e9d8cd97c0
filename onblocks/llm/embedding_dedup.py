"""Near-duplicate detection for embeddings using one HNSW index per shard.

Identical vectors are deduplicated and the distinct vectors are hash-partitioned into shards. Each graph node represents
a cluster (the `clump` column): a leader vector and the near-duplicates assigned to it. Every vector queries every
shard. The beam width is increased until recall against brute force meets the target, and further for any query whose
beam is saturated with near-duplicates. Candidate cluster pairs are verified in double precision, and the resulting
edges are grouped into connected components.
Edges are counted during verification, so a group of near-duplicates is never expanded into one row per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from onblocks.errors import JobError
from onblocks.llm.components import find_connected_components, with_component_id
from onblocks.llm.corpus import materialize, get_shuffle_partitions
from onblocks.llm.hnsw import COSINE_TOLERANCE, HnswGraph, build_graph
from onblocks.llm.vectors import as_vectors, to_unit_matrix

_QUERY_BATCH_SIZE = 512
_COSINE_BATCH_SIZE = 2**21

_SHARD_SCHEMA = (
    "length int, shard int, vector_no array<long>, clump array<long>, "
    "vectors binary, leaders binary, reach binary, layers array<binary>"
)


@dataclass(frozen=True)
class HnswConfig:
    """HNSW index build and search settings.

    At least `min_shards` shards are used, with more added to keep each to about `shard_rows` vectors. The search beam
    width starts at `first_beam` and doubles until recall against brute force reaches `recall` on a sample of
    `audit_queries` queries.
    """

    shard_rows: int = 32_768
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 8
    recall: float = 0.95
    audit_queries: int = 256


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, indexing: HnswConfig = HnswConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and a `kept` flag for each input row.

    Two rows are linked if the search finds the pair and their cosine similarity is at least `threshold`. The component
    ID is the smallest vec_id in the connected component, and rows with that vec_id are kept. Identical vectors are
    always linked, including those of duplicate rows. Rows whose vector cannot be normalized have no links, and vectors
    of different dimensions are never linked. A row with a null vec_id is kept only if its component has no non-null
    vec_id. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise JobError("the cosine threshold must lie between 0 and 1")
    vectors_df = as_vectors(embeddings)
    valid_df = vectors_df.where(col("vector").isNotNull())
    distinct_df = valid_df.groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_df = materialize(
        distinct_df.withColumn("vector_no", monotonically_increasing_id())
    )
    n_shards = max(indexing.min_shards, -(-distinct_df.count() // indexing.shard_rows))

    shards_df = materialize(
        _build_shard_indexes(distinct_df, n_shards, threshold, indexing)
    )
    members_df = materialize(
        distinct_df.join(
            shards_df.select(inline(arrays_zip("vector_no", "clump"))), "vector_no"
        )
    )
    edges_df = materialize(
        _verify_cluster_pairs(
            _find_candidate_cluster_pairs(shards_df, n_shards, threshold, indexing),
            members_df,
            threshold,
        )
    )

    components_df = with_component_id(
        members_df,
        "clump",
        find_connected_components(edges_df.select("clump", "other")),
        "first_id",
    )
    components_df = components_df.join(
        edges_df.groupBy("vector_no").agg(F.sum("links").alias("links")),
        "vector_no",
        "left",
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    labeled_df = valid_df.join(components_df, "vector").select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    invalid_df = vectors_df.where(col("vector").isNull()).select(
        "vec_id", lit(0), col("vec_id").alias("component_id")
    )
    return labeled_df.union(invalid_df).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def tune_beam_width(
    graph: HnswGraph,
    min_cosines: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    indexing: HnswConfig,
) -> int:
    """Double the beam width until it meets the target recall against brute force on two query samples.

    One sample contains real queries. Since those may have no near-duplicates in the shard, the other contains node
    vectors rotated by exactly the threshold angle. A beam as wide as the graph falls back to brute force, which
    guarantees termination.
    """
    rng = np.random.default_rng(len(queries))
    sampled_queries = queries[rng.permutation(len(queries))[: indexing.audit_queries]]
    node_vectors = graph.vectors[
        rng.integers(len(graph.vectors), size=indexing.audit_queries)
    ]
    orthogonal = rng.standard_normal(node_vectors.shape).astype(np.float32)
    orthogonal -= node_vectors * (orthogonal * node_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), COSINE_TOLERANCE
    )
    synthetic_queries = (
        threshold * node_vectors + math.sqrt(1 - threshold**2) * orthogonal
    )

    beam_width = indexing.first_beam
    for sample in (synthetic_queries, sampled_queries):
        expected_count = len(
            _find_candidate_nodes(graph, min_cosines, sample, len(min_cosines))[0]
        )
        while (
            len(_find_candidate_nodes(graph, min_cosines, sample, beam_width)[0])
            < indexing.recall * expected_count
        ):
            beam_width *= 2
    return beam_width


def _find_candidate_nodes(
    graph: HnswGraph, min_cosines: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and node indices for hits whose cluster may contain a near-duplicate of the query.

    A query is retried with double the beam width while a node outside its beam could still be a candidate. Each cluster
    has its own cutoff in `min_cosines`, so retries stop once the least similar result falls below the lowest cutoff or
    the beam covers the whole graph.
    """
    pending = np.arange(len(queries))
    matches = [np.empty((2, 0), np.int64)]
    while len(pending) and beam_width < len(min_cosines):
        nodes, cosines = graph.search(queries[pending], beam_width)
        saturated = cosines.min(axis=1) >= min_cosines.min()
        query_idx, beam_idx = np.nonzero(
            (cosines >= min_cosines[nodes]) & ~saturated[:, None]
        )
        matches.append(np.stack([pending[query_idx], nodes[query_idx, beam_idx]]))
        pending = pending[saturated]
        beam_width = 2 * beam_width
    query_idx, node_idx = np.nonzero(queries[pending] @ graph.vectors.T >= min_cosines)
    return tuple(np.hstack([*matches, np.stack([pending[query_idx], node_idx])]))


def _repartition_and_group(df: DataFrame, *keys: str):
    """Group by `keys` with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(4 * get_shuffle_partitions(df.sparkSession), *keys).groupBy(
        *keys
    )


def _build_shard_indexes(
    distinct_df: DataFrame, n_shards: int, threshold: float, indexing: HnswConfig
) -> DataFrame:
    def build_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        vector_ids = shard["vector_no"].to_numpy()
        vectors = to_unit_matrix(shard["vector"])
        graph, leaders, node_assignments = build_graph(
            vectors.astype(np.float32), threshold, indexing.degree, indexing.build_beam
        )
        # A vector can match a cluster member only if its angle to the leader is at most the threshold angle plus
        # the cluster radius.
        radius = np.zeros(len(leaders))
        np.maximum.at(
            radius,
            node_assignments,
            np.arccos(
                (vectors * vectors[leaders[node_assignments]]).sum(axis=1).clip(-1, 1)
            ),
        )
        min_cosines = np.cos(math.acos(threshold) + radius) - COSINE_TOLERANCE
        return pa.table(
            {
                "length": shard["length"][:1],
                "shard": shard["shard"][:1],
                "vector_no": [vector_ids],
                "clump": [vector_ids[leaders[node_assignments]]],
                "vectors": [vectors.astype(np.float32).tobytes()],
                "leaders": [leaders.tobytes()],
                "reach": [min_cosines.astype(np.float32).tobytes()],
                "layers": [[adjacency.tobytes() for adjacency in graph.layers]],
            }
        )

    vector_hash = xxhash64("vector")
    shard = pmod(vector_hash, lit(n_shards)).cast("int")
    sharded_df = distinct_df.select("vector_no", "vector").withColumns(
        {"lot": vector_hash, "shard": shard, "length": size("vector")}
    )
    return _repartition_and_group(sharded_df, "length", "shard").applyInArrow(
        build_index, _SHARD_SCHEMA
    )


def _find_candidate_cluster_pairs(
    shards_df: DataFrame, n_shards: int, threshold: float, indexing: HnswConfig
) -> DataFrame:
    """Return pairs of different clusters, smaller ID first, where querying with a member of one retrieved the other."""

    def decode_array(row: pa.Table, column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(row[column][0].as_buffer(), dtype)

    def search_shard(source: pa.Table, target: pa.Table) -> pa.Table:
        pairs = [np.empty((0, 2), np.int64)]
        if len(source) and len(target):
            dim = target["length"][0].as_py()
            leaders = decode_array(target, "leaders", np.int64)
            layers = [
                np.frombuffer(adjacency, np.int32).reshape(
                    -1, indexing.degree * (1 if level else 2)
                )
                for level, adjacency in enumerate(target["layers"][0].as_py())
            ]
            graph = HnswGraph(
                decode_array(target, "vectors", np.float32).reshape(-1, dim)[leaders],
                layers,
            )
            min_cosines = decode_array(target, "reach", np.float32)
            queries = decode_array(source, "vectors", np.float32).reshape(-1, dim)
            source_clusters = source["clump"][0].values.to_numpy()
            target_clusters = target["clump"][0].values.to_numpy()[leaders]
            beam_width = tune_beam_width(
                graph, min_cosines, queries, threshold, indexing
            )
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                query_idx, node_idx = _find_candidate_nodes(
                    graph,
                    min_cosines,
                    queries[start : start + _QUERY_BATCH_SIZE],
                    beam_width,
                )
                pairs.append(
                    np.unique(
                        np.sort(
                            np.column_stack(
                                [
                                    source_clusters[start + query_idx],
                                    target_clusters[node_idx],
                                ]
                            )
                        ),
                        axis=0,
                    )
                )
        return pa.table(list(np.concatenate(pairs).T), ["clump", "other"])

    shard_ids = explode(sequence(lit(0), lit(n_shards - 1)))
    sources_df = shards_df.select(
        "length",
        col("shard").alias("source"),
        shard_ids.alias("target"),
        "clump",
        "vectors",
    )
    targets_df = (
        shards_df.drop("vector_no")
        .withColumnRenamed("shard", "target")
        .withColumn("source", shard_ids)
    )
    # Both sides derive from the same DataFrame, so re-alias their columns to avoid ambiguous references.
    sources_df, targets_df = (
        _repartition_and_group(df.toDF(*df.columns), "length", "source", "target")
        for df in (sources_df, targets_df)
    )
    pairs_df = sources_df.cogroup(targets_df).applyInArrow(
        search_shard, "clump long, other long"
    )
    return pairs_df.where(col("clump") != col("other")).distinct()


def _verify_cluster_pairs(
    pairs_df: DataFrame, members_df: DataFrame, threshold: float
) -> DataFrame:
    """Count the rows linked to each member, for each candidate cluster pair and within each cluster."""

    def count_batch_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [np.empty((0, 4), np.int64)]
            for pair in batch.to_struct_array():
                cluster_ids = pair["clump"].as_py(), pair["other"].as_py()
                vector_ids, edge_counts = _count_edges(
                    pair["left"].values,
                    pair["right"].values,
                    cluster_ids[0] == cluster_ids[1],
                    threshold,
                )
                results.append(
                    np.column_stack(
                        [
                            np.tile(cluster_ids, (len(edge_counts), 1)),
                            vector_ids,
                            edge_counts,
                        ]
                    )[edge_counts > 0]
                )
            yield pa.record_batch(
                list(np.concatenate(results).T),
                ["clump", "other", "vector_no", "links"],
            )

    # A cluster never spans shards, so the shard size bounds the collected list.
    clusters_df = materialize(
        members_df.groupBy("clump").agg(
            collect_list(struct("vector_no", "copies", "vector"))
        )
    )
    left_df = clusters_df.toDF("clump", "left")
    right_df = clusters_df.toDF("other", "right")
    self_pairs_df = left_df.where(size("left") > 1).withColumns(
        {"other": col("clump"), "right": col("left")}
    )
    candidates_df = (
        pairs_df.join(left_df, "clump")
        .join(right_df, "other")
        .unionByName(self_pairs_df)
    )
    return candidates_df.mapInArrow(
        count_batch_edges, "clump long, other long, vector_no long, links long"
    )


def _count_edges(
    left: pa.StructArray, right: pa.StructArray, same_cluster: bool, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    (left_ids, left_copies), (right_ids, right_copies) = (
        (side.field("vector_no").to_numpy(), side.field("copies").to_numpy())
        for side in (left, right)
    )
    left_vectors = to_unit_matrix(left.field("vector"))
    right_vectors = to_unit_matrix(right.field("vector"))
    left_edge_counts = np.zeros(len(left), np.int64)
    right_edge_counts = np.zeros(len(right), np.int64)
    chunk_size = max(1, _COSINE_BATCH_SIZE // len(right))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(left), chunk_size)
    ):
        edge_mask = (left_vectors[chunk] @ right_vectors.T >= threshold) & (
            left_ids[chunk, None] != right_ids
        )
        left_edge_counts[chunk] = edge_mask @ right_copies
        right_edge_counts += left_copies[chunk] @ edge_mask
    if same_cluster:
        return left_ids, left_edge_counts
    return np.concatenate([left_ids, right_ids]), np.concatenate(
        [left_edge_counts, right_edge_counts]
    )
