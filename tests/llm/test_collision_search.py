import numpy as np
import pyarrow.parquet as pq
import pytest

from onblocks.llm import queries
from onblocks.llm.collision_search import (
    LshConfig,
    ProjectionIndex,
    measure_recall,
    find_nearest_neighbours,
)
from tests.llm.made_up import (
    make_embeddings_df,
    collect_sorted_rows,
    make_degenerate_vectors,
)


def cosines(vectors):
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def compute_recall(neighbours, exact_scores):
    assert all(
        score == pytest.approx(exact_scores[query_id, vec_id], abs=1e-12)
        for query_id, _, vec_id, score in neighbours
    )
    return np.mean(
        [
            vec_id in np.argsort(-exact_scores[query_id])[:5]
            for query_id, _, vec_id, _ in neighbours
        ]
    )


def test_recall_across_multiple_shards(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 48)).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    queries_df = embeddings_df.where("vec_id % 25 = 0")
    neighbours_df = find_nearest_neighbours(
        embeddings_df, queries_df, shard_rows=1200
    ).cache()
    assert collect_sorted_rows(neighbours_df, "query_id", "rank") == [
        (query_id, rank) for query_id in range(0, 3000, 25) for rank in range(1, 6)
    ]
    assert (
        measure_recall(neighbours_df, embeddings_df, queries_df)
        == compute_recall(collect_sorted_rows(neighbours_df), cosines(vectors))
        >= 0.95
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    neighbours = collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir))
    assert len(neighbours) == 5 * len(vectors[::50])
    assert compute_recall(neighbours, cosines(vectors)) >= 0.9


def test_counts_collisions_per_window_and_prunes_candidates():
    vectors = np.random.default_rng(2).standard_normal((2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    config = LshConfig()
    index = ProjectionIndex(vectors, config)
    (window_starts,), (window_sizes,) = index.windows(
        vectors[:1], np.array([config.reach])
    )
    projection_matrix = np.random.default_rng(config.seed).standard_normal(
        (config.lines, 64)
    )
    expected = (
        np.abs((vectors - vectors[0]) @ projection_matrix.T) <= config.reach
    ).sum(axis=1)
    assert index.collisions(window_starts, window_sizes).tolist() == expected.tolist()
    assert np.mean(expected >= config.threshold()) < 0.05


def test_handles_ties_and_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        *((vec_id, [3.0, 4.0]) for vec_id in (9, 7, 7, 8)),
        (1, [-2.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, (2, [1.0, 0.0, 0.0]), *enumerate(make_degenerate_vectors(2), 50)]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 0 OR vec_id >= 50"), shard_rows=2
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 7, 0.6),
        (0, 2, 8, 0.6),
        (0, 3, 9, 0.6),
        (0, 4, 1, -1.0),
    ]


def test_returns_smallest_ids_among_identical_vectors(spark):
    embeddings_df = make_embeddings_df(
        spark, ((vec_id, [0.1, 0.7, -0.3]) for vec_id in range(600))
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 2"), shard_rows=100
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_empty_table(spark):
    assert (
        find_nearest_neighbours(
            make_embeddings_df(spark, []), make_embeddings_df(spark, [])
        ).count()
        == 0
    )
