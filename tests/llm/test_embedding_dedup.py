import numpy as np
import pytest

from onblocks.llm import queries
from onblocks.llm.embedding_dedup import (
    HnswConfig,
    tune_beam_width,
    find_near_duplicate_vectors,
)
from onblocks.llm.hnsw import build_graph
from tests.llm.made_up import (
    make_embeddings_df,
    min_component_ids,
    collect_sorted_rows,
    make_degenerate_vectors,
)


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_pairs_clusters_and_chains_against_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalise(rng.standard_normal((2000, 32)))
    perturbed = base_vectors[:300] + rng.uniform(0.1, 0.6, (300, 1)) * l2_normalise(
        rng.standard_normal((300, 32))
    )
    cluster = base_vectors[300] + 0.33 * l2_normalise(rng.standard_normal((600, 32)))
    chain = [
        np.cos(angle) * base_vectors[301] + np.sin(angle) * base_vectors[302]
        for angle in np.arange(0.3, 3, 0.3)
    ]
    vectors = rng.permutation(
        np.vstack([base_vectors, perturbed, cluster, chain, [base_vectors[303]] * 200])
    ).astype(np.float32)
    unit_vectors = l2_normalise(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )

    result = collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, enumerate(vectors)))
    )
    ids, n_links, components, is_kept = np.array(result).T
    exact_components = np.array(min_component_ids(adjacency, ids.tolist()))
    assert ids.tolist() == list(range(len(vectors)))
    assert (n_links <= adjacency.sum(axis=1)).all() and n_links.sum() % 2 == 0
    assert n_links.sum() >= 0.99 * adjacency.sum()
    assert np.mean(n_links[adjacency.sum(axis=1) == 1]) >= 0.97
    assert (exact_components[components] == exact_components).all() and np.mean(
        components == exact_components
    ) >= 0.995
    assert (is_kept == (components == ids)).all()


def test_finds_all_edges_in_loose_cluster_missed_by_recall_audit(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalise(rng.standard_normal((4000, 64)))
    cluster = base_vectors[0] + 0.38 * l2_normalise(rng.standard_normal((400, 64)))
    vectors = np.vstack([base_vectors[1:], cluster]).astype(np.float32)
    unit_vectors = l2_normalise(vectors.astype(np.float64))
    exact_n_links = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1

    # A single-query recall audit misses the cluster, as a full-size audit would on a large table.
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors)),
        indexing=HnswConfig(audit_queries=1),
    )
    n_links = np.array(collect_sorted_rows(result_df, "vec_id", "n_links"))[:, 1]
    assert n_links.sum() == exact_n_links.sum() and (n_links == exact_n_links).all()


def test_tuning_increases_beam_width_for_low_quality_graph():
    vectors = l2_normalise(np.random.default_rng(2).standard_normal((3000, 48))).astype(
        np.float32
    )
    node_thresholds = np.full(len(vectors), 0.89, np.float32)
    good_graph, poor_graph = (
        build_graph(vectors, 0.9, degree, beam_width)[0]
        for degree, beam_width in ((16, 48), (3, 4))
    )
    assert [len(layer) for layer in good_graph.layers] == [3000, 187, 11]
    narrow_beam, wide_beam = (
        tune_beam_width(
            graph, node_thresholds, vectors, 0.9, HnswConfig(audit_queries=64)
        )
        for graph in (good_graph, poor_graph)
    )
    assert narrow_beam <= 32 < wide_beam


def test_handles_edge_case_rows(spark):
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (3, [9.0, 1.0]),
        (None, [2.0, 0.0]),
        (4, [0.0, 1.0]),
        (6, [1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, *enumerate(2 * make_degenerate_vectors(2), 50)]
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(embeddings_df)) == [
        (3, 3, 3, True),
        (4, 0, 4, True),
        (5, 3, 3, False),
        (5, 3, 3, False),
        (6, 0, 6, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(50, 62)),
        (None, 3, 3, False),
    ]


@pytest.mark.parametrize(("cosine", "n_links"), [(0.900001, 1), (0.899999, 0)])
def test_cosine_threshold_is_exact(spark, cosine, n_links):
    embeddings_df = make_embeddings_df(
        spark, [(1, [1.0, 0.0]), (2, [cosine, (1 - cosine**2) ** 0.5])]
    )
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(
                embeddings_df, indexing=HnswConfig(min_shards=1)
            ),
            "n_links",
        )
        == [(n_links,)] * 2
    )


def test_preserves_row_count_for_sample_and_empty_tables(spark, sample_dir):
    n_rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet").count()
    assert queries.near_duplicate_embeddings(spark, sample_dir).count() == n_rows
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).count() == 0
