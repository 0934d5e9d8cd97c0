import random
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from onblocks.llm import queries
from onblocks.llm.components import find_connected_components
from onblocks.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_pairs,
    salted_join,
)
from onblocks.workspace import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    min_component_ids,
    generate_text,
    collect_sorted_rows,
)


def shingles(text, n_words=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, len(words) > 0))
    }


def brute_force_components(rows, n_words=5, threshold_percent=80):
    shingle_sets = [shingles(text, n_words) for _, text in rows]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 100 * min(len(left), len(right)) >= threshold_percent * max(
                len(left), len(right)
            ):
                overlap = len(left & right)
                adjacency[i, j] = adjacency[j, i] = (
                    100 * overlap
                    >= threshold_percent * (len(left) + len(right) - overlap)
                )
    ids = [doc_id for doc_id, _ in rows]
    return sort_rows(
        zip(ids, map(len, shingle_sets), min_component_ids(adjacency, ids))
    )


def run_jaccard_components(spark, rows, **options):
    return collect_sorted_rows(
        find_jaccard_components(make_documents_df(spark, rows), **options).drop(
            "digest"
        )
    )


def test_handles_edge_case_rows_and_exact_threshold(spark):
    words = [f"w{n}" for n in range(14)]
    long_text = generate_text(1, 30_000)
    # The first text has 10 shingles. The second shares 8 of them (exactly the 80% threshold) and the third shares 6.
    texts = [
        " ".join(words),
        " ".join(words[:12]).upper(),
        " ".join(words[4:]),
        long_text,
        apply_random_edits(long_text, 1, 9),
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
        (None, long_text),
        (None, "alone"),
        (0, texts[0]),
    ]
    result = run_jaccard_components(spark, rows)
    assert result[:4] == [(0, 10, 0), (0, 10, 0), (1, 8, 0), (2, 6, 2)]
    assert result == brute_force_components(rows)


@pytest.mark.parametrize(
    ("words", "percent", "block_texts"), [(5, 80, 512), (2, 55, 512), (5, 80, 3)]
)
def test_clusters_chains_and_templates_match_brute_force(
    spark, words, percent, block_texts
):
    rng = random.Random(4)
    base_text = generate_text(2, 120)
    chain_words = generate_text(3, 900).split()
    texts = [
        apply_random_edits(base_text, seed, rng.randint(1, 4)) for seed in range(150)
    ]
    texts += [
        " ".join(chain_words[start : start + 100])
        for start in rng.sample(range(800), 130)
    ]
    texts += [
        f"{generate_text(5, 60)} {generate_text(seed, rng.randint(3, 25))}"
        for seed in range(100, 200)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(4, 50))) for _ in range(150)] + [
        generate_text(6, 40)
    ] * 200
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = run_jaccard_components(
        spark,
        rows,
        words=words,
        percent=percent,
        pack_bytes=20_000,
        block_texts=block_texts,
    )
    assert result == brute_force_components(rows, words, percent)


def test_salted_join_matches_plain_join_and_splits_skewed_key(spark):
    probes_df = spark.range(30).selectExpr("id % 10 AS key", "id AS probe")
    skewed_df = spark.range(1005).selectExpr("if(id < 5, id, 0) AS key", "id AS other")
    joined_rows = collect_sorted_rows(
        salted_join(probes_df, skewed_df, ["key"], 50), "probe", "other", "block"
    )
    assert [row[:2] for row in joined_rows] == collect_sorted_rows(
        probes_df.join(skewed_df, "key"), "probe", "other"
    )
    assert (
        max(Counter((probe, block) for probe, _, block in joined_rows).values()) < 100
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_texts(spark, sample_dir)
    ) == brute_force_components(rows)


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    base_text = generate_text(2, 120)
    chain_words = generate_text(3, 300).split()
    texts = [
        apply_random_edits(base_text, seed, 1 + seed % 3) for seed in range(60)
    ] + ["One two", "one  TWO"]
    texts += [
        " ".join(chain_words[start : start + 100 + start % 7])
        for start in range(0, 150, 3)
    ]
    rows = [
        *enumerate(texts),
        *enumerate(texts, 1000),
        (0, texts[0]),
        (None, texts[1]),
        (2000, None),
        (2001, " "),
    ]
    shingled_docs = [
        (doc_id, sha256(text.encode()).digest(), shingles(text))
        for doc_id, text in enumerate(texts)
    ]
    expected = [
        (*left_key, *right_key, len(left & right) / len(left | right))
        for (*left_key, left), (*right_key, right) in combinations(shingled_docs, 2)
        if 100 * len(left & right) >= 80 * len(left | right)
    ]
    assert len(expected) > len(texts)
    assert (
        collect_sorted_rows(
            find_jaccard_pairs(make_documents_df(spark, rows), block_texts=8)
        )
        == expected
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 1, 1)),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, None),
        (8, ""),
        (None, "b"),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[1],
        (7, None),
        (8, ""),
        (None, "b"),
    ]


def test_empty_table(spark):
    assert run_jaccard_components(spark, []) == []
    assert collect_sorted_rows(find_jaccard_pairs(make_documents_df(spark, []))) == []


def test_connected_components_maps_long_chain_to_smallest_node(spark):
    nodes = random.Random(1).sample(range(1, 400), 399)
    edges_df = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (500, 501), (600, 600)], "a long, b long"
    )
    assert collect_sorted_rows(find_connected_components(edges_df)) == [
        *((node, 1) for node in range(2, 400)),
        (501, 500),
    ]
