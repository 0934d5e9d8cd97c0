import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from onblocks.errors import JobError
from onblocks.llm import mixing, queries
from onblocks.llm.mixing import (
    compute_capped_weights,
    build_fixed_weights,
    interleave_sources,
    build_mixture,
)
from tests.llm.made_up import make_documents_df, generate_text, collect_sorted_rows


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents_df(
        spark, [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    )


@pytest.mark.parametrize(
    "weights",
    [{"a": 7, "b": 4, "c": 2}, {"heavy": 10, **{f"light{n}": 1 for n in range(10)}}],
)
def test_every_prefix_is_within_one_block_of_target_share(spark, weights):
    rows = build_mixture(
        make_corpus(spark, dict.fromkeys(weights, 120)),
        build_fixed_weights(spark, weights),
        block_rows=3,
    ).collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    block_counts = Counter()
    total_weight = sum(weights.values())
    for n_slots, row in enumerate(rows[::3], 1):
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - Fraction(n_slots * weight, total_weight)) < 1
            for source, weight in weights.items()
        )
    assert max(block_counts.values()) == 40


def test_matches_hand_computed_schedule(spark):
    # Block deadlines are 2, 4 and 5 for source a, and 3 and 5 for source b. A fourth block of b would take slot 9.
    rows = build_mixture(
        make_corpus(spark, {"a": 9, "b": 3}),
        build_fixed_weights(spark, {"a": 3, "b": 2}),
        block_rows=1,
    ).collect()
    assert "".join(row.source for row in rows) == "abaab" + "abaa"


def test_positions_depend_on_seed_but_not_partitioning(spark, settings):
    docs_df = make_corpus(spark, {"a": 300, "b": 100})
    weights = build_fixed_weights(spark, {"a": 2, "b": 1})
    baseline = collect_sorted_rows(
        interleave_sources(docs_df, weights), "doc_id", "position"
    )
    with settings({"spark.sql.shuffle.partitions": "7"}):
        assert (
            collect_sorted_rows(
                interleave_sources(docs_df.repartition(5), weights),
                "doc_id",
                "position",
            )
            == baseline
        )
    assert (
        collect_sorted_rows(
            interleave_sources(docs_df, weights, seed=1), "doc_id", "position"
        )
        != baseline
    )


def test_returns_all_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (None, generate_text(1, 30_000), "a"),
        (2, "", None),
        (3, "x", "unlisted"),
    ]
    docs_df = make_documents_df(spark, rows).withColumnRenamed("lang", "slot")
    pooled_df = interleave_sources(
        docs_df, build_fixed_weights(spark, {"a": 3, None: 2}), block_rows=1
    )
    assert collect_sorted_rows(pooled_df, "position", "in_mix", "rank") == [
        (position, True, "clash") for position in range(5)
    ]
    single_source_df = interleave_sources(
        docs_df, build_fixed_weights(spark, {"a": 1, "unlisted": 0}), block_rows=1
    )
    assert collect_sorted_rows(single_source_df, "position", "in_mix") == [
        (0, True),
        (1, True),
        (2, True),
        (None, False),
        (None, False),
    ]


def test_hot_source_is_capped_and_tiny_sources_do_not_truncate_mixture(spark):
    docs_df = make_corpus(
        spark, {"hot": 600, "b": 200, "c": 192, **{f"tiny{n}": 1 for n in range(8)}}
    )
    source_counts = Counter(
        row.source[:4]
        for row in build_mixture(
            docs_df, compute_capped_weights(docs_df, max_share=0.2)
        ).collect()
    )
    assert source_counts == {"hot": 200, "b": 200, "c": 192, "tiny": 8}


def test_capping_hot_null_source_preserves_tiny_sources(spark):
    docs_df = make_corpus(
        spark, {None: 900, "a": 41, **{f"tiny{n}": 1 for n in range(59)}}
    )
    source_counts = Counter(
        row.source and row.source[:4]
        for row in build_mixture(docs_df, compute_capped_weights(docs_df)).collect()
    )
    assert 50 <= source_counts.pop(None) <= 56 and source_counts == {
        "a": 41,
        "tiny": 59,
    }


def test_many_uneven_sources_below_cap_keep_all_documents(spark):
    sizes = {f"source{n}": 1 + n * 37 % 199 for n in range(1000)}
    docs_df = make_corpus(spark, {**sizes, "hot": 20_000})
    rows = (
        build_mixture(docs_df, compute_capped_weights(docs_df))
        .select("source", "position", "release", "slot", "deadline")
        .collect()
    )
    source_counts = Counter(row.source for row in rows)
    cap = (sum(sizes.values()) + 20_000) // 20
    hot_count = source_counts.pop("hot")
    assert source_counts.total() == sum(sizes.values()) and source_counts == sizes
    assert cap <= hot_count < cap + 2 * mixing.BLOCK_ROWS
    assert len({row.position for row in rows}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)


@pytest.mark.parametrize(("parts", "scale"), [(5, 1), (128, 1), (16, 10**15)])
def test_partitioned_schedule_matches_sequential_reference(
    spark, monkeypatch, parts, scale
):
    rng = random.Random(parts)
    sizes = {f"source{n:02d}": rng.choice([1, 2, 3, 7, 19, 160]) for n in range(40)}
    weights = {
        source: size * scale + rng.randrange(scale) for source, size in sizes.items()
    }
    monkeypatch.setattr(mixing, "_PARTS", parts)
    monkeypatch.setattr(mixing, "_BLOCKS_AT_ONCE", 50)
    schedule_df = interleave_sources(
        make_corpus(spark, sizes), build_fixed_weights(spark, weights), block_rows=1
    )
    rows = collect_sorted_rows(schedule_df, "slot", "source", "block")

    block_counts = Counter()
    total_weight = sum(weights.values())
    expected = []
    for slot in range(rows[-1][0] + 1):
        ready_sources = [
            source
            for source, weight in weights.items()
            if block_counts[source] * total_weight // weight <= slot
        ]
        source = min(
            ready_sources,
            key=lambda source: -(
                -(block_counts[source] + 1) * total_weight // weights[source]
            ),
        )
        if block_counts[source] < sizes[source]:
            expected.append((slot, source, block_counts[source]))
        block_counts[source] += 1
    assert rows == expected and len(rows) == sum(sizes.values())


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {None: 2, "a": 1}])
def test_empty_and_tiny_tables(spark, sizes):
    docs_df = make_corpus(spark, sizes)
    assert build_mixture(docs_df, compute_capped_weights(docs_df)).count() == sum(
        sizes.values()
    )


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": 5000.5}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(JobError):
        interleave_sources(
            make_corpus(spark, {"a": 1}), build_fixed_weights(spark, weights)
        )


def test_sample_schedule_uses_no_python_udfs(spark, sample_dir, capsys):
    schedule_df = queries.mixing_schedule(spark, sample_dir)
    schedule_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
    positions = collect_sorted_rows(schedule_df, "position")
    assert (
        len(set(positions))
        == len(positions)
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )


def test_splitting_skewed_keys_shrinks_buckets_without_changing_result(
    spark, monkeypatch
):
    rows = [
        ([n, 7, None][n % 3], "x", "hot" if n % 10 else "small") for n in range(900)
    ]
    docs_df = make_documents_df(spark, rows)
    weights = build_fixed_weights(spark, {"hot": 5, "small": 1})
    expected = collect_sorted_rows(interleave_sources(docs_df, weights))

    captured_dfs = []
    original_bucket_counts = mixing._bucket_counts
    monkeypatch.setattr(mixing, "_TIED_ROWS", 0)
    monkeypatch.setattr(
        mixing,
        "_bucket_counts",
        lambda df: captured_dfs.append(df) or original_bucket_counts(df),
    )
    assert collect_sorted_rows(interleave_sources(docs_df, weights)) == expected
    max_size_before, max_size_after = (
        original_bucket_counts(df).agg(F.max("count")).first()[0] for df in captured_dfs
    )
    assert max_size_before >= 270 and max_size_after < 90
