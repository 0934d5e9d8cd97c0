import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from onblocks.llm import maxent, queries
from onblocks.llm.arrays import GOLDEN_GAMMA, Texts
from onblocks.llm.maxent import (
    WIDTH,
    Model,
    TrainingConfig,
    Vocabulary,
    hash_context_features,
    score_texts,
    tokenize,
    choose_softmax_width,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

COUNT_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def brute_force_counts(rows, is_held_out):
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in rows
    ]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def assert_counts(scores_df, rows, is_held_out):
    for actual, expected in zip(
        collect_sorted_rows(scores_df, *COUNT_COLUMNS),
        sort_rows(brute_force_counts(rows, is_held_out)),
        strict=True,
    ):
        assert actual == (*expected[:-1], pytest.approx(expected[-1], rel=1e-9))


def test_untrained_model_matches_unigram_model_on_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "y" * 9000,
        "y" * 9001,
        "abcdefgh12345678 12345678abcdefgh",
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (4, texts[4]),
        (300, "never seen before"),
    ]
    scores_df = score_texts(
        make_documents_df(spark, rows),
        col("doc_id") % 3 == 0,
        TrainingConfig(rounds=0),
        pack_bytes=5000,
    ).cache()
    assert_counts(
        scores_df, rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
    )
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-5)
        for row in scores_df.collect()
    )


def test_outperforms_unigram_model_on_held_out_sample_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    scores_df = queries.language_model_scores(spark, sample_dir).cache()
    assert_counts(
        scores_df, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert (
        scores_df.where("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )


def test_learns_word_order_and_skip_grams_from_training_rows_only(spark):
    rng = random.Random(1)

    def generate_phrases(closing_index_fn):
        return " ".join(
            f"open{n} fill{rng.randrange(400)} close{closing_index_fn(n)}"
            for n in rng.choices(range(8), k=40)
        )

    rows = [(doc_id, generate_phrases(lambda n: n)) for doc_id in range(400)]
    rows += [
        (doc_id, generate_phrases(lambda n: (n + 1) % 8)) for doc_id in range(400, 800)
    ]
    scores = dict(
        collect_sorted_rows(
            score_texts(make_documents_df(spark, rows), col("doc_id") >= 390),
            "doc_id",
            "score",
        )
    )
    assert (
        min(scores[doc_id] for doc_id in range(390, 400))
        > max(scores[doc_id] for doc_id in range(400, 800)) + 20
    )


def test_context_distinguishes_rare_words_with_shared_prefix_in_large_corpus(spark):
    rng = random.Random(2)

    def generate_phrases(numbers, shift):
        return " ".join(f"k{n} zz{(n + shift) % 40}" for n in numbers)

    common_words = " ".join(f"w{n}" for n in range(800))
    rows = [
        (doc_id, f"{common_words} {generate_phrases(rng.choices(range(40), k=20), 0)}")
        for doc_id in range(3200)
    ]
    rows += [(-1, generate_phrases(range(40), 0)), (-2, generate_phrases(range(40), 1))]
    scores = dict(
        collect_sorted_rows(
            score_texts(make_documents_df(spark, rows), col("doc_id") < 0),
            "doc_id",
            "score",
        )
    )
    assert scores[-1] > scores[-2] + 40


def test_model_size_scales_with_token_count_within_limits():
    assert [
        choose_softmax_width(n_tokens, 10**6) for n_tokens in (0, 10**7, 10**8, 10**12)
    ] == [32, 48, 80, 128]
    assert choose_softmax_width(10**12, 500) == 32
    assert [
        len(TrainingConfig().first_weights(n_tokens, 64))
        for n_tokens in (0, 10**8, 10**12)
    ] == [2**17, 2**18, 2**20]
    assert (
        TrainingConfig(max_weight_bytes=2**26).first_weights(10**12, 128).nbytes
        == 2**26
    )


def test_cell_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    vocabulary = Vocabulary(np.empty(0, np.uint64), rng.random(WIDTH * WIDTH), 0)
    model = Model(vocabulary, rng.standard_normal((2**10, WIDTH)))
    tokens, offsets = tokenize(Texts.of(pa.array([b"some words of history"])))
    context_hashes = hash_context_features(tokens, vocabulary.cells(tokens), offsets)[
        :, [3] * WIDTH * WIDTH
    ]
    assert (
        10 ** model.log_probabilities(context_hashes, np.arange(WIDTH * WIDTH))
    ).sum() == pytest.approx(1, abs=1e-5)


def test_handles_empty_training_set(spark):
    assert score_texts(make_documents_df(spark, []), lit(False)).count() == 0
    (row,) = collect_sorted_rows(
        score_texts(make_documents_df(spark, [(1, "a b")]), lit(True))
    )
    assert row == pytest.approx((1, True, 3, 0, 0, 0, 0), abs=1e-6)


def test_wider_model_starts_as_unigram_model_and_stays_normalized():
    rng = np.random.default_rng(2)
    cells = np.arange(56 * 56)
    mass = rng.random(len(cells))
    model = Model(Vocabulary(np.empty(0, np.uint64), mass, 0), np.zeros((2**10, 56)))
    context_hashes = rng.integers(2**64, size=(4, 1), dtype=np.uint64).repeat(
        len(cells), axis=1
    )
    assert 10 ** model.log_probabilities(context_hashes, cells) == pytest.approx(
        mass / mass.sum(), rel=1e-4
    )
    model.learn(context_hashes, cells, np.zeros(2**10, np.int64), 0.3)
    assert (
        10 ** model.log_probabilities(context_hashes, cells)
    ).sum() == pytest.approx(1, abs=1e-5)


def reference_gradient_step(
    weights, mass, context_hashes, cells, update_counts, learning_rate
):
    """Return a batch's log10 probabilities and the weights after one gradient step, in double precision."""
    classes, slots = np.divmod(cells, len(mass))
    within_class_hashes = (
        context_hashes + (classes + 1).astype(np.uint64) * GOLDEN_GAMMA
    )
    log_probs = 0
    updated_weights = weights.copy()
    token_indices = np.arange(len(cells))
    for hashes, prior, targets in (
        (context_hashes, mass.sum(axis=1), classes),
        (within_class_hashes, mass[classes], slots),
    ):
        rows = (hashes // np.uint64(2**64 // len(weights))).astype(np.int64)
        exp_logits = np.exp(
            (
                weights[rows].sum(axis=0)
                + np.log(prior / prior.sum(axis=-1, keepdims=True))
            ).clip(-50, 30)
        )
        gradient = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        log_probs += np.log10(gradient[token_indices, targets])
        gradient[token_indices, targets] -= 1
        batch_counts = np.bincount(rows.ravel(), minlength=len(weights))
        update_counts += batch_counts
        np.subtract.at(
            updated_weights,
            rows,
            gradient
            / (np.sqrt(update_counts[rows]) / learning_rate + batch_counts[rows])[
                :, :, None
            ],
        )
    return log_probs, updated_weights


@pytest.mark.parametrize(
    "width, n_rows, n_tokens, scale",
    [
        (32, 2**14, 1, 1),
        (32, 2**4, 700, 1),
        (56, 2**14, 2049, 1),
        (80, 2**12, 307, 15),
        (128, 2**14, 2048, 1),
    ],
)
def test_blockwise_gradient_steps_match_full_batch_reference(
    width, n_rows, n_tokens, scale
):
    rng = np.random.default_rng(3)
    mass = rng.random((width, width))
    model = Model(
        Vocabulary(np.empty(0, np.uint64), mass.ravel(), 0),
        scale * rng.standard_normal((n_rows, width)),
    )
    update_counts, expected_counts = np.zeros((2, n_rows), np.int64)
    for batch_size in (n_tokens, n_tokens // 2 + 1):
        context_hashes = rng.integers(2**64, size=(4, batch_size), dtype=np.uint64)
        cells = rng.integers(width * width, size=batch_size)
        context_hashes[0], context_hashes[1] = (
            context_hashes[0, 0],
            context_hashes[1, rng.zipf(1.3, batch_size) % batch_size],
        )
        expected_log_probs, expected_weights = reference_gradient_step(
            model.weights.astype(np.float64),
            mass,
            context_hashes,
            cells,
            expected_counts,
            0.3,
        )
        assert model.log_probabilities(context_hashes, cells) == pytest.approx(
            expected_log_probs, abs=2e-5
        )
        model.learn(context_hashes, cells, update_counts, 0.3)
        assert np.abs(model.weights - expected_weights).max() < 1e-6 * scale
        assert (update_counts == expected_counts).all()


def test_max_width_model_does_not_materialize_all_weight_rows_of_a_batch():
    rng = np.random.default_rng(4)
    width = maxent.MAX_WIDTH
    model = Model(
        Vocabulary(np.empty(0, np.uint64), rng.random(width * width), 0),
        np.zeros((2**15, width)),
    )
    context_hashes = rng.integers(2**64, size=(4, 2048), dtype=np.uint64)
    cells = rng.integers(width * width, size=2048)
    update_counts = np.zeros(2**15, np.int64)
    model.learn(context_hashes, cells, update_counts, 0.3)
    tracemalloc.start()
    try:
        model.learn(context_hashes, cells, update_counts, 0.3)
        model.log_probabilities(context_hashes, cells)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < context_hashes.size * model.weights[0].nbytes


def test_scoring_initializes_model_once_per_task(spark, monkeypatch):
    init_count = spark.sparkContext.accumulator(0)

    def model_spy(vocabulary, weights):
        init_count.add(1)
        return Model(vocabulary, weights)

    monkeypatch.setattr(maxent, "Model", model_spy)
    rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)]
    scores_df = score_texts(
        make_documents_df(spark, rows),
        lit(False),
        TrainingConfig(rounds=0),
        pack_bytes=500,
    )
    assert len(scores_df.collect()) == len(rows)
    assert 1 <= init_count.value <= int(spark.conf.get("spark.sql.shuffle.partitions"))
