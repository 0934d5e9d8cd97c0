import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from onblocks.llm import queries
from onblocks.llm.corpus import in_fold
from onblocks.llm.quality import train_quality_model
from onblocks.workspace import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
)


def generate_low_quality_text(seed):
    """Generate text deliberately degraded with separators, uppercasing or repetition."""
    words = generate_text(seed, 120).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 120)][
        seed % 3
    ]


def make_ids_df(spark, doc_ids):
    return create_local_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.mark.parametrize("n_good", [300, 850])
def test_classifies_quality_from_positive_labels_only(spark, n_good):
    docs_df = make_documents_df(
        spark,
        [
            (
                n,
                (
                    generate_text(n, 40 + n % 200)
                    if n < n_good
                    else generate_low_quality_text(n)
                ),
            )
            for n in range(1000)
        ],
    )
    model = train_quality_model(docs_df, make_ids_df(spark, range(0, n_good, 3)))
    assert model.prior == pytest.approx(n_good / 1000, abs=0.06)
    scores = collect_sorted_rows(docs_df, "doc_id", model.score())
    assert (
        np.mean([(score >= 0.5) == (doc_id < n_good) for doc_id, score in scores])
        >= 0.99
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = queries.quality_scores(spark, sample_dir).cache()
    positive_rate_by_label = dict(
        scores_df.where("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(avg("predicted"))
        .collect()
    )
    assert positive_rate_by_label[1] >= 0.98 and positive_rate_by_label[0] <= 0.15

    flipped_label = when(in_fold(1, 3), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored_df = queries.quality_scores(spark, str(tmp_path))
    assert dict(collect_sorted_rows(rescored_df, "doc_id", "score")) == pytest.approx(
        dict(collect_sorted_rows(scores_df, "doc_id", "score"))
    )


def test_edge_case_rows_get_valid_probabilities(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 30_000), generate_low_quality_text(1)]
        ),
        (None, "no id"),
        (3, "x"),
    ]
    docs_df = make_documents_df(spark, rows)
    scores = collect_sorted_rows(
        docs_df,
        "doc_id",
        train_quality_model(
            docs_df, make_ids_df(spark, [*range(10), 4, None, 77])
        ).score(),
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == scores[1][1] and scores[3] == scores[4]


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, None)]])
def test_rejects_nothing_without_positive_examples(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        docs_df, train_quality_model(docs_df, make_ids_df(spark, [9])).score()
    ) == [(0.5,)] * len(rows)


@pytest.mark.parametrize("n_rows", [12, 48, 300])
def test_rejects_nothing_in_clean_corpus(spark, n_rows):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 40 + 7 * n % 200)) for n in range(n_rows)]
    )
    model = train_quality_model(docs_df, make_ids_df(spark, range(0, n_rows, 4)))
    assert docs_df.where(model.score() < 0.5).count() == 0
