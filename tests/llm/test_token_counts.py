import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit

from onblocks.errors import JobError
from onblocks.llm import queries
from onblocks.llm.corpus import resolve_tokenizer_path
from onblocks.llm.token_counts import count_tokens
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


def test_counts_match_sentencepiece(spark, tmp_path, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000), *["copy"] * 30]),
        (None, "no id"),
        (3, "x"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model)
    expected_counts = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    result_df = queries.document_token_counts(spark, str(tmp_path), f"{tmp_path}/cache")
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, row[2] > 4096) for row in expected_counts
    )
    assert spark.read.parquet(f"{tmp_path}/cache").count() == len(
        {text or "" for _, text in rows}
    )


def test_reuses_cached_counts_and_appends_only_cache_misses(spark, tmp_path, model):
    original_cache_path = f"{tmp_path}/first"
    modified_cache_path = f"{tmp_path}/second"
    count_tokens(make_documents_df(spark, [(1, "old")]), model, original_cache_path)
    # Write an incorrect count twice to verify that cache hits are not recomputed and duplicate entries are harmless.
    incorrect_counts_df = spark.read.parquet(original_cache_path).withColumn(
        "n_tokens", lit(99).cast("long")
    )
    incorrect_counts_df.union(incorrect_counts_df).write.partitionBy(
        "tokenizer_digest"
    ).parquet(modified_cache_path)
    for _ in range(2):
        counts_df = count_tokens(
            make_documents_df(spark, [(7, "old"), (8, "new")]),
            model,
            modified_cache_path,
        )
        assert collect_sorted_rows(counts_df) == [(7, 3, 99), (8, 3, 1)]
        assert spark.read.parquet(modified_cache_path).count() == 3


def test_tokenizers_do_not_share_cached_counts(spark, tmp_path, model):
    text = "one <|endoftext|> two"
    bpe_path = resolve_tokenizer_path("byte_bpe_50k.json")
    sentencepiece_count = (
        count_tokens(make_documents_df(spark, [(1, text)]), model, f"{tmp_path}/cache")
        .first()
        .n_tokens
    )
    bpe_count = (
        count_tokens(
            make_documents_df(spark, [(1, text)]), bpe_path, f"{tmp_path}/cache"
        )
        .first()
        .n_tokens
    )
    assert (
        sentencepiece_count
        != bpe_count
        == len(
            tokenizers.Tokenizer.from_file(bpe_path).encode(
                text, add_special_tokens=False
            )
        )
    )


def test_empty_table_and_unknown_tokenizer(spark, tmp_path, model):
    assert (
        count_tokens(make_documents_df(spark, []), model, f"{tmp_path}/cache").count()
        == 0
    )
    with pytest.raises(JobError):
        count_tokens(
            make_documents_df(spark, []), "vocabulary.txt", f"{tmp_path}/cache"
        )
