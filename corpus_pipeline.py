"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes (spark, docs, sf_dir) and returns the input for the next stage. Every stage except the last returns
exactly the document columns. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, length, octet_length, size, when

from onblocks.llm.bpe import encode_texts
from onblocks.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_table,
    releasing_shuffles,
    resolve_tokenizer_path,
    with_stored_position,
)
from onblocks.llm.jaccard_join import drop_near_duplicates
from onblocks.llm.mixing import compute_capped_weights, build_mixture
from onblocks.llm.quality import train_quality_model
from onblocks.llm.queries import QUALITY_THRESHOLD, RANK_FILE, trusted_documents
from onblocks.llm.suffix_dedup import deduplicated_text, mark_duplicate_spans
from onblocks.workspace import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null text is scored as empty, and duplicates get the same score.

    If too few documents have a trusted label, all documents are kept.
    """
    model = train_quality_model(
        docs, trusted_documents(read_table(spark, sf_dir, "labels"))
    )
    return docs.select(*DOCUMENT_COLUMNS).where(model.score() >= QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest doc_id per cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that appear in an earlier document, and drop documents that become empty as a result.

    Documents without duplicate spans are unchanged, including those with null or empty text.
    """
    marked_df = mark_duplicate_spans(docs.select(*DOCUMENT_COLUMNS))
    has_no_duplicates = size("repeats") == 0
    first_span = get("repeats", 0)
    marked_df = marked_df.where(
        has_no_duplicates
        | (first_span["end"] - first_span["start"] < octet_length("text"))
    )
    deduped_df = marked_df.withColumn(
        "text", when(has_no_duplicates, col("text")).otherwise(deduplicated_text())
    )
    n_chars = when(has_no_duplicates, col("n_chars")).otherwise(length("text"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using capped weights, dropping documents that exceed a source's target.

    Rows are returned in mixture order. Null and very small sources are pooled into a single source.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return build_mixture(docs, compute_capped_weights(docs)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its mixture `position`, `doc_id`, `lang`, `source`, `token_ids` and `n_tokens`.

    Null text produces no tokens.
    """
    passthrough_columns = ("position", "doc_id", "lang", "source")
    encoded_df = encode_texts(
        with_stored_position(docs),
        resolve_tokenizer_path(RANK_FILE),
        passthrough_columns,
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared scratch directory for the next."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        with releasing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs
