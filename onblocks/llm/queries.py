"""Queries that run each corpus operator with its production parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, length, lit, sha2, size

from onblocks.llm.bpe import encode_texts
from onblocks.llm.collision_search import find_nearest_neighbours
from onblocks.llm.corpus import (
    in_fold,
    read_table,
    ensure_min_partitions,
    text_bytes,
    resolve_tokenizer_path,
)
from onblocks.llm.embedding_dedup import find_near_duplicate_vectors
from onblocks.llm.html_text import extract_text
from onblocks.llm.jaccard_join import find_jaccard_components
from onblocks.llm.maxent import score_texts
from onblocks.llm.mixing import compute_capped_weights, interleave_sources
from onblocks.llm.quality import train_quality_model
from onblocks.llm.suffix_dedup import deduplicated_bytes, mark_duplicate_spans
from onblocks.llm.token_counts import count_tokens
from onblocks.workspace import new_scratch_path

__all__ = [
    "bpe_round_trip",
    "document_token_counts",
    "language_model_scores",
    "mixing_schedule",
    "near_duplicate_embeddings",
    "near_duplicate_texts",
    "nearest_embeddings",
    "page_texts",
    "quality_scores",
    "repeated_passages",
]

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.5


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded bytes."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return encode_texts(
        documents, resolve_tokenizer_path(RANK_FILE), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and maximum-entropy models trained on a 90% split."""
    return score_texts(
        ensure_min_partitions(read_table(spark, data_dir, "documents")),
        held_out=in_fold(0, 10),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 50 == 0), k=5
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block, release, deadline and position in a data mixture with capped source weights."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return interleave_sources(
        documents, compute_capped_weights(documents), key=["doc_id"]
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_jaccard_components(read_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links, cluster and keep flag at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds a 4,096-token context.

    Without `cache_dir`, the cache starts empty and lasts only for the lifetime of the application.
    """
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        documents,
        resolve_tokenizer_path(PIECE_MODEL),
        cache_dir or new_scratch_path(spark),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the positive labels in two of three folds."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        documents, trusted_documents(read_table(spark, data_dir, "labels"))
    )
    scored = documents.select(
        "doc_id", in_fold(1, 3).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes found in an earlier document, returning removal counts and a digest of what remains."""
    return mark_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        aggregate(
            "repeats",
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(deduplicated_bytes(), 256).alias("kept_sha256"),
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Return the doc_ids with a positive label, excluding the one fold in three held out for evaluation."""
    return labels.where((col("quality") == 1) & ~in_fold(1, 3)).select("doc_id")
