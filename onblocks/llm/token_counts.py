"""Cached token counting, so that each distinct text is tokenized only once per tokenizer."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, make_valid_utf8, struct

from onblocks import folders
from onblocks.errors import JobError
from onblocks.llm.corpus import digest, materialize, releasing_shuffles, text_bytes
from onblocks.workspace import create_local_df, new_scratch_path

_CACHE_KEY = ["content_digest", "tokenizer_digest"]
_CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"


@dataclass(frozen=True)
class TokenizerFile:
    """A SentencePiece `.model` or a Hugging Face `.json` tokenizer."""

    suffix: str
    content: bytes

    def version(self) -> str:
        """Return a digest of the tokenizer file and the name and version of its library."""
        library = sentencepiece if self.suffix == ".model" else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens, without added special tokens, truncation or padding."""
        if self.suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] = make_valid_utf8,
) -> DataFrame:
    """Return doc_id, `n_bytes` and `n_tokens` for every row. Cache misses are tokenized and added to the cache.

    Text is hashed and tokenized after `normalise`, which by default only repairs invalid UTF-8, since any other change
    could alter the count. Null text is treated as empty. Duplicate rows and null ids are kept; other columns are
    ignored. The cache is an append-only Parquet directory; entries written by multiple jobs are deduplicated on read.
    """
    spark = documents.sparkSession
    file = Path(tokenizer_path)
    if file.suffix not in (".model", ".json"):
        raise JobError(f"{file} is neither a .model nor a .json tokenizer")
    tokenizer = TokenizerFile(file.suffix, file.read_bytes())
    version = lit(tokenizer.version())
    content = normalise(text_bytes().cast("string"))
    texts = documents.select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        content.alias("content"),
    )
    texts = texts.withColumn("content_digest", digest(col("content").cast("binary")))
    keys = materialize(texts.drop("content")).withColumn("tokenizer_digest", version)

    misses = keys.groupBy(*_CACHE_KEY).agg(F.min("doc_id").alias("doc_id"))
    misses = misses.join(_read_cached_counts(spark, cache_dir), _CACHE_KEY, "left_anti")
    # Write the cache misses out so the planner knows their size and can broadcast a small set, avoiding a text shuffle.
    misses_dir = new_scratch_path(spark)
    misses.select(_row_key()).write.parquet(misses_dir)
    misses = spark.read.parquet(misses_dir)
    if not misses.isEmpty():
        # Including doc_id in the join key spreads duplicate texts across tasks to avoid skew; only one copy matches.
        uncached = (
            texts.select(_row_key(), "content")
            .dropDuplicates(["row_key"])
            .join(misses, "row_key", "left_semi")
        )
        with releasing_shuffles(spark):
            new_counts = _tokenize_and_count(
                uncached.select("row_key.content_digest", "content"), tokenizer
            )
            new_counts.withColumn("tokenizer_digest", version).write.parquet(
                cache_dir, "append", "tokenizer_digest"
            )
    counts = materialize(
        _read_cached_counts(spark, cache_dir).where(col("tokenizer_digest") == version)
    )
    return keys.join(counts, _CACHE_KEY, "left").select("doc_id", "n_bytes", "n_tokens")


def _row_key() -> Column:
    return struct("doc_id", "content_digest").alias("row_key")


def _read_cached_counts(spark: SparkSession, cache_dir: str) -> DataFrame:
    if not folders.exists(spark, cache_dir):
        return create_local_df(spark, [], _CACHE_SCHEMA)
    cached_counts = spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir)
    return cached_counts.groupBy(*_CACHE_KEY).agg(F.min("n_tokens").alias("n_tokens"))


def _tokenize_and_count(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or tokenizer.counter()
            counts = pa.array(
                [counter(text.as_py()) for text in batch["content"]], pa.int64()
            )
            yield pa.record_batch(
                {"content_digest": batch["content_digest"], "n_tokens": counts}
            )

    return texts.mapInArrow(
        count_partition_tokens, "content_digest binary, n_tokens long"
    )
