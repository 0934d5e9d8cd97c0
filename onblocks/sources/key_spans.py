"""Summarize many keys as a few spans, used as filters for Parquet data skipping on sorted tables.

A span is an inclusive key range, stored as a row of `first` and `last`. Spans may cover extra keys, but always cover
every input key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    left,
    lit,
    sequence,
    try_validate_utf8,
)
from pyspark.sql.types import DateType, IntegralType, StringType

MAX_SPANS = 128

# Key types that round-trip losslessly through a string cast.
KEY_TYPES = (StringType, DateType, IntegralType)

_MAX_PREFIX_LENGTH = 16


def keys_to_spans(df: DataFrame, column: str) -> DataFrame:
    """Return a single-key span for each row with a non-null key."""
    return df.select(col(column).alias("first"), col(column).alias("last")).dropna()


def coarsen_spans(spans: DataFrame, max_spans: int = MAX_SPANS) -> DataFrame:
    """Merge spans whose first keys share a prefix, using the longest prefix that yields at most `max_spans` spans.

    This groups row keys by month, year or carrier, and dates by day, month or year.
    """
    fine_spans = _merge_by_prefix(spans, _MAX_PREFIX_LENGTH)
    with_lengths = fine_spans.withColumn(
        "length", explode(sequence(lit(1), lit(_MAX_PREFIX_LENGTH)))
    )
    counts = with_lengths.groupBy("length").agg(
        count_distinct(_prefix(col("length"))).alias("spans")
    )
    return _merge_by_prefix(
        fine_spans,
        counts.where(col("spans") <= max_spans).agg(F.max("length")).first()[0] or 0,
    )


def build_span_filter(
    spans: DataFrame, column: str, max_spans: int = MAX_SPANS
) -> Column:
    """Build a predicate matching keys within any of the coarsened spans. Null keys never match."""
    key = col(column)
    key_type = spans.schema["first"].dataType

    def is_in_span(first: str | None, last: str | None) -> Column:
        lower_bound_check = (
            lit(True) if first is None else key >= lit(first).cast(key_type)
        )
        return (
            lower_bound_check
            if last is None
            else lower_bound_check & (key <= lit(last).cast(key_type))
        )

    # Invalid UTF-8 would be corrupted when converted to a filter literal, so leave that side of the span unbounded.
    bounds = [
        try_validate_utf8(col(bound).cast("string")) for bound in ("first", "last")
    ]
    return key.isNotNull() & _any_of(
        [
            is_in_span(*span)
            for span in coarsen_spans(spans, max_spans).select(*bounds).collect()
        ]
    )


def _prefix(length: Column) -> Column:
    return left(col("first").cast("string"), length)


def _merge_by_prefix(spans: DataFrame, length: int) -> DataFrame:
    merged = spans.groupBy(_prefix(lit(length))).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return merged.select("first", "last")


def _any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR as a balanced tree to limit recursion depth in the planner."""
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(False)
    return _any_of(predicates[::2]) | _any_of(predicates[1::2])
