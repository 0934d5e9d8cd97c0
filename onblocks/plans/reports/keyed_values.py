"""Two-decimal mean delay reports over string values keyed by carrier_year_month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count

from onblocks.functions.keys import key_month, get_key_part
from onblocks.functions.month_vectors import (
    format_pairs,
    collect_month_vector,
    single_month_vector,
)
from onblocks.functions.predicates import all_not_null
from onblocks.functions.tallies import (
    exact_mean,
    merge_sum_counts,
    agg_sum_count_by,
    two_decimals,
)
from onblocks.functions.values import as_number
from onblocks.sources.text_reports import write_report


def aggregate_by_key(keyed_delays: DataFrame) -> DataFrame:
    """Return the sum and count of numeric values per raw key, with the month parsed from the key."""
    delays = keyed_delays.where(all_not_null("delay_key")).withColumn(
        "delay", as_number(col("delay_text"))
    )
    return agg_sum_count_by(delays, ["delay_key"], "delay").withColumn(
        "key_month", key_month(col("delay_key"))
    )


def build_key_report(keyed_delays: DataFrame) -> DataFrame:
    """Build twelve month-value pairs per key, with only the key's month set to its mean."""
    vector = single_month_vector(
        col("key_month"), two_decimals(exact_mean(col("delays")))
    )
    return aggregate_by_key(keyed_delays).select(
        "delay_key",
        "key_month",
        col("delays.flights").alias("value_count"),
        format_pairs(vector).alias("report"),
    )


def write_key_report(keyed_delays: DataFrame, output: str) -> DataFrame:
    """Write the per-key report as text to a new directory and return its rows."""
    return write_report(
        build_key_report(keyed_delays),
        output,
        "delay_key",
        [asc("delay_key")],
        files=None,
    )


def build_carrier_year_report(keyed_delays: DataFrame) -> DataFrame:
    """Build twelve month-mean pairs per carrier and year, merging keys that format the same month differently."""
    key = col("delay_key")
    monthly_totals = (
        aggregate_by_key(keyed_delays)
        .where(all_not_null("key_month") & (col("delays.flights") > 0))
        .groupBy(
            get_key_part(key, 1).alias("carrier"),
            get_key_part(key, 2).alias("key_year"),
            "key_month",
        )
        .agg(merge_sum_counts("delays").alias("delays"))
    )
    return monthly_totals.groupBy("carrier", "key_year").agg(
        F.sum("delays.flights").alias("value_count"),
        count("*").cast("int").alias("months_present"),
        format_pairs(
            collect_month_vector(
                col("key_month"), two_decimals(exact_mean(col("delays")))
            )
        ).alias("report"),
    )
