"""Data quality audits for invalid, duplicate and missing records in the flight feed."""

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    month,
    translate,
    trim,
    when,
    year,
)

from onblocks.functions.clocks import is_valid_hhmm, utc_date
from onblocks.functions.predicates import (
    FLAG_CLEAR,
    FLAG_SET,
    all_not_null,
    is_cancelled,
    is_late,
)
from onblocks.layout import DELAY_CAUSES, FLIGHT_KEY
from onblocks.operators.histograms import build_histogram, with_cumulative_counts
from onblocks.sources.tables import publish

_LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


def rule_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. Comparisons with null yield null, which is not a violation."""

    def sum_minutes(*columns: str) -> Column:
        return sum(col(name).cast("bigint") for name in columns)

    time_columns = ("crs_dep_time", "dep_time", "crs_arr_time", "arr_time")
    valid_flags = (FLAG_CLEAR, FLAG_SET)
    return {
        "period": (col("flight_year") != year("flight_date"))
        | (col("flight_month") != month("flight_date")),
        "delay_minutes": all_not_null("arr_delay")
        & (col("arr_delay_minutes") != greatest("arr_delay", lit(0))),
        "late_flag": col("arr_del15") != is_late("arr_delay").cast("int"),
        "elapsed": col("actual_elapsed_time")
        != sum_minutes("taxi_out", "air_time", "taxi_in"),
        "causes": col("arr_delay_minutes")
        != sum_minutes(*[f"{cause}_delay" for cause in DELAY_CAUSES]),
        "flag": ~col("cancelled").isin(*valid_flags)
        | ~col("diverted").isin(*valid_flags),
        "cancelled_arrived": is_cancelled() & all_not_null("arr_delay"),
        "clock": functools.reduce(
            operator.or_, (~is_valid_hhmm(name) for name in time_columns)
        ),
    }


def write_rule_violations(records: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the violations table with one row per record and violated rule, partitioned by rule."""
    violated_rules = array(
        *[
            when(condition, name)
            for name, condition in rule_violation_conditions().items()
        ]
    )
    violations = records.select(
        "record_id", explode(violated_rules).alias("rule_name")
    ).where(all_not_null("rule_name"))
    return publish(violations.hint("rebalance"), table_path, partition_by=["rule_name"])


def find_duplicate_flights(records: DataFrame) -> DataFrame:
    """Return flights that have multiple records, with their distinct outcome count and first and last delay.

    An outcome is the cancelled and diverted flags plus the departure and arrival delays. A single outcome means the
    records are simple duplicates; multiple outcomes mean that metrics depend on which record is used.
    """
    outcomes = (
        records.where(all_not_null(*FLIGHT_KEY))
        .groupBy(*FLIGHT_KEY, "cancelled", "diverted", "dep_delay", "arr_delay_minutes")
        .agg(
            count("*").alias("reports"),
            F.min("record_id").alias("first_id"),
            F.max("record_id").alias("last_id"),
        )
    )
    return (
        outcomes.groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("outcomes"),
            F.min("first_id").alias("first_record_id"),
            F.max("last_id").alias("last_record_id"),
            min_by("arr_delay_minutes", "first_id").alias("first_delay"),
            max_by("arr_delay_minutes", "last_id").alias("last_delay"),
        )
        .where(col("reports") > 1)
    )


def find_reporting_gaps(records: DataFrame) -> DataFrame:
    """Find date ranges with no records between each carrier's first and last flight date.

    Reports show 0 for both zero delay and missing data. This audit distinguishes the two.
    """
    carrier_dates = (
        records.where(all_not_null("carrier", "flight_date"))
        .select("carrier", "flight_date")
        .distinct()
    )
    next_date = lead("flight_date").over(
        Window.partitionBy("carrier").orderBy("flight_date")
    )
    return carrier_dates.select(
        "carrier",
        date_add("flight_date", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "flight_date") - 1).alias("missing_days"),
    ).where(col("missing_days") > 0)


def compute_feed_latency(records: DataFrame) -> DataFrame:
    """Count each carrier's records by days from flight date to UTC receipt date, with the cumulative share received.

    A daily close excludes records that arrive after its cutoff; this shows how many any given cutoff would exclude.
    """
    days_late = datediff(utc_date("received_at"), "flight_date")
    latencies = records.where(all_not_null("carrier", "flight_date")).withColumn(
        "days_late", days_late
    )
    return with_cumulative_counts(
        build_histogram(latencies, ["carrier"], "days_late"),
        ["carrier"],
        col("days_late"),
    ).selectExpr(
        "carrier",
        "days_late",
        "flights AS records",
        "flights_up_to / group_flights AS received_share",
    )


def find_unknown_codes(
    records: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find codes missing from their lookup table, suggesting a known code if trimming and uppercasing gives a match."""
    code_counts = (
        records.unpivot(
            "record_id", ["carrier", "origin", "dest"], "field_name", "code"
        )
        .where(all_not_null("code"))
        .groupBy("field_name", "code")
        .agg(count("*").alias("records"), F.min("record_id").alias("first_record_id"))
    )
    known_codes = carriers.select(
        lit("carrier").alias("field_name"), col("carrier").alias("code")
    ).union(airports.select(explode(lit(["origin", "dest"])), "airport"))
    suggestions = known_codes.select(
        "field_name", col("code").alias("tidied"), col("code").alias("suggested_code")
    )
    return (
        code_counts.join(known_codes, ["field_name", "code"], "left_anti")
        .withColumn("tidied", translate(trim("code"), _LOWER_CASE, _LOWER_CASE.upper()))
        .join(suggestions, ["field_name", "tidied"], "left")
        .drop("tidied")
    )
