"""Data quality audits for CSV lines and stored rows, including lines dropped by loads and reports."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    sha2,
    struct,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from onblocks.errors import JobError
from onblocks.functions.keys import row_key
from onblocks.functions.predicates import all_non_empty, is_cancelled, is_flown
from onblocks.functions.values import as_date, as_integer, as_number
from onblocks.layout import FIELDS
from onblocks.operators.joins import hint_shuffle_join
from onblocks.operators.keyed_rows import CELL_COLUMNS, get_latest_corrections
from onblocks.operators.lines import (
    DATA,
    HEADER,
    SHORT,
    data_lines,
    is_line_kind,
    parse_lines,
)
from onblocks.operators.monthly import (
    REPORT_YEAR,
    REQUIRED_TEXT_COLUMNS,
    is_reportable,
    cast_flight_fields,
)
from onblocks.operators.records import CARRIER_PERIOD
from onblocks.sources.tables import publish


def rejection_reason(year: int) -> Column:
    """Return the first reason the CSV report rejects a parsed line, or null if the line is accepted."""
    line_year = as_integer(col("flight_year"))
    month = as_integer(col("flight_month"))
    return (
        when(~is_line_kind(DATA), col("line_kind"))
        .when(line_year.isNull(), "bad_year")
        .when(line_year != year, "other_year")
        .when(month.isNull() | ~month.between(1, 12), "bad_month")
        .when(is_cancelled(), "cancelled")
        .when(~is_flown(), "bad_flag")
        .when(
            ~all_non_empty(*REQUIRED_TEXT_COLUMNS, "arr_delay_minutes"), "missing_field"
        )
        .when(as_number(col("arr_delay_minutes")).isNull(), "bad_delay")
    )


def write_rejected_lines(
    lines: DataFrame, table_path: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Overwrite the table of lines rejected by the CSV report, partitioned by reason.

    Accepted lines are counted during the write using the report's own predicate. The job fails unless the accepted
    and rejected counts add up to the input count.
    """
    classified = cast_flight_fields(
        parse_lines(lines).withColumn("reason", rejection_reason(year))
    )
    observation = Observation()
    counts = count(lit(1)).alias("lines"), count_if(
        is_line_kind(DATA) & is_reportable(year)
    ).alias("accepted")
    rejected = classified.observe(observation, *counts).where(col("reason").isNotNull())
    # Each input split is parsed in its own task. Only the rejected lines are then rebalanced into evenly sized files.
    rejected = rejected.select("line_id", "file_name", "reason", "raw_line").hint(
        "rebalance"
    )
    written = publish(rejected, table_path, partition_by=["reason"])

    # A rerun task is observed twice, so confirm any mismatch with a separate count before failing.
    rejected_count = written.count()
    if (
        not rejected_count
        or observation.get["accepted"] + rejected_count != observation.get["lines"]
    ):
        total_count, accepted_count = classified.agg(*counts).first()
        if accepted_count + rejected_count != total_count:
            raise JobError(
                f"{accepted_count} accepted and {rejected_count} rejected of {total_count} lines"
            )
    return written


def manifest(lines: DataFrame) -> DataFrame:
    """Return each file's line counts by kind, duplicate count, date range and whether a strict load accepts it.

    Every line is grouped by file, and data lines are also grouped by SHA-256 digest to find the file with the first
    occurrence. A file's duplicate count is its data lines minus its first occurrences. Only the digest rows have high
    cardinality after the first aggregation, so there is one large shuffle. File names are hashed in it to avoid a sort.
    """
    digest = unhex(sha2("raw_line", 256))
    is_file_row = col("digest").isNull()
    flight_date = when(is_file_row & is_line_kind(DATA), as_date(col("flight_date")))
    date_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    line_counts = (
        parse_lines(lines)
        .withColumn(
            "digest",
            explode(
                when(is_line_kind(DATA), array(lit(None), digest)).otherwise(
                    lit([None])
                )
            ),
        )
        .withColumns(
            {
                "first_date": flight_date,
                "last_date": flight_date,
                "name": when(is_file_row, col("file_name")),
            }
        )
        .groupBy("digest", "name", "line_kind")
        .agg(
            min_by(xxhash64("file_name"), "line_id").alias("file"),
            count_if(is_file_row).alias("lines"),
            *date_aggs,
        )
        .groupBy("file", "name", "line_kind")
        .agg(
            F.sum("lines").alias("lines"),
            count("digest").alias("originals"),
            *date_aggs,
        )
    )

    def count_lines(kind: str) -> Column:
        return F.sum(when(is_line_kind(kind), col("lines")).otherwise(0))

    file_stats = line_counts.groupBy("file").agg(
        F.max("name").alias("file_name"),
        F.sum("lines").alias("total_lines"),
        count_lines(SHORT).alias("short_lines"),
        count_lines(HEADER).alias("header_lines"),
        count_lines(DATA).alias("data_lines"),
        (count_lines(DATA) - F.sum("originals")).alias("repeated_lines"),
        *date_aggs,
        ((count_lines(DATA) > 0) & (count_lines(SHORT) == 0)).alias("loadable"),
    )
    return file_stats.drop("file")


def overwritten_lines(lines: DataFrame) -> DataFrame:
    """Count the lines lost to row key collisions in the keyed load, per raw carrier and month value.

    Joining lines to the latest line for their key would skew a hot key into one task. Instead, lines are counted per
    flight and the retained flight carries its own counts. Underscores inside fields can give lines from different
    carriers or months the same key, so those counts are tracked per period.
    """
    flight_counts = (
        data_lines(lines)
        .withColumn("row_key", row_key())
        .groupBy("row_key", *CARRIER_PERIOD, "flight_num", "dest")
        .agg(
            count("*").alias("lines"),
            count_if(is_flown()).alias("flown"),
            F.max("line_id").alias("last_line_id"),
            max_by(is_cancelled(), "line_id").alias("cancelled"),
        )
        # Repartition by key so both windows and the aggregation between them share one shuffle.
        .repartition("row_key")
    )
    period = struct(*CARRIER_PERIOD)
    flight_window = Window.partitionBy("row_key", "flight_num", "dest")
    period_counts = (
        flight_counts.withColumn(
            "by_period",
            map_from_entries(collect_list(struct(period, "lines")).over(flight_window)),
        )
        .groupBy("row_key", *CARRIER_PERIOD)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("flown").alias("flown"),
            max_by(
                struct("last_line_id", "cancelled", "by_period"), "last_line_id"
            ).alias("latest"),
        )
        .withColumn(
            "survivor",
            max_by("latest", "latest.last_line_id").over(Window.partitionBy("row_key")),
        )
    )
    retained_flight_lines = coalesce(
        try_element_at("survivor.by_period", period), lit(0)
    )
    return period_counts.groupBy(*CARRIER_PERIOD).agg(
        F.sum("lines").alias("data_lines"),
        (
            F.sum("lines")
            - count_if(expr("latest.last_line_id = survivor.last_line_id"))
        ).alias("overwritten"),
        F.sum(col("lines") - retained_flight_lines).alias("other_flights_lost"),
        F.sum(when(col("survivor.cancelled"), col("flown")).otherwise(0)).alias(
            "flown_lost_to_cancelled"
        ),
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile each field of the data lines: empty, non-empty and exact distinct counts, max length and numeric range.

    Values are grouped first, so the length and numeric checks run only once per distinct value.
    """
    value_counts = (
        data_lines(lines)
        .select(posexplode(array(*FIELDS)).alias("field_index", "value"))
        .groupBy("field_index", "value")
        .agg(count("*").alias("lines"))
        .withColumn("number", as_number(col("value")))
    )
    is_non_empty = col("value") != ""
    profile = value_counts.groupBy("field_index").agg(
        F.sum(when(~is_non_empty, col("lines"))).alias("empty_values"),
        F.sum(when(is_non_empty, col("lines"))).alias("filled_values"),
        count_if(is_non_empty).alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
        F.sum(when(col("number").isNotNull(), col("lines"))).alias("numeric_values"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )
    field_indexes = lines.sparkSession.range(len(FIELDS), numPartitions=1).selectExpr(
        "int(id) AS field_index"
    )
    zero_fill_columns = [
        "empty_values",
        "filled_values",
        "distinct_values",
        "max_length",
        "numeric_values",
    ]
    return field_indexes.join(profile, "field_index", "left").fillna(
        0, zero_fill_columns
    )


def find_stale_cells(stored: DataFrame) -> DataFrame:
    """Return one row per key or cell that does not match its stored line, plus one row per short line.

    The table report filters on cells but reads values from the stored line, so an edited cell silently adds or drops
    a flight. A freshly loaded table has no such rows.
    """
    expected_values = {
        "row_key": row_key(),
        **{name: col(name) for name in CELL_COLUMNS},
    }

    def build_comparison(name: str, stored_value: Column, line_value: Column) -> Column:
        return struct(
            lit(name).alias("cell_name"),
            stored_value.alias("stored_value"),
            line_value.alias("line_value"),
        )

    short_line_mismatch = array(
        build_comparison("entire_row", col("entire_row"), lit(None).cast("string"))
    )
    comparisons = array(
        *[
            build_comparison(name, col("held")[name], value)
            for name, value in expected_values.items()
        ]
    )
    return (
        parse_lines(
            stored.select("entire_row", struct(*expected_values).alias("held")),
            "entire_row",
        )
        .select(
            "held.row_key",
            inline(
                when(is_line_kind(SHORT), short_line_mismatch).otherwise(comparisons)
            ),
        )
        .where(~col("stored_value").eqNullSafe(col("line_value")))
    )


def count_field_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """For each field, count the stored data lines where the latest correction fills, clears or changes it.

    Frequently corrected fields indicate upstream problems. Fields that never change are omitted.
    """

    def parse_to_array(df: DataFrame, line_column: str) -> DataFrame:
        return data_lines(df, line_column).select(
            *df.drop(line_column).columns, array(*FIELDS).alias(line_column)
        )

    corrected = hint_shuffle_join(
        get_latest_corrections(corrections).selectExpr("row_key", "entire_row AS after")
    )
    changed = (
        stored.selectExpr("row_key", "entire_row AS before")
        .join(corrected, "row_key")
        .where("before != after")
    )
    before, after = col("before"), col("after")
    return (
        parse_to_array(parse_to_array(changed, "before"), "after")
        .withColumn("field_name", lit(list(FIELDS)))
        .select(inline(arrays_zip("field_name", "before", "after")))
        .where(before != after)
        .groupBy("field_name")
        .agg(
            count_if(before == "").alias("filled"),
            count_if(after == "").alias("emptied"),
            count_if(all_non_empty("before", "after")).alias("altered"),
        )
    )
