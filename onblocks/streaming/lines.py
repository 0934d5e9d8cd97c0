"""Streaming jobs that process raw CSV lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex
from pyspark.sql.streaming import DataStreamWriter

from onblocks.functions.tallies import (
    exact_mean,
    round_up,
    agg_sum_count,
    sum_as_double,
)
from onblocks.functions.values import as_date
from onblocks.operators.joins import hint_shuffle_join
from onblocks.operators.latest import get_latest_per_key
from onblocks.operators.lines import data_lines
from onblocks.operators.monthly import (
    CARRIER_MONTH,
    REPORT_YEAR,
    get_reportable_flights,
)
from onblocks.plans.loads.amendments import apply_corrections
from onblocks.sources.keyed_table import KeyedTable
from onblocks.sources.tables import Table
from onblocks.streaming.job import (
    StreamJob,
    build_date_pruning_filter,
    build_upsert_writer,
)
from onblocks.workspace import checkpoint

# Placeholder for lines whose date is missing or cannot be parsed.
_MISSING_DATE_SENTINEL = date(1970, 1, 1)


class LiveDelayReport(StreamJob):
    """Incrementally maintain the CSV report's monthly carrier delay metrics for one year."""

    max_state_stores = 4

    def __init__(self, spark: SparkSession, folder: str, year: int = REPORT_YEAR):
        super().__init__(spark, folder)
        self.year = year
        self.summary = self.table(
            "summary",
            "carrier string, flight_month int",
            "flights bigint, total_delay double, avg_delay int, last_received_at timestamp",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        delays = col("delays")
        monthly_df = (
            get_reportable_flights(stream_df, self.year)
            .groupBy(*CARRIER_MONTH)
            .agg(
                agg_sum_count("arr_delay_minutes").alias("delays"),
                F.max("received_at").alias("last_received_at"),
            )
            .withColumns(
                {"flights": delays["flights"], "total_delay": sum_as_double(delays)}
            )
            .withColumn("avg_delay", round_up(exact_mean(delays)))
        )
        return {"summary": build_upsert_writer(monthly_df, self.summary)}

    def result(self) -> DataFrame:
        return self.summary.read()


class LiveCorrections(StreamJob):
    """Upsert corrections into the keyed table in the job's folder, tolerating duplicate and out-of-order delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.flights = KeyedTable(spark, folder)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "corrections": stream_df.writeStream.foreachBatch(
                lambda batch_df, _: apply_corrections(batch_df, self.flights)
            )
        }

    def result(self) -> DataFrame:
        return self.flights.read()

    def changes_since(self, baseline_df: DataFrame) -> DataFrame:
        """Label each row as untouched, updated or inserted relative to the table's initial rows."""
        current_df = self.result().select("row_key", "entire_row", "correction_id")
        untouched_df = current_df.where(col("correction_id").isNull()).withColumn(
            "row_status", lit("untouched")
        )
        corrected_df = (
            current_df.where(col("correction_id").isNotNull())
            .join(
                hint_shuffle_join(
                    baseline_df.select("row_key", lit("updated").alias("row_status"))
                ),
                "row_key",
                "left",
            )
            .fillna("inserted", ["row_status"])
        )
        return untouched_df.unionByName(corrected_df)


class DistinctLines(StreamJob):
    """Deduplicate data lines into an append-only table, with no limit on how late a duplicate can arrive.

    The table is the only state. It stores each line's SHA-256 digest and is sorted by date. Duplicates share the same
    date, so each micro-batch reads only the digests for the dates it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "raw_line string, carrier string, date_text string, line_id bigint, flight_date date, digest binary"
        self.lines = Table(
            spark, f"{folder}/lines", schema, sort_by=["flight_date", "digest"]
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "lines": stream_df.select("raw_line", "line_id").writeStream.foreachBatch(
                self._append_unseen
            )
        }

    def result(self) -> DataFrame:
        return self.lines.read().select(
            "raw_line", "carrier", col("date_text").alias("flight_date"), "line_id"
        )

    def _append_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        hashed_df = batch_df.withColumn("digest", unhex(sha2("raw_line", 256)))
        parsed_df = data_lines(get_latest_per_key(hashed_df, ["digest"], "line_id"))
        date_or_sentinel = coalesce(
            as_date(col("flight_date")), lit(_MISSING_DATE_SENTINEL)
        )
        dated_df = parsed_df.withColumns(
            {"date_text": col("flight_date"), "flight_date": date_or_sentinel}
        )
        distinct_df = checkpoint(dated_df.select(*self.lines.schema.names))
        existing_digests_df = (
            self.lines.read()
            .where(build_date_pruning_filter(distinct_df))
            .select("digest")
        )
        self.lines.append(
            distinct_df.join(
                hint_shuffle_join(existing_digests_df), "digest", "left_anti"
            ),
            batch_id,
        )
