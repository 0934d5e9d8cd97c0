"""A materialised monthly summary of the keyed table, refreshed from corrections without reparsing the whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from onblocks.functions.tallies import (
    SUM_COUNT_TYPE,
    exact_mean,
    round_nearest,
    merge_sum_counts,
    agg_sum_count,
)
from onblocks.operators.keyed_rows import get_latest_corrections
from onblocks.operators.latest import filter_newer_rows
from onblocks.operators.lines import data_lines, prefilter_by_year
from onblocks.operators.monthly import (
    CARRIER_MONTH,
    REPORT_YEAR,
    is_reportable,
    aggregate_monthly_delays,
    cast_flight_fields,
)
from onblocks.sources.tables import Table


class RestatedSummary:
    """Maintains two tables in a directory: monthly totals before and after corrections, and the active corrections.

    The corrected totals are always derived from the baseline and the active corrections, so a refresh is idempotent:
    interrupting or repeating it cannot double-count.
    """

    def __init__(self, spark: SparkSession, folder: str, year: int = REPORT_YEAR):
        self.year = year
        self.months = Table(
            spark,
            f"{folder}/months",
            f"carrier string, flight_month int, before {SUM_COUNT_TYPE}, after {SUM_COUNT_TYPE}",
        )
        self.in_force = Table(
            spark,
            f"{folder}/corrections",
            "row_key string, entire_row string, correction_id bigint",
            key=["row_key"],
        )

    def create(self, stored: DataFrame) -> None:
        """Clear the active corrections and build the baseline summary from the stored lines, ignoring cell columns."""
        self.in_force.clear()
        monthly_totals = aggregate_monthly_delays(
            self._counted(stored.select("entire_row"))
        )
        self.months.replace(
            monthly_totals.withColumns(
                {"before": col("delays"), "after": col("delays")}
            )
        )

    def refresh(self, stored: DataFrame, corrections: DataFrame) -> None:
        """Add corrected lines and subtract the lines they replace. `stored` must hold the rows passed to `create`."""
        latest_corrections = get_latest_corrections(corrections)
        self.in_force.upsert(
            filter_newer_rows(
                latest_corrections, self.in_force.read(), ["row_key"], "correction_id"
            )
        )

        added = self.in_force.read()
        replaced = stored.join(added, "row_key", "left_semi")
        signed_rows = added.select("entire_row", lit(1).alias("sign")).union(
            replaced.select("entire_row", lit(-1))
        )
        deltas = (
            self._counted(signed_rows)
            .groupBy(*CARRIER_MONTH)
            .agg(agg_sum_count("arr_delay_minutes", "sign").alias("after"))
        )
        self.months.replace(
            self.months.read()
            .withColumn("after", col("before"))
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy(*CARRIER_MONTH)
            .agg(
                merge_sum_counts("before").alias("before"),
                merge_sum_counts("after").alias("after"),
            )
            .where((col("before.flights") > 0) | (col("after.flights") > 0))
        )

    def figures(self) -> DataFrame:
        """Return flight counts and rounded mean delays before and after corrections, flagging restated delays."""
        before, after = (
            round_nearest(exact_mean(col(name))) for name in ("before", "after")
        )
        return self.months.read().select(
            *CARRIER_MONTH,
            col("before.flights").alias("flights_before"),
            col("after.flights").alias("flights_after"),
            before.alias("delay_before"),
            after.alias("delay_after"),
            (~before.eqNullSafe(after)).alias("restated"),
        )

    def _counted(self, df: DataFrame) -> DataFrame:
        parsed = data_lines(
            prefilter_by_year(df, self.year, "entire_row"), "entire_row"
        )
        return cast_flight_fields(
            parsed.where(col("flight_year") == str(self.year))
        ).where(is_reportable(self.year))
