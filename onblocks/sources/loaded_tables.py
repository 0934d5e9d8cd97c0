"""Tables loaded from CSV lines, with a quarantine for lines rejected as too short."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from onblocks.layout import FIELD_TYPES, FLIGHT_KEY
from onblocks.sources.tables import Table

_ROWS, _QUARANTINE = "rows", "quarantine"


class LoadedTable(Table):
    """A table whose snapshots are partitioned into `section=rows` and `section=quarantine`.

    Rows with a non-null `short_line` are quarantined. A single write populates both partitions, so a load scans its
    input only once and commits valid and rejected rows together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, short_line struct<line_id: bigint, file_name: string, raw_line: string>, section string",
            key,
            ["section", *partition_by],
            [*sort_by, "short_line.line_id"] if sort_by else [],
        )
        self.columns = self.schema.names[:-2]

    def read(self) -> DataFrame:
        return super().read().where(col("section") == _ROWS).select(*self.columns)

    def quarantine(self) -> DataFrame:
        """Return the short lines quarantined by the latest full load."""
        return (
            super().read().where(col("section") == _QUARANTINE).select("short_line.*")
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        # Partial values from a short line must not be used as keys or partition values, so set them to null.
        is_valid = col("short_line").isNull()
        masked_columns = {
            name: when(is_valid, col(name)) for name in (*self.key, *self.partition_by)
        }
        # explode prevents constant folding. With a constant partition column, the writer would drop the sort.
        section = explode(array(when(is_valid, _ROWS).otherwise(_QUARANTINE)))
        return (
            super()
            ._conform(rows)
            .withColumns(masked_columns)
            .withColumn("section", section)
        )


class FlightTable(LoadedTable):
    """Deduplicated flights: one line per flight, with the number of source lines that reported it."""

    def __init__(self, spark: SparkSession, path: str):
        key_schema = ", ".join(f"{name} string" for name in FLIGHT_KEY)
        super().__init__(
            spark,
            path,
            f"{key_schema}, line_id bigint, entire_row string, lines_seen bigint",
        )


class TypedTable(LoadedTable):
    """All data lines parsed into 55 typed columns, partitioned by year and month."""

    def __init__(self, spark: SparkSession, path: str):
        fields = ", ".join(
            f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
        )
        super().__init__(
            spark,
            path,
            f"line_id bigint, {fields}",
            partition_by=["flight_year", "flight_month"],
        )
