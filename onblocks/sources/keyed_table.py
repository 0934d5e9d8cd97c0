"""The keyed flight table: one raw line per row key, stored verbatim alongside the columns that scans filter on."""

from pyspark.sql import DataFrame, SparkSession

from onblocks import folders
from onblocks.operators.keyed_rows import with_key_range
from onblocks.sources.datasets import SCHEMAS
from onblocks.sources.loaded_tables import LoadedTable
from onblocks.sources.tables import COMMIT_NAME_PATTERN, Table

# line_id and file_name, or correction_id, record a row's lineage and let a merge determine which row is newer.
_SCHEMA = f"{SCHEMAS['stored_flights']}, line_id bigint, file_name string, correction_id bigint, key_range int"
_LEDGER_SCHEMA = "file_name string, lines_read bigint, data_lines bigint"


class KeyedTable(LoadedTable):
    """The keyed flight table, partitioned by key range.

    Files are split by sampled row key ranges rather than the five fixed ones, so a large carrier is written by many
    tasks. Keys are prefixed with carrier and year, so Parquet statistics let readers skip pages for other years.

    Two small sidecar tables are stored in folders named after the main table's commits, so a load's commit marker
    atomically switches both of them as well.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            _SCHEMA,
            key=["row_key"],
            partition_by=["key_range"],
            sort_by=["row_key"],
        )

    @property
    def ledger(self) -> Table:
        """The table of ingested files. Files from a full load are recorded without line counts."""
        commits = self.since_replaced()
        ledger_commits = set(
            folders.list_names(self.spark, f"{self.path}/ledger", COMMIT_NAME_PATTERN)
        )
        return self._ledger_of(
            max(ledger_commits.intersection(commits), default=commits[0])
        )

    @property
    def rejected_corrections(self) -> Table:
        """The table of correction lines rejected as too short since the last full load."""
        path = f"{self.path}/rejected_corrections/{self.since_replaced()[0]}"
        return Table(
            self.spark, path, SCHEMAS["correction_lines"], key=["correction_id"]
        )

    def start_over(self, rows: DataFrame, source_files: DataFrame) -> None:
        """Atomically overwrite the table with `rows` and reset the ledger to `source_files`."""
        self.replace(
            rows, attach=lambda commit: self._ledger_of(commit).replace(source_files)
        )

    def merge_files(self, rows: DataFrame, ledger_entries: DataFrame) -> None:
        """Atomically upsert `rows` and append their source files to the ledger."""
        updated_ledger = (
            self.ledger.read().unionByName(ledger_entries).hint("rebalance")
        )
        self.upsert(
            rows, attach=lambda commit: self._ledger_of(commit).replace(updated_ledger)
        )

    def _ledger_of(self, commit: str) -> Table:
        return Table(self.spark, f"{self.path}/ledger/{commit}", _LEDGER_SCHEMA)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return super()._conform(with_key_range(rows))


def restore_keyed_table(exported_rows: DataFrame, path: str) -> KeyedTable:
    """Initialize a keyed table from exported rows without modifying them."""
    table = KeyedTable(exported_rows.sparkSession, path)
    table.replace(exported_rows)
    return table
