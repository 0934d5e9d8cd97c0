"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a job that fails midway loses the data. Instead, each write goes to
a new subfolder and becomes visible only once an empty marker of the same name exists in `_commits`. A write is either
a snapshot, which replaces the table, or a change set, so the cost of a merge scales with the changed rows rather than
the table size. No files are deleted: `superseded_folders` lists the folders that a retention job may expire.
Concurrent writers are not supported.
"""

import functools
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from onblocks import folders
from onblocks.errors import BadInputError
from onblocks.operators.latest import get_latest_per_key
from onblocks.sources import key_spans
from onblocks.workspace import create_local_df

# A "snapshot" commit resets the table, while a "merged" commit is a snapshot that preserves its contents. A change set
# with a "-since<version>" suffix supersedes all change sets from that version onward.
_SNAPSHOT = "snapshot"
_MERGED = "merged"
_CHANGES = "changes"
COMMIT_NAME_PATTERN = (
    r"\d{10}-(snapshot|merged|changes)-[0-9a-f]{8}(-batch\d+|-since\d{10})?"
)

# Compact once the change sets reach this fraction of the snapshot size and are too large for a cheap join.
_COMPACTION_RATIO = 0.25
_COMPACTION_BYTES = 64 * 2**20
MAX_CHANGE_SETS = 16

# At this size the changed keys may be too large to broadcast, so joining with them shuffles the other side.
_LARGE_CHANGES_BYTES = 16 * 2**20
# Subfolder in which a large change set stores its key spans. It is ignored when the change set's rows are read.
_KEY_SPANS_PATH = "_keys/spans"

# Readers skip Parquet pages using min/max statistics. In sorted files, small pages make this far more effective.
_SORTED_FILE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

# Pre-commit hook that receives the commit name and writes data that must become visible atomically with that commit.
SidecarWriter = Callable[[str], None] | None


class Table:
    """A versioned, merge-on-read Parquet table.

    `key` lists the columns that upserts match on; a table without a key is append-only. Snapshots are partitioned by
    `partition_by` and range-clustered by `sort_by`, so that filters can prune files. Columns missing from the input
    are filled with null. A write whose `batch_id` is already committed is skipped, which makes micro-batch replays
    idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(_list_commits(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the currently committed rows (empty before the first write). Later writes do not affect the result."""
        return self._merged(_get_active_commits(_list_commits(self.spark, self.path)))

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, attach: SidecarWriter = None
    ) -> None:
        """Atomically overwrite the table with `rows`. Readers see the previous version until the commit succeeds."""
        self._write(
            self._in_ranges(self._conform(rows)), _SNAPSHOT, _batch(batch_id), attach
        )

    def upsert(
        self,
        rows: DataFrame,
        deleted_keys: DataFrame | None = None,
        batch_id: int | None = None,
        attach: SidecarWriter = None,
    ) -> None:
        """Atomically delete `deleted_keys` and upsert `rows`, whose keys must be unique and non-null."""
        commits = _list_commits(self.spark, self.path)
        if not commits:
            self._write(
                self._in_ranges(self._conform(rows)), _MERGED, _batch(batch_id), attach
            )
            return

        changes = self._conform(rows).withColumn("_kept", lit(True))
        if deleted_keys is not None:
            changes = changes.union(
                self._conform(deleted_keys.select(*self.key)).withColumn(
                    "_kept", lit(False)
                )
            )
        if self.sort_by:
            changes = changes.sortWithinPartitions(*self.sort_by)
        self._write(
            changes.withColumn("_version", lit(_next_version(commits))),
            _CHANGES,
            _batch(batch_id),
            attach,
        )
        self._tidy()

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to a table without a key."""
        if self.key:
            raise ValueError("a table with a key takes upserts")
        self.upsert(rows, batch_id=batch_id)

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.replace(create_local_df(self.spark, [], self.schema))

    def compact(self) -> None:
        """Compact the change sets into a new snapshot, so that reads need no join."""
        active_commits = _get_active_commits(_list_commits(self.spark, self.path))
        if len(active_commits) > 1:
            self._write(
                self._in_ranges(self._conform(self._merged(active_commits))), _MERGED
            )

    def since_replaced(self) -> list[str]:
        """Return the commit names starting at the last overwrite. If there was none, the first entry is ''."""
        commits = ["", *_list_commits(self.spark, self.path)]
        return commits[
            max(
                index
                for index, name in enumerate(commits)
                if not name or _SNAPSHOT in name
            ) :
        ]

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(self.schema)

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        if not self.sort_by:
            return rows
        return rows.repartitionByRange(*self.sort_by).sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )

    def _scan(self, names: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(*[f"{self.path}/{name}" for name in names])
            .select(*schema.names)
        )

    def _latest_changes(self, names: Sequence[str]) -> DataFrame:
        changes = self._scan(
            names,
            StructType(list(self.schema))
            .add("_version", "integer")
            .add("_kept", "boolean"),
        )
        if self.key and len(names) > 1:
            return get_latest_per_key(changes, self.key, struct("_version", "_kept"))
        return changes

    def _merged(self, active_commits: Sequence[str]) -> DataFrame:
        if not active_commits:
            return create_local_df(self.spark, [], self.schema)
        snapshot = self._scan(active_commits[:1], self.schema)
        if len(active_commits) == 1:
            return snapshot
        if self.key:
            snapshot = self._unchanged(snapshot, active_commits[1:])
        upserts = self._latest_changes(active_commits[1:]).where("_kept")
        return snapshot.select(*self.schema.names).union(
            upserts.select(*self.schema.names)
        )

    def _unchanged(self, snapshot: DataFrame, change_sets: Sequence[str]) -> DataFrame:
        """Anti-join the snapshot with the changed keys. For large changes, join only rows within their key spans."""
        changed_keys = self._scan(change_sets, self.schema).select(*self.key)
        if not self._worth_spans(change_sets):
            return snapshot.join(changed_keys, self.key, "left_anti")
        in_spans = key_spans.build_span_filter(
            functools.reduce(DataFrame.union, map(self._spans, change_sets)),
            self.sort_by[0],
        )
        return (
            snapshot.where(in_spans)
            .join(changed_keys, self.key, "left_anti")
            .unionByName(snapshot.where(~in_spans))
        )

    def _worth_spans(self, change_sets: Sequence[str]) -> bool:
        if not self.sort_by or self.sort_by[0] not in self.key:
            return False
        key_type = self.schema[self.sort_by[0]].dataType
        return (
            isinstance(key_type, key_spans.KEY_TYPES)
            and sum(self._sizes(change_sets)) >= _LARGE_CHANGES_BYTES
        )

    def _spans(self, name: str) -> DataFrame:
        if folders.exists(self.spark, f"{self.path}/{name}/{_KEY_SPANS_PATH}"):
            return self.spark.read.parquet(f"{self.path}/{name}/{_KEY_SPANS_PATH}")
        return key_spans.keys_to_spans(self._scan([name], self.schema), self.sort_by[0])

    def _sizes(self, names: Sequence[str]) -> list[int]:
        return [folders.size(self.spark, f"{self.path}/{name}") for name in names]

    def _tidy(self) -> None:
        """Run a full compaction if the change sets are large. If there are just too many, merge the small ones."""
        snapshot, *change_sets = _get_active_commits(
            _list_commits(self.spark, self.path)
        )
        sizes = self._sizes(change_sets)
        if self.key and sum(sizes) >= _COMPACTION_BYTES:
            if sum(sizes) >= _COMPACTION_RATIO * folders.size(
                self.spark, f"{self.path}/{snapshot}"
            ):
                self.compact()
                return
        if len(change_sets) >= MAX_CHANGE_SETS:
            # Merge a change set only with at least as much newer data, so each row is rewritten O(log n) times.
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(sizes) - 2,
            )
            compacted = self._latest_changes(change_sets[start:])
            self._write(
                self._in_ranges(compacted),
                _CHANGES,
                f"-since{_first_version(change_sets[start])}",
            )

    def _write(
        self, rows: DataFrame, kind: str, suffix: str = "", attach: SidecarWriter = None
    ) -> None:
        commits = _list_commits(self.spark, self.path)
        if suffix.startswith("-batch") and any(
            name.endswith(suffix) for name in commits
        ):
            return
        name = f"{_next_version(commits):010d}-{kind}-{uuid.uuid4().hex[:8]}{suffix}"
        partition_by = [] if kind == _CHANGES else self.partition_by
        options = _SORTED_FILE_OPTIONS if self.sort_by else {}
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self.path}/{name}", mode="errorifexists"
        )
        if kind == _CHANGES and self._worth_spans([name]):
            key_spans.coarsen_spans(self._spans(name)).write.parquet(
                f"{self.path}/{name}/{_KEY_SPANS_PATH}"
            )
        if attach:
            attach(name)
        folders.create_marker(self.spark, f"{self.path}/_commits/{name}")


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return a DataFrame that reads them back."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by=partition_by)
    table.replace(rows)
    return table.read()


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """List a table's active folders: a plain Parquet snapshot followed by any change sets."""
    commits = _list_commits(spark, path)
    if not commits:
        raise BadInputError(f"there is no table at {path}")
    return [f"{path}/{name}" for name in _get_active_commits(commits)]


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of overwritten, compacted or failed writes. New readers do not need them."""
    active_folders = current_folders(spark, path)
    all_folders = [
        f"{path}/{name}"
        for name in folders.list_names(spark, path, COMMIT_NAME_PATTERN)
    ]
    return [
        folder
        for folder in all_folders
        if folder < active_folders[-1] and folder not in active_folders
    ]


def _list_commits(spark: SparkSession, path: str) -> list[str]:
    return folders.list_names(spark, f"{path}/_commits", COMMIT_NAME_PATTERN)


def _get_active_commits(commits: Sequence[str]) -> list[str]:
    active = []
    for name in commits:
        active = [
            earlier
            for earlier in active
            if _CHANGES in name and earlier < _first_version(name)
        ] + [name]
    return active


def _first_version(name: str) -> str:
    return name.partition("-since")[2] or name.partition("-")[0]


def _next_version(commits: Sequence[str]) -> int:
    return int(commits[-1].partition("-")[0]) + 1 if commits else 1


def _batch(batch_id: int | None) -> str:
    return "" if batch_id is None else f"-batch{batch_id}"
