"""A Parquet table with atomic, idempotent commits.

Spark writes each batch to a new directory, which is invisible to readers until a snapshot references
it. This provides atomic batches, time travel and metadata-only row counts on plain Parquet.
Appends and compaction can run concurrently. Overwriting data that another writer has concurrently
modified raises `CommitConflict`.
"""

import math
import time
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from topictables.sources.files import HadoopFileSystem
from topictables.tables.commits import (
    CommitConflict,
    CommitLog,
    Snapshot,
    TableNotFound,
    retried_on_conflict,
)
from topictables.tables.drafts import StagedWrite, stage_split_write, write_draft
from topictables.tables.evolution import check_evolution, check_same_columns

Transform = Callable[[DataFrame], DataFrame]

TARGET_FILE_BYTES = 128 * 2**20
SMALL_FOLDER_ROWS = 5_000_000


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write. Batch numbers increase per writer, and a table commits each at most once."""

    writer: str
    number: int


@dataclass(frozen=True)
class DivertRule:
    """Routes rows that match a condition to another table on write, such as a quarantine table."""

    when: Column
    to: "Table"


class RowCountMismatchError(RuntimeError):
    """Raised when a rewrite does not produce the expected number of rows."""


class Table:
    """A table stored at `path`. Opening or reading it does not create any files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        fs = HadoopFileSystem(spark, path)
        self.path = fs.qualified(path)
        self._log = CommitLog(fs, f"{self.path}/commits")
        self._data_folder = f"{self.path}/data"

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: list[str] | None = None,
    ) -> Self:
        """Create the table if it does not exist; otherwise load it and validate its columns against `schema`.

        Files are sorted by `sort_by` to enable data skipping for filters on those columns.
        """
        table = cls(spark, path)
        if latest_snapshot := table._log.newest():
            check_same_columns(latest_snapshot.schema, schema)
        else:
            table._log.add(
                Snapshot(0, "create", time.time(), schema.json(), sort_by or [])
            )
        return table

    def exists(self) -> bool:
        return self._log.newest() is not None

    def current(self) -> Snapshot:
        """Return the latest snapshot committed by any writer."""
        if snapshot := self._log.newest():
            return snapshot
        raise TableNotFound(f"no table at {self.path}")

    def snapshot(self, as_of: int | datetime | None = None) -> Snapshot:
        """Return a snapshot by id or as of a timestamp, defaulting to the latest."""
        current = self.current()
        if isinstance(as_of, datetime):
            snapshot_ids = range(1, current.snapshot_id + 1)
            as_of = bisect_right(
                snapshot_ids,
                as_of.timestamp(),
                key=lambda i: self._log.get(i).committed_at,
            )
        return current if as_of is None else self._log.get(as_of)

    def row_count(self) -> int:
        """Return the row count from metadata, without scanning data."""
        return self.current().total_records

    def read(self, as_of: int | datetime | None = None) -> DataFrame:
        """Read the table, optionally as of a snapshot id or timestamp."""
        snapshot = self.snapshot(as_of)
        return self._scan(snapshot.schema, list(snapshot.folders))

    def added_by(self, batch: Batch) -> DataFrame:
        """Read the rows added by a writer's latest batch. The result is empty if that batch was empty."""
        snapshot = self.current()
        batch_number, folder = snapshot.batches.get(batch.writer, (None, None))
        return self._scan(
            snapshot.schema, [folder] if folder and batch_number == batch.number else []
        )

    def has(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed. False for `None`."""
        return batch is not None and self.current().has(batch.writer, batch.number)

    def history(self) -> DataFrame:
        """Return one row per snapshot, with its added row count, write duration and total row count."""
        log_schema = (
            "snapshot_id bigint, operation string, committed_at double, added_records bigint, "
            "flush_seconds double, folders map<string, bigint>"
        )
        return self.spark.read.json(self._log.folder, log_schema).selectExpr(
            "snapshot_id",
            "operation",
            "timestamp_seconds(committed_at) AS committed_at",
            "added_records",
            "aggregate(map_values(folders), 0L, (total, n) -> total + n) AS total_records",
            "flush_seconds",
        )

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        divert: DivertRule | None = None,
        *,
        base: Snapshot | None = None,
        **properties: int,
    ) -> int:
        """Append `rows` as one snapshot and return the row count. Empty or already committed batches return 0.

        If `base` is given, the write fails if the table has changed since that snapshot. `properties`
        are committed atomically with the rows.
        """
        return self._write("append", rows, batch, divert, base, properties)

    def overwrite(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        divert: DivertRule | None = None,
        *,
        base: Snapshot | None = None,
        **properties: int,
    ) -> int:
        """Like `append`, but replace all data. `rows` may be derived from this table, and old snapshots stay readable."""
        return self._write("overwrite", rows, batch, divert, base, properties)

    @retried_on_conflict
    def update(self, transform: Transform, **properties: int) -> int:
        """Overwrite the table with the result of applying `transform` to it, retrying on commit conflicts."""
        base = self.current()
        return self.overwrite(
            transform(self.read(base.snapshot_id)), base=base, **properties
        )

    def adopt(self, path: str, **properties: int) -> None:
        """Register existing Parquet data in place, without copying or ever modifying it."""
        path = HadoopFileSystem(self.spark, path).qualified(path)
        batch = Batch(f"adopt {path}", 0)
        if not self.has(batch):
            base = self.current()
            start_time = time.time()
            staged = StagedWrite(
                path, self._scan(base.schema, [path]).count(), start_time
            )
            self._commit_draft(base, "adopt", staged, batch, properties)

    def evolve(self, schema: StructType) -> None:
        """Add nullable columns or widen types without rewriting data files."""
        base = self.current()
        check_evolution(base.schema, schema)
        if schema != base.schema:
            self._commit(base, "evolve", schema_json=schema.json())

    def restore(self, as_of: int | datetime) -> None:
        """Restore the table to an earlier snapshot. No data is deleted or rewritten."""
        self._commit(self.current(), "restore", folders=self.snapshot(as_of).folders)

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        keep: Transform | None = None,
        cut_by: list[str] | None = None,
    ) -> None:
        """Rewrite small batches, or all rows selected by `keep`, into files of about `target_bytes`.

        If `cut_by` is given, rows with equal values in those columns are written to the same file.
        The new files are committed only after their row count is validated. Concurrently appended
        batches are unaffected.
        """
        base = self.current()
        old_folders = {
            name: n_rows
            for name, n_rows in base.folders.items()
            if keep or n_rows < SMALL_FOLDER_ROWS
        }
        df = self._scan(base.schema, list(old_folders))
        expected_count = sum(old_folders.values())
        if keep:
            df = keep(df)
            expected_count = df.count()
        new_folders = self._rewrite(base, df, list(old_folders), target_bytes, cut_by)
        if (
            actual_count := self._scan(base.schema, list(new_folders)).count()
        ) != expected_count:
            raise RowCountMismatchError(
                f"compacting {self.path} gave {actual_count} rows instead of {expected_count}"
            )
        self._swap_folders(old_folders, new_folders)

    @retried_on_conflict
    def _swap_folders(self, old: dict[str, int], new: dict[str, int]) -> None:
        base = self.current()
        if not old.keys() <= base.folders.keys():
            raise CommitConflict(
                f"the content of {self.path} was replaced while it was being compacted"
            )
        self._commit(
            base,
            "compact",
            folders=new
            | {name: n for name, n in base.folders.items() if name not in old},
        )

    def _rewrite(
        self,
        base: Snapshot,
        rows: DataFrame,
        folders: list[str],
        target_bytes: int,
        cut_by: list[str] | None = None,
    ) -> dict[str, int]:
        """Write `rows` as the replacement for `folders`, whose total size determines the file count."""
        n_bytes = sum(
            HadoopFileSystem(self.spark, folder).size(folder) for folder in folders
        )
        n_files = max(1, math.ceil(n_bytes / target_bytes))
        if base.sort_by and not cut_by:
            # Salt with a row hash so a skewed sort key can span multiple files.
            cut_by = [*base.sort_by, xxhash64(*rows.columns)]
        repartitioned_df = (
            rows.repartitionByRange(n_files, *cut_by)
            if cut_by
            else rows.repartition(n_files)
        )
        return write_draft(repartitioned_df, self._data_folder, base).folders

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        # limit(0) tells the optimizer the relation is empty, so it can prune joins and unions.
        return self.spark.createDataFrame([], schema.toNullable()).limit(0)

    def _write(
        self,
        operation: str,
        rows: DataFrame,
        batch: Batch | None,
        divert: DivertRule | None,
        base: Snapshot | None,
        properties: dict[str, int],
    ) -> int:
        if self.has(batch):
            return 0
        snapshot = base or self.current()
        if operation == "overwrite":
            base = snapshot
        if divert:
            staged, diverted = stage_split_write(
                rows, self._data_folder, snapshot, divert.to.current(), divert.when
            )
            # Commit the diverted rows first, so a commit to this table implies the whole batch is complete.
            if not divert.to.has(batch):
                divert.to._commit_draft(None, operation, diverted, batch, {})
        else:
            staged = write_draft(rows, self._data_folder, snapshot)
        self._commit_draft(base, operation, staged, batch, properties)
        return staged.n_rows

    def _commit_draft(
        self,
        base: Snapshot | None,
        operation: str,
        staged: StagedWrite,
        batch: Batch | None,
        properties: dict[str, int],
    ) -> None:
        """Commit a staged write on top of `base`, or on top of the latest snapshot if `base` is `None`."""
        is_overwrite = operation == "overwrite"

        def commit(parent: Snapshot) -> None:
            if batch and parent.has(batch.writer, batch.number):
                raise CommitConflict(
                    f"another process has written {batch} to {self.path}"
                )
            self._commit(
                parent,
                operation,
                folders=(
                    staged.folders if is_overwrite else parent.folders | staged.folders
                ),
                batches=parent.batches
                | ({batch.writer: (batch.number, staged.folder)} if batch else {}),
                properties=parent.properties | properties,
                added_records=staged.n_rows,
                flush_seconds=time.time() - staged.started,
            )

        if base and (staged.n_rows or is_overwrite):
            commit(base)
        elif staged.n_rows or is_overwrite:
            retried_on_conflict(lambda: commit(self.current()))()

    def _commit(self, base: Snapshot, operation: str, **changes: Any) -> None:
        self._log.add(base.followed_by(operation, **changes))


def save(rows: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at `path` with `rows`, then read it back."""
    table = Table.create(rows.sparkSession, path, rows.schema.toNullable())
    table.overwrite(rows)
    return table.read()
