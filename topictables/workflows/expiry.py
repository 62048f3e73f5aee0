"""Snapshot expiration and cleanup of data files referenced only by expired snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topictables.operators.lineage import SnapshotLineage
from topictables.operators.snapshots import filter_by_snapshots
from topictables.plans.counting import count_rows_by_key
from topictables.plans.joins import Lookup, min_max_metrics, within_bounds
from topictables.schemas import DATA_FILE_KEY, ORDER_ROWS_SCHEMA, SNAPSHOTS_SCHEMA
from topictables.tables.table import Table


class WorkingCopy:
    """Copy-on-write tables under `location`, initialized from the Parquet data at `snapshots` and `rows`.

    `snapshots` lists the readable snapshots. `manifest` lists the committed data files and their
    parents, so a retained snapshot can still resolve the files of its expired ancestors. The source
    data is never modified, and is copied only when a change requires it.
    """

    def __init__(
        self, spark: SparkSession, location: str, snapshots: str, rows: str
    ) -> None:
        self.snapshots = Table.create(spark, f"{location}/snapshots", SNAPSHOTS_SCHEMA)
        self.manifest = Table.create(spark, f"{location}/manifest", SNAPSHOTS_SCHEMA)
        self.rows = Table.create(spark, f"{location}/rows", ORDER_ROWS_SCHEMA)
        self.snapshots.adopt(snapshots)
        self.manifest.adopt(snapshots)
        self.rows.adopt(rows)

    def read(self, snapshot_id: int) -> DataFrame:
        """Read the rows of a snapshot and its ancestors. The result is empty for an expired or unknown snapshot."""
        snapshot_df = self.snapshots.read().filter(col("snapshot_id") == snapshot_id)
        return filter_by_snapshots(
            self.rows.read(),
            SnapshotLineage(self.manifest.read())
            .trace(snapshot_df)
            .filter("is_current"),
        )

    def expire(self, cutoff: datetime) -> DataFrame:
        """Expire snapshots committed before `cutoff`, except the latest in each lineage.

        The updated snapshot list is committed before any data is deleted, and an interrupted run is
        completed by the next one. Uncommitted files are not deleted. Return `n_kept`, `n_expired`,
        `n_files_deleted`, `bytes_freed` and `n_rows_left` for each table.
        """
        base = self.snapshots.current()
        lineage = SnapshotLineage(self.manifest.read())
        snapshots_df = self.snapshots.read(base.snapshot_id)
        candidates_df = snapshots_df.filter(col("committed_at") < cutoff).select(
            *DATA_FILE_KEY
        )
        expired = Lookup(
            candidates_df.join(lineage.heads(), DATA_FILE_KEY, "left_anti")
        )
        if not expired.is_empty:
            self.snapshots.overwrite(
                expired.join(snapshots_df, DATA_FILE_KEY, "left_anti"), base=base
            )
        retained_df = self.snapshots.read()
        deleted_files_df = self._delete(
            lineage.trace(retained_df).filter("NOT is_current")
        )
        counts_df = count_rows_by_key(
            ["table_name"],
            n_kept=retained_df,
            n_expired=expired.rows,
            n_files_deleted=deleted_files_df,
            n_rows_left=self.rows.read(),
        )
        bytes_freed_df = deleted_files_df.groupBy("table_name").agg(
            F.sum("file_bytes").alias("bytes_freed")
        )
        report_df = (
            counts_df.filter("n_kept > 0")
            .join(bytes_freed_df, "table_name", "left")
            .fillna(0)
        )
        return report_df.select(
            "table_name",
            "n_kept",
            "n_expired",
            "n_files_deleted",
            "bytes_freed",
            "n_rows_left",
        )

    def _delete(self, files_df: DataFrame) -> DataFrame:
        """Delete the rows of these files, then their manifest entries. Return the files that contained rows."""
        unreferenced_files = Lookup(
            files_df.select(*DATA_FILE_KEY, "file_bytes"),
            **min_max_metrics("snapshot_id"),
        )
        if unreferenced_files.is_empty:
            return unreferenced_files.rows
        existing_df = (
            self.rows.read()
            .filter(within_bounds(unreferenced_files.measured, "snapshot_id"))
            .select(*DATA_FILE_KEY)
            .distinct()
        )
        files_to_delete = Lookup(unreferenced_files.join(existing_df, DATA_FILE_KEY))
        if not files_to_delete.is_empty:
            self.rows.update(
                lambda rows: files_to_delete.join(rows, DATA_FILE_KEY, "left_anti")
            )
        self.manifest.update(
            lambda entries: unreferenced_files.join(entries, DATA_FILE_KEY, "left_anti")
        )
        return files_to_delete.rows
