"""Snapshot lineage, where rollbacks create branches and snapshot expiration creates disconnected trees."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr

from topictables.operators.offsets import build_offset_bitmaps
from topictables.operators.snapshots import is_committed_as_of
from topictables.plans.forest import Forest
from topictables.plans.joins import join_lookup
from topictables.plans.workspace import checkpoint_dataframe
from topictables.schemas import DATA_FILE_KEY, TABLE_PARTITION_KEY

_SNAPSHOT_TO_FOREST_COLUMNS = {
    "table_name": "scope",
    "snapshot_id": "node",
    "parent_id": "parent",
    "added_records": "weight",
}
_FOREST_TO_SNAPSHOT_COLUMNS = {
    new: old for old, new in _SNAPSHOT_TO_FOREST_COLUMNS.items()
} | {"root": "root_id", "path_sum": "total_records"}


class SnapshotLineage:
    """A set of lineage trees, each consisting of a root snapshot and its descendants."""

    def __init__(self, snapshots: DataFrame) -> None:
        self._forest = Forest(
            snapshots.select(
                *_SNAPSHOT_TO_FOREST_COLUMNS, "committed_at", "file_bytes"
            ).withColumnsRenamed(_SNAPSHOT_TO_FOREST_COLUMNS)
        )

    def heads(self, as_of: datetime | int | None = None) -> DataFrame:
        """Return the latest snapshot of each lineage tree, optionally as of an earlier point."""
        lineage = self._forest.traced().withColumnsRenamed(_FOREST_TO_SNAPSHOT_COLUMNS)
        if as_of is not None:
            lineage = lineage.filter(is_committed_as_of(as_of))
        return lineage.groupBy("table_name", "root_id").agg(
            F.max("snapshot_id").alias("snapshot_id")
        )

    def trace(self, heads: DataFrame | None = None) -> DataFrame:
        """Return every snapshot with its `root_id`, `depth`, cumulative `total_records` and `is_current` flag.

        A snapshot is current if it is in `heads` (the latest snapshots by default) or is an ancestor of one.
        """
        head_nodes = (self.heads() if heads is None else heads).select(
            col("snapshot_id").alias("node")
        )
        return self._forest.paths_to(head_nodes).withColumnsRenamed(
            _FOREST_TO_SNAPSHOT_COLUMNS | {"on_path": "is_current"}
        )


def find_unreachable_files(rows: DataFrame, lineage: DataFrame) -> DataFrame:
    """Find data files unreachable from any current snapshot and count their records missing from current files."""
    bitmap_key = [*TABLE_PARTITION_KEY, "word"]
    file_bitmaps = build_offset_bitmaps(
        rows, [*DATA_FILE_KEY, "kafka_partition"]
    ).withColumnRenamed("bits", "held")
    files = lineage.select(*DATA_FILE_KEY, "file_bytes", "is_current")
    flagged_bitmaps = checkpoint_dataframe(
        join_lookup(file_bitmaps, files, DATA_FILE_KEY, "left")
    )
    current_bitmaps = (
        flagged_bitmaps.filter("is_current")
        .groupBy(*bitmap_key)
        .agg(bit_or("held").alias("safe"))
    )
    return (
        join_lookup(
            flagged_bitmaps.filter("is_current IS NOT TRUE"),
            current_bitmaps,
            bitmap_key,
            "left",
        )
        .withColumn(
            "reason", expr("if(is_current IS NULL, 'uncommitted', 'rolled_back')")
        )
        .groupBy(*DATA_FILE_KEY, "reason", "file_bytes")
        .agg(
            expr("sum(bit_count(held)) AS n_rows"),
            expr("sum(bit_count(held & ~coalesce(safe, 0))) AS n_only_copies"),
        )
    )
