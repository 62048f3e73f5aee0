"""Jobs for snapshot-based reads and table maintenance."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from topictables.functions.json_text import is_json_string
from topictables.operators import snapshots
from topictables.operators.decoding import get_accepted_records, decode_orders
from topictables.operators.lineage import SnapshotLineage, find_unreachable_files
from topictables.plans.workspace import resolve_output_dir
from topictables.schemas import (
    DATA_FILE_KEY,
    LONG,
    MULTI_TOPIC_ORDERS_SCHEMA,
    ORDER_COLUMNS,
    SINGLE_TOPIC_ORDERS_SCHEMA,
    STRING,
)
from topictables.sources.datasets import read_records, read_table, get_table_path
from topictables.tables.evolution import evolve_schema
from topictables.tables.family import TableFamily
from topictables.tables.table import TARGET_FILE_BYTES, Batch, Table, save
from topictables.workflows.expiry import WorkingCopy


def query_table(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] | None = None,
    limit: int = 20,
) -> DataFrame:
    """Preview the named tables (all by default), returning `limit` rows of each with its total row count."""
    return snapshots.preview_tables(
        *_read_rows_and_snapshots(spark, data_dir), limit, names
    )


def latest_rows(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the `limit` most recently committed rows of each table."""
    return snapshots.get_latest_rows(*_read_rows_and_snapshots(spark, data_dir), limit)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count, size in bytes and current snapshot, using metadata only."""
    registry = read_table(spark, data_dir, "table_registry")
    return snapshots.compute_table_totals(
        read_table(spark, data_dir, "table_snapshots"), registry
    )


def table_as_of(
    spark: SparkSession,
    data_dir: str,
    point: datetime | int = datetime(2025, 3, 8, tzinfo=UTC),
) -> DataFrame:
    """Time travel to `point`, a timestamp or snapshot ID, and return all rows committed by then."""
    rows, snapshots_df = _read_rows_and_snapshots(spark, data_dir)
    return snapshots.filter_by_snapshots(
        rows, snapshots_df.filter(snapshots.is_committed_as_of(point))
    )


def incremental_table_read(
    spark: SparkSession,
    data_dir: str,
    after: datetime | int = datetime(2025, 3, 8, tzinfo=UTC),
    through: datetime | int = datetime(2025, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Return the rows an incremental consumer needs to advance from `after` (exclusive) to `through` (inclusive)."""
    return snapshots.get_incremental_records(
        *_read_rows_and_snapshots(spark, data_dir), after, through
    )


def data_file_stats(
    spark: SparkSession, data_dir: str, day: datetime = datetime(2025, 3, 8, tzinfo=UTC)
) -> DataFrame:
    """Return each data file's min/max column statistics and whether a query for events on `day` must scan it."""
    bounds = snapshots.compute_file_bounds(read_table(spark, data_dir, "order_rows"))
    return bounds.withColumn(
        "must_read", snapshots.overlaps_time_range(day, day + timedelta(days=1))
    )


def snapshot_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each data file's row count against its snapshot metadata."""
    return snapshots.reconcile_row_counts(*_read_rows_and_snapshots(spark, data_dir))


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's lineage root and depth, its cumulative row count, and whether it was rolled back."""
    lineage_df = SnapshotLineage(read_table(spark, data_dir, "table_snapshots")).trace()
    return lineage_df.select(
        "snapshot_id", "table_name", "root_id", "depth", "total_records", "is_current"
    )


def unreachable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files orphaned by failed commits and rollbacks, and report the data that deleting them would lose."""
    rows, snapshots_df = _read_rows_and_snapshots(spark, data_dir)
    return find_unreachable_files(rows, SnapshotLineage(snapshots_df).trace())


def rollback_tables(
    spark: SparkSession,
    data_dir: str,
    point: datetime | int = datetime(2025, 3, 10, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Save each lineage's snapshot as of `point` as its current snapshot, and return the rolled-back tables."""
    rows, snapshots_df = _read_rows_and_snapshots(spark, data_dir)
    lineage = SnapshotLineage(snapshots_df)
    current_snapshots = save(
        lineage.heads(point), f"{resolve_output_dir(spark, output)}/current_snapshots"
    )
    return snapshots.filter_by_snapshots(
        rows, lineage.trace(current_snapshots).filter("is_current")
    )


def expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 8, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Expire snapshots before `cutoff`, delete files only they reference, and report what was removed and retained.

    Changes are applied to a working copy in `output`. Every retained snapshot returns the same rows as before.
    """
    source_paths = (
        get_table_path(data_dir, name) for name in ("table_snapshots", "order_rows")
    )
    return WorkingCopy(spark, resolve_output_dir(spark, output), *source_paths).expire(
        cutoff
    )


def compact_small_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact committed data files into larger ones, and return each table's content summary and file count.

    Input files are never split, so a table's file count cannot increase.
    """
    tables = TableFamily.create(
        spark, resolve_output_dir(spark, output), SINGLE_TOPIC_ORDERS_SCHEMA
    )
    tables.adopt(get_table_path(data_dir, "order_rows"))
    snapshots_df = read_table(spark, data_dir, "table_snapshots")
    tables.stored.compact(
        target_bytes,
        keep=lambda df: snapshots.filter_by_snapshots(df, snapshots_df),
        cut_by=DATA_FILE_KEY,
    )
    return snapshots.summarize_table_layout(tables.read())


def evolve_table_schema(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = datetime(2025, 3, 10, 12, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Ingest into a table, adding a `channel` column and widening `quantity` at `cutover`, and return the table.

    Files written before the schema change are not rewritten and are read with the new schema.
    """
    records = read_records(spark, data_dir)
    is_before_cutover = col("record_ts") < cutover
    table = Table(spark, f"{resolve_output_dir(spark, output)}/orders")
    if not table.exists():
        Table.create(spark, table.path, MULTI_TOPIC_ORDERS_SCHEMA)
    table.append(
        get_accepted_records(decode_orders(records.filter(is_before_cutover))),
        Batch("cutover", 0),
    )
    table.evolve(
        evolve_schema(MULTI_TOPIC_ORDERS_SCHEMA, quantity=LONG, channel=STRING)
    )

    raw_channel = col("payload.channel")
    channel = when(
        is_json_string("record_value", "channel", raw_channel), raw_channel
    ).alias("channel")
    post_cutover_df = get_accepted_records(
        decode_orders(records.filter(~is_before_cutover), extra_fields=("channel",)),
        *ORDER_COLUMNS,
        channel,
    )
    table.append(
        post_cutover_df.withColumn("quantity", col("quantity").cast(LONG)),
        Batch("cutover", 1),
    )
    return table.read()


def _read_rows_and_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_rows"), read_table(
        spark, data_dir, "table_snapshots"
    )
