"""Snapshot-based reads across multiple tables.

`df` holds the rows of all data files and `snapshots` holds the commits. A row is visible if its table
name and snapshot ID match an entry in `snapshots`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    desc,
    expr,
    input_file_name,
    lit,
    zeroifnull,
)

from topictables.functions.columns import first_matching_name
from topictables.operators.offsets import anti_join_offsets, build_offset_bitmaps
from topictables.operators.replays import deduplicate_replays
from topictables.plans.joins import Lookup, min_max_metrics, within_bounds
from topictables.plans.ranking import top_n_per_key
from topictables.plans.workspace import checkpoint_dataframe
from topictables.schemas import DATA_FILE_KEY, TABLE_PARTITION_KEY


def is_committed_as_of(as_of: datetime | int) -> Column:
    """Return whether a snapshot was committed at or before the given timestamp or snapshot ID."""
    return (
        col("committed_at" if isinstance(as_of, datetime) else "snapshot_id") <= as_of
    )


def filter_by_snapshots(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the rows that belong to the given snapshots."""
    return _join_data_files(df, snapshots.select(*DATA_FILE_KEY), "left_semi")


def with_commit_time(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the rows that belong to the given snapshots, with `committed_at` added."""
    return _join_data_files(
        df, snapshots.select(*DATA_FILE_KEY, "committed_at"), "inner"
    )


def _join_data_files(df: DataFrame, files: DataFrame, how: str) -> DataFrame:
    lookup = Lookup(files, **min_max_metrics(*DATA_FILE_KEY))
    return lookup.join(
        df.filter(within_bounds(lookup.measured, *DATA_FILE_KEY)), DATA_FILE_KEY, how
    )


def get_incremental_records(
    df: DataFrame, snapshots: DataFrame, start: datetime | int, end: datetime | int
) -> DataFrame:
    """Return the deduplicated records first committed in `(start, end]`. Adjacent intervals share no records."""
    prior_df = filter_by_snapshots(df, snapshots.filter(is_committed_as_of(start)))
    incremental_df = filter_by_snapshots(
        df, snapshots.filter(~is_committed_as_of(start) & is_committed_as_of(end))
    )
    return deduplicate_replays(
        anti_join_offsets(incremental_df, prior_df, TABLE_PARTITION_KEY)
    ).select(*df.columns)


def count_rows_per_file(df: DataFrame) -> DataFrame:
    """Return the actual row count of each data file as `n_rows`."""
    return df.groupBy(*DATA_FILE_KEY).agg(count("*").alias("n_rows"))


def get_latest_rows(df: DataFrame, snapshots: DataFrame, limit: int) -> DataFrame:
    """Return each table's `limit` most recently committed rows, numbered in `row_no`.

    Files are pruned using their `added_records` counts. If the selected files are missing or have
    too few rows, that table's older files are read as a fallback.
    """
    table_key = ["table_name"]
    order = [desc("snapshot_id"), desc("kafka_offset"), "kafka_partition"]
    latest_snapshots = top_n_per_key(
        snapshots.select(*DATA_FILE_KEY, "added_records"),
        table_key,
        order[:1],
        limit,
        "age",
    )
    rows_before = F.sum("added_records").over(
        Window.partitionBy(*table_key).orderBy("age")
    ) - col("added_records")
    candidate_snapshots = latest_snapshots.withColumn(
        "rows_before", rows_before
    ).filter(col("rows_before") < limit)
    candidate_df = checkpoint_dataframe(
        top_n_per_key(
            filter_by_snapshots(df, candidate_snapshots),
            table_key,
            order,
            limit,
            "row_no",
        )
    )
    cutoffs = candidate_df.filter(col("row_no") == limit).select(
        *table_key, col("snapshot_id").alias("last_needed")
    )
    unread_snapshots = snapshots.join(
        candidate_snapshots, DATA_FILE_KEY, "left_anti"
    ).join(cutoffs, table_key, "left")
    fallback_df = filter_by_snapshots(
        df, unread_snapshots.filter("last_needed IS NULL OR snapshot_id > last_needed")
    )
    return top_n_per_key(
        candidate_df.drop("row_no").unionByName(fallback_df),
        table_key,
        order,
        limit,
        "row_no",
    )


def preview_tables(
    df: DataFrame,
    snapshots: DataFrame,
    limit: int,
    table_names: Sequence[str] | None = None,
) -> DataFrame:
    """Return up to `limit` rows per named table (default: all), with each table's record count from metadata."""
    if table_names is not None:
        df, snapshots = (
            input_df.filter(col("table_name").isin(list(table_names)))
            for input_df in (df, snapshots)
        )
    preview_df = get_latest_rows(df, snapshots, limit).join(
        compute_table_totals(snapshots), "table_name"
    )
    return preview_df.select(
        "table_name", "row_no", "total_records", *df.drop("table_name").columns
    )


def compute_table_totals(
    snapshots: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Return each table's size and current snapshot. Registered tables without snapshots are reported as empty."""
    if registry is not None:
        snapshots = snapshots.unionByName(
            registry.select("table_name"), allowMissingColumns=True
        )
    return snapshots.groupBy("table_name").agg(
        expr("count(snapshot_id) AS n_snapshots"),
        expr("coalesce(sum(added_records), 0) AS total_records"),
        expr("coalesce(sum(file_bytes), 0) AS total_bytes"),
        expr("max(snapshot_id) AS current_snapshot_id"),
        expr("max_by(committed_at, snapshot_id) AS committed_at"),
    )


def reconcile_row_counts(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each file's actual row count with the count in its snapshot metadata."""
    expected = col("added_records")
    actual = zeroifnull("n_rows")
    verdict = first_matching_name(
        uncommitted=expected.isNull(),
        ok=expected == actual,
        file_missing=actual == 0,
        count_differs=expected != actual,
    )
    joined_df = snapshots.join(count_rows_per_file(df), DATA_FILE_KEY, "full")
    return joined_df.select(
        *DATA_FILE_KEY, expected, actual.alias("n_rows"), verdict.alias("verdict")
    )


def compute_file_bounds(df: DataFrame) -> DataFrame:
    """Compute per-file column statistics for data skipping."""
    return df.groupBy(*DATA_FILE_KEY).agg(
        expr("count(*) AS n_rows"),
        expr("min(event_time) AS min_event_time"),
        expr("max(event_time) AS max_event_time"),
        expr("count_if(event_time IS NULL) AS n_null_times"),
        expr("min(price) FILTER (WHERE NOT isnan(price)) AS min_price"),
        expr("max(price) FILTER (WHERE NOT isnan(price)) AS max_price"),
        expr("count_if(isnan(price)) AS n_nan_prices"),
        expr("min(product_id) AS min_product_id"),
        expr("max(product_id) AS max_product_id"),
        expr("count_if(product_id IS NULL) AS n_null_products"),
    )


def overlaps_time_range(start: datetime, end: datetime) -> Column:
    """Return whether the event-time bounds from `compute_file_bounds` overlap `[start, end)`."""
    return coalesce(
        (col("min_event_time") < end) & (col("max_event_time") >= start), lit(False)
    )


def summarize_table_layout(df: DataFrame) -> DataFrame:
    """Return row statistics and file counts per table. `df` must be read directly from Parquet."""
    with_file_df = df.withColumn("file", input_file_name())
    # Pre-aggregate per flush and file so the distinct counts only process a few rows.
    flush_stats = with_file_df.groupBy(*DATA_FILE_KEY, "file").agg(
        expr("count(*) AS n_rows"),
        expr("sum(quantity) AS quantity"),
        expr("min(event_time) AS earliest"),
        expr("max(event_time) AS latest"),
    )
    record_counts = build_offset_bitmaps(df, TABLE_PARTITION_KEY).select(
        "table_name", bit_count("bits").alias("n_records")
    )
    return (
        flush_stats.unionByName(record_counts, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            expr("count(DISTINCT snapshot_id) AS n_source_files"),
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_records) AS n_records"),
            expr("sum(quantity) AS total_quantity"),
            expr("min(earliest) AS min_event_time"),
            expr("max(latest) AS max_event_time"),
            expr("count(DISTINCT file) AS n_files"),
        )
    )
