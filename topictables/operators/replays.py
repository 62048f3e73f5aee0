"""Handle the effects of at-least-once delivery on tables: duplicate rows and offset gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct

from topictables.plans.ranking import first_row_per_key
from topictables.plans.scans import lag_struct, running_sum, scan_by_offset, scan_sorted
from topictables.plans.workspace import checkpoint_dataframe
from topictables.schemas import ORDER_COLUMNS, TABLE_PARTITION_KEY, TABLE_POSITION_KEY

# Spark sorts fastest when the leading key has high cardinality.
_RECORD_KEY = ["kafka_offset", *TABLE_PARTITION_KEY]


def deduplicate_replays(df: DataFrame) -> DataFrame:
    """Return the earliest written copy of each record. Columns unused downstream are pruned."""
    return first_row_per_key(df, _RECORD_KEY, ["snapshot_id"])


def deduplicate_replays_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_replays` and add `n_copies`, the number of times each record was written."""
    payload = struct(*(name for name in df.columns if name not in TABLE_POSITION_KEY))
    return (
        df.groupBy(*_RECORD_KEY)
        .agg(
            min_by(payload, "snapshot_id").alias("first"), count("*").alias("n_copies")
        )
        .select(*TABLE_POSITION_KEY, "first.*", "n_copies")
        .select(*df.columns, "n_copies")
    )


def summarize_snapshot_offsets(df: DataFrame) -> DataFrame:
    """Return the offset range, skipped and replayed counts, and previous end offset per snapshot and partition."""
    group_keys = ["table_name", "snapshot_id", "kafka_partition"]
    offset_ranges = df.groupBy(*group_keys).agg(
        expr("min(kafka_offset) AS first_offset"),
        expr("max(kafka_offset) + 1 AS next_offset"),
        expr("count(*) AS n_rows"),
    )
    new_record_counts = (
        _get_first_snapshot_ids(df).groupBy(*group_keys).agg(count("*").alias("n_new"))
    )
    return (
        scan_sorted(
            offset_ranges,
            TABLE_PARTITION_KEY,
            ["snapshot_id"],
            before=lag_struct("next_offset"),
        )
        .join(new_record_counts, group_keys, "left")
        .selectExpr(
            *offset_ranges.columns,
            "next_offset - first_offset - n_rows AS n_skipped",
            "n_rows - coalesce(n_new, 0) AS n_replayed",
            "before.next_offset AS previous_next_offset",
        )
    )


def find_offset_gaps(df: DataFrame) -> DataFrame:
    """Return the offset ranges missing between the stored records of each table and partition."""
    lagged_df = scan_by_offset(
        _get_first_snapshot_ids(df),
        TABLE_PARTITION_KEY,
        "kafka_offset",
        before=lag_struct("kafka_offset", "snapshot_id"),
    )
    return lagged_df.filter("kafka_offset > before.kafka_offset + 1").selectExpr(
        *TABLE_PARTITION_KEY,
        "before.kafka_offset + 1 AS gap_start",
        "kafka_offset AS gap_end",
        "kafka_offset - before.kafka_offset - 1 AS n_missing",
        "before.snapshot_id AS snapshot_before",
        "snapshot_id AS snapshot_after",
    )


def find_replayed_ranges(df: DataFrame) -> DataFrame:
    """Return ranges of consecutive duplicated records, counting the records whose copies conflict."""
    payload = struct(*ORDER_COLUMNS)
    record_stats = df.groupBy(*_RECORD_KEY).agg(
        count("*").alias("n_copies"),
        F.min("snapshot_id").alias("earliest"),
        F.max("snapshot_id").alias("latest"),
        (F.min(payload) != F.max(payload)).alias("conflicts"),
    )
    # Gaps and islands: records in the same run share a running count of non-duplicated records.
    run_id = running_sum((col("n_copies") == 1).cast("int"))
    return (
        scan_by_offset(
            checkpoint_dataframe(record_stats),
            TABLE_PARTITION_KEY,
            "kafka_offset",
            run=run_id,
        )
        .filter("n_copies > 1")
        .groupBy(*TABLE_PARTITION_KEY, "run")
        .agg(
            expr("min(kafka_offset) AS first_offset"),
            expr("max(kafka_offset) AS last_offset"),
            expr("count(*) AS n_records"),
            expr("sum(n_copies - 1) AS n_extra_rows"),
            expr("min(earliest) AS first_snapshot_id"),
            expr("max(latest) AS last_snapshot_id"),
            expr("count_if(conflicts) AS n_conflicts"),
        )
        .drop("run")
    )


def _get_first_snapshot_ids(df: DataFrame) -> DataFrame:
    return df.groupBy(*TABLE_POSITION_KEY).agg(
        F.min("snapshot_id").alias("snapshot_id")
    )
