"""Kafka offset operations: retained ranges, range filters, committed offsets and consumer lag."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    when,
)

from topictables.functions.bitmaps import bit_mask, mask_through, has_bit, word_index
from topictables.functions.columns import first_matching_name
from topictables.plans.joins import Lookup, min_max_metrics, join_lookup, within_bounds
from topictables.plans.scans import (
    lag_struct,
    running_max,
    running_min,
    running_sum,
    scan_by_offset,
    scan_sorted,
)
from topictables.plans.workspace import checkpoint_dataframe
from topictables.schemas import (
    CONSUMER_PARTITION_KEY,
    OFFSET_BITMAP_KEY,
    PARTITION_KEY,
    POSITION_KEY,
)


def get_partition_offset_ranges(records: DataFrame) -> DataFrame:
    """Return each partition's retained range, from `first_offset` (inclusive) to `end_offset` (exclusive)."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.min("kafka_offset").alias("first_offset"),
        (F.max("kafka_offset") + 1).alias("end_offset"),
    )


def summarize_offset_usage(records: DataFrame) -> DataFrame:
    """Return each partition's offset range with counts of distinct records, redeliveries and unused offsets."""
    return (
        records.groupBy(*PARTITION_KEY, word_index())
        .agg(
            F.min("kafka_offset").alias("lowest"),
            F.max("kafka_offset").alias("highest"),
            bit_count(bit_or(bit_mask())).alias("used"),
            count("*").alias("delivered"),
        )
        .groupBy(*PARTITION_KEY)
        .agg(
            expr("min(lowest) AS first_offset"),
            expr("max(highest) + 1 AS next_offset"),
            expr("sum(used) AS n_records"),
            expr("sum(delivered - used) AS n_redelivered"),
        )
        .withColumn("n_unused", expr("next_offset - first_offset - n_records"))
    )


def get_offset_ranges_between(
    records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Resolve a time range to an offset range in each partition.

    Each bound resolves to the lowest offset with a timestamp at or after it, so adjacent time ranges
    have no overlaps or gaps, even with late records.
    """

    def offset_for_time(timestamp: datetime) -> Column:
        return F.min(when(col("record_ts") >= timestamp, col("kafka_offset")))

    return (
        records.filter(col("record_ts") >= min(start, end))
        .groupBy(*PARTITION_KEY)
        .agg(
            offset_for_time(start).alias("start_offset"),
            offset_for_time(end).alias("end_offset"),
        )
    )


def filter_by_offset_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep deliveries in [`start_offset`, `end_offset`) for each range. A null `end_offset` is unbounded.

    `ranges` must contain the partition columns and both bounds. Its other columns are added to the
    records, and a record appears once per matching range.
    """
    range_condition = "kafka_offset >= start_offset AND (end_offset IS NULL OR kafka_offset < end_offset)"
    offset_bounds = array(
        F.min("start_offset"), F.max(coalesce("end_offset", lit(2**63 - 1)))
    )
    lookup = Lookup(
        ranges, kafka_offset=offset_bounds, **min_max_metrics(*PARTITION_KEY)
    )
    pruned_records = records.filter(within_bounds(lookup.measured, *POSITION_KEY))
    return (
        lookup.join(pruned_records, PARTITION_KEY)
        .filter(range_condition)
        .drop("start_offset", "end_offset")
    )


def build_offset_bitmaps(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Build an offset bitmap per `partition_cols` group, with one row of `bits` per `word` index."""
    return df.groupBy(*partition_cols, word_index().alias("word")).agg(
        bit_or(bit_mask()).alias("bits")
    )


def anti_join_offsets(
    left: DataFrame, right: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Return rows of `left` with no match in `right` on `partition_cols` and offset, using a bitmap anti join."""
    right_bitmaps = build_offset_bitmaps(right, partition_cols)
    joined = join_lookup(
        left.withColumn("word", word_index()),
        right_bitmaps,
        [*partition_cols, "word"],
        "left",
    )
    return joined.filter(~has_bit("bits")).select(*left.columns)


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per registration and partition, even if that commit was a rewind."""
    return commits.groupBy(*CONSUMER_PARTITION_KEY).agg(
        max_by("next_offset", "commit_id").alias("saved_offset")
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer, with their distance from the highest offset committed so far."""
    scan_specs = {
        "before": lag_struct("next_offset"),
        "highest": running_max("next_offset"),
    }
    commit_history = scan_sorted(
        commits, CONSUMER_PARTITION_KEY, ["commit_id"], **scan_specs
    )
    return commit_history.filter("next_offset < before.next_offset").selectExpr(
        *CONSUMER_PARTITION_KEY,
        "commit_id",
        "committed_at",
        "before.next_offset AS from_offset",
        "next_offset AS to_offset",
        "highest - next_offset AS n_offsets_to_reread",
    )


def get_consumer_positions(
    registrations: DataFrame, committed_offsets: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the retained range and committed offset, if any, per registration and topic partition."""
    consumers = registrations.select("table_id", "topic", "table_name")
    return join_lookup(consumers, get_partition_offset_ranges(records), ["topic"]).join(
        committed_offsets, CONSUMER_PARTITION_KEY, "left"
    )


def consumer_lag(
    registrations: DataFrame, commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute the pending record count, oldest pending timestamp and lag state per registration and partition."""
    positions = checkpoint_dataframe(
        get_consumer_positions(
            registrations, get_committed_offsets(commits), records
        ).withColumn("kafka_offset", coalesce("saved_offset", "first_offset"))
    )
    committed_offset = col("saved_offset")
    end_offset = col("end_offset")
    lag_state = first_matching_name(
        new=committed_offset.isNull(),
        expired=committed_offset < col("first_offset"),
        caught_up=committed_offset == end_offset,
        ahead=committed_offset > end_offset,
        behind=committed_offset < end_offset,
    )
    return positions.join(
        _compute_backlogs(records, positions.select(*POSITION_KEY)), POSITION_KEY
    ).select(
        *CONSUMER_PARTITION_KEY,
        committed_offset,
        end_offset,
        "n_pending",
        "oldest_pending_ts",
        lag_state.alias("lag_state"),
    )


def _compute_backlogs(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the count and oldest timestamp of the records at or after each consumer position.

    Records are pre-aggregated into segments split at every position and every 64 offsets. A single
    reverse scan per partition then covers all positions, regardless of the number of consumers.
    """
    position_bitmaps = build_offset_bitmaps(positions, PARTITION_KEY).withColumnRenamed(
        "bits", "marks"
    )
    offsets = records.select(*POSITION_KEY, "record_ts").unionByName(
        positions, allowMissingColumns=True
    )
    segments = (
        join_lookup(
            offsets.withColumn("word", word_index()),
            position_bitmaps,
            OFFSET_BITMAP_KEY,
            "left",
        )
        .groupBy(
            *OFFSET_BITMAP_KEY, col("marks").bitwiseAND(mask_through("kafka_offset"))
        )
        .agg(
            F.min("kafka_offset").alias("kafka_offset"),
            bit_count(
                bit_or(when(isnotnull("record_ts"), bit_mask()).otherwise(0))
            ).alias("n_records"),
            F.min("record_ts").alias("record_ts"),
        )
        .withColumn("from_end", -col("kafka_offset"))
    )
    scan_specs = {
        "n_pending": running_sum("n_records"),
        "oldest_pending_ts": running_min("record_ts"),
    }
    return scan_by_offset(
        checkpoint_dataframe(segments), PARTITION_KEY, "from_end", **scan_specs
    ).select(*POSITION_KEY, *scan_specs)
