"""Record key analysis: log compaction, cross-partition keys, resent records and hot keys."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    first,
    inline,
    sha2,
    struct,
    unhex,
)

from topictables.functions.times import micros_between
from topictables.plans.joins import join_lookup
from topictables.plans.ranking import first_row_per_key
from topictables.plans.scans import row_number, scan_sorted
from topictables.plans.workspace import checkpoint_dataframe
from topictables.schemas import PARTITION_KEY, POSITION_KEY

_COMPACTION_KEY = [*PARTITION_KEY, "record_key"]
SEND_ORDER = ["record_ts", "kafka_partition", "kafka_offset"]


def get_latest_per_key(records: DataFrame) -> DataFrame:
    """Return the latest record per key and partition, dropping tombstoned keys as log compaction does."""
    keyed_records = records.filter("record_key IS NOT NULL")
    key_cols = ["record_key", *PARTITION_KEY]
    version_counts = keyed_records.groupBy(*key_cols).agg(
        count_distinct("kafka_offset").alias("n_versions")
    )
    latest_records = first_row_per_key(
        keyed_records, key_cols, [desc("kafka_offset")]
    ).filter("record_value IS NOT NULL")
    return latest_records.join(version_counts, key_cols).select(
        *_COMPACTION_KEY, "kafka_offset", "record_ts", "record_value", "n_versions"
    )


def find_cross_partition_keys(records: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic and therefore have no ordering guarantee."""
    key_cols = ["topic", "record_key"]
    partition_counts = (
        records.filter("record_key IS NOT NULL")
        .groupBy(*_COMPACTION_KEY)
        .agg(
            count_distinct("kafka_offset").alias("n"),
            F.min("record_ts").alias("first_ts"),
        )
    )
    # The window sees only one row per key and Kafka partition, regardless of the key's record count.
    main_partition = first("kafka_partition").over(
        Window.partitionBy(*key_cols).orderBy(desc("n"), "kafka_partition")
    )
    return (
        partition_counts.withColumn("main_partition", main_partition)
        .groupBy(*key_cols)
        .agg(
            expr("count(*) AS n_partitions"),
            expr("sum(n) AS n_records"),
            expr("min(main_partition) AS main_partition"),
            expr(
                "sum(n) FILTER (WHERE kafka_partition != main_partition) AS n_elsewhere"
            ),
            expr(
                "min(first_ts) FILTER (WHERE kafka_partition != main_partition) AS first_stray_ts"
            ),
        )
        .filter("n_partitions > 1")
    )


def find_resent_records(records: DataFrame) -> DataFrame:
    """Find records that duplicate an earlier record's key and payload at a new offset.

    Records are compared by a SHA-256 hash of the full key and payload, so only 32 bytes are shuffled per payload.
    """
    hash_input = expr(
        "concat(coalesce(length(record_key), -1), ':', coalesce(record_key, ''), record_value)"
    )
    key_cols = ["topic", "digest"]
    hashed_records = checkpoint_dataframe(
        records.filter("record_value IS NOT NULL")
        .select(
            *POSITION_KEY,
            "record_ts",
            "record_key",
            unhex(sha2(hash_input, 256)).alias("digest"),
        )
        .distinct()
    )
    originals = (
        hashed_records.groupBy(*key_cols)
        .agg(F.min(struct(*SEND_ORDER)).alias("original"), count("*").alias("n_sent"))
        .filter("n_sent > 1")
        .select(
            *key_cols,
            *(col(f"original.{name}").alias(f"first_{name}") for name in SEND_ORDER),
        )
    )
    return (
        join_lookup(hashed_records, originals, key_cols)
        .filter(
            "kafka_partition != first_kafka_partition OR kafka_offset != first_kafka_offset"
        )
        .select(
            *POSITION_KEY,
            "record_key",
            col("first_kafka_partition").alias("original_partition"),
            col("first_kafka_offset").alias("original_offset"),
            micros_between("first_record_ts", "record_ts").alias("delay_us"),
        )
    )


def find_hot_keys(
    records: DataFrame,
    min_share: float = 0.05,
    tolerance: float = 0.01,
    min_deliveries: int = 100,
) -> DataFrame:
    """Find keys with at least `min_share` of a partition's deliveries, using a fixed-size sketch.

    Keys below `min_share - tolerance` are never returned, and the count error is less than half the tolerance.
    """
    # The error bound of the frequent-items sketch is 3.5 * deliveries / items tracked.
    max_items_tracked = math.ceil(10 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    return (
        records.filter("record_key IS NOT NULL")
        .groupBy(*PARTITION_KEY)
        .agg(
            expr("count(*) AS n_deliveries"),
            expr(f"approx_top_k(record_key, {top_k}, {max_items_tracked}) AS top"),
        )
        .filter(col("n_deliveries") >= min_deliveries)
        .select(
            *PARTITION_KEY,
            "n_deliveries",
            inline("top").alias("record_key", "approx_count"),
        )
        .filter(
            col("approx_count") >= col("n_deliveries") * (min_share - tolerance / 2)
        )
        .select(*_COMPACTION_KEY, "n_deliveries", "approx_count")
    )


def rekey(records: DataFrame, key_col: str) -> DataFrame:
    """Replace `record_key` with the column named by `key_col`."""
    return records.drop("record_key").withColumnRenamed(key_col, "record_key")


def with_key_sequence(records: DataFrame) -> DataFrame:
    """Add `key_seq`, a 1-based row number per topic and key in send order. Expects deduplicated records."""
    return scan_sorted(
        records, ["topic", "record_key"], SEND_ORDER, key_seq=row_number()
    )
