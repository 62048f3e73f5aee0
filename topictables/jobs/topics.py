"""Kafka topic jobs: offset inspection, key analysis and republishing."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topictables.operators import flushes, keys, offsets
from topictables.operators.decoding import decode_orders, get_parseable_records
from topictables.operators.messages import (
    ORDERS_TOPIC,
    SOURCE_ORDER,
    build_order_messages,
)
from topictables.operators.replays import deduplicate_replays
from topictables.operators.revenue import is_sale
from topictables.plans.copies import deduplicate_records
from topictables.plans.workspace import resolve_output_dir
from topictables.schemas import ORDER_COLUMNS, POSITION_KEY, RECORDS_SCHEMA
from topictables.settings import DEFAULT_FLUSH_POLICY, FlushPolicy
from topictables.sources.datasets import read_records, read_table, get_topic_source
from topictables.sources.outputs import DEFAULT_PARTITIONS, TableMessageSink
from topictables.streaming.app import PlacedOrderForwarder
from topictables.tables.table import Batch, save


def next_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's retained offsets and the offset to commit after consuming them."""
    return offsets.summarize_offset_usage(read_table(spark, data_dir, "topic_records"))


def topic_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 10, 6, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 10, 18, tzinfo=UTC),
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Resolve two timestamps to offsets and return the records between them, for replay or inspection.

    Pass `ranges` to specify each partition's `start_offset` and `end_offset` explicitly instead.
    """
    if ranges is None:
        ranges = offsets.get_offset_ranges_between(
            read_table(spark, data_dir, "topic_records"), start, end
        )
    return deduplicate_records(
        offsets.filter_by_offset_ranges(read_records(spark, data_dir), ranges),
        *RECORDS_SCHEMA.names,
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per registration and partition, including where retention has deleted unread records."""
    return offsets.consumer_lag(
        read_table(spark, data_dir, "table_registry"),
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "topic_records"),
    )


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a committed offset, causing rows to be replayed."""
    return offsets.find_offset_rewinds(read_table(spark, data_dir, "offset_commits"))


def flush_batches(
    spark: SparkSession, data_dir: str, policy: FlushPolicy = DEFAULT_FLUSH_POLICY
) -> DataFrame:
    """Split each partition's backlog into deterministic offset ranges according to the flush policy."""
    return flushes.split_into_batches(
        read_table(spark, data_dir, "topic_records"), policy
    )


def latest_value_per_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the topics into a table of the latest record per key. A tombstone (null payload) deletes its key."""
    latest_df = keys.get_latest_per_key(read_table(spark, data_dir, "topic_records"))
    return save(latest_df, f"{resolve_output_dir(spark, output)}/latest_values")


def keys_split_over_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions and therefore lose the per-key ordering guarantee."""
    return keys.find_cross_partition_keys(read_table(spark, data_dir, "topic_records"))


def producer_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads resent at a new offset, which offset-based deduplication cannot detect."""
    return keys.find_resent_records(read_table(spark, data_dir, "topic_records"))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.05
) -> DataFrame:
    """Find hot keys that account for `share` of a partition's deliveries and cause consumer skew."""
    return keys.find_hot_keys(
        read_table(spark, data_dir, "topic_records"), share, tolerance=share / 5
    )


def publish_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    run: int = 0,
) -> DataFrame:
    """Publish each table's orders to a topic of the same name, keyed by customer, and return the decoded output.

    Publishing is idempotent for a given `run` number.
    """
    sink = TableMessageSink(spark, resolve_output_dir(spark, output), partitions)
    orders_df = deduplicate_replays(read_table(spark, data_dir, "order_rows"))
    sink.publish(
        build_order_messages(orders_df, col("table_name"), "customer_id"),
        SOURCE_ORDER,
        Batch("publish", run),
    )
    published_df = decode_orders(sink.read())
    return published_df.select(
        "topic",
        *SOURCE_ORDER,
        "out_partition",
        "record_key",
        "record_value",
        *ORDER_COLUMNS,
    )


def rekey_by_product(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    run: int = 0,
) -> DataFrame:
    """Republish sales records keyed by product, so each product's records go to the same partition."""
    sink = TableMessageSink(spark, resolve_output_dir(spark, output), partitions)
    orders_df = get_parseable_records(decode_orders(read_records(spark, data_dir)))
    sales_df = orders_df.filter(is_sale()).select(
        *POSITION_KEY, "record_ts", "product_id", "price", "record_value"
    )
    sink.publish(
        keys.rekey(sales_df, "product_id"),
        keys.SEND_ORDER,
        Batch("rekey", run),
        drop_copies=True,
    )
    sequenced_df = keys.with_key_sequence(sink.read().drop("record_value"))
    return sequenced_df.select(
        *POSITION_KEY, "record_key", "record_ts", "price", "key_seq", "out_partition"
    )


def forward_placed_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = ORDERS_TOPIC,
) -> DataFrame:
    """Stream newly placed orders from `topic` to a dedicated topic and return the decoded output."""
    output_dir = resolve_output_dir(spark, output)
    sink = TableMessageSink(spark, f"{output_dir}/topics")
    PlacedOrderForwarder(spark, output_dir, sink).drain(
        get_topic_source(spark, data_dir).subscribe(topic)
    )
    return decode_orders(sink.read()).selectExpr(
        "source_partition AS kafka_partition",
        "source_offset AS kafka_offset",
        "record_key",
        "record_value",
        *ORDER_COLUMNS,
    )
