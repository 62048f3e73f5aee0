"""Jobs that decode and encode payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from topictables.operators import binary, decoding, payloads
from topictables.operators.decoding import (
    Mode,
    get_accepted_records,
    decode_orders,
    get_rejected_records,
)
from topictables.operators.messages import SOURCE_ORDER, build_order_messages
from topictables.operators.replays import deduplicate_replays
from topictables.plans.copies import deduplicate_records
from topictables.plans.workspace import cached, resolve_output_dir
from topictables.schemas import ORDER_COLUMNS, POSITION_KEY
from topictables.sources.datasets import read_records, read_table, get_topic_source
from topictables.sources.outputs import TableMessageSink
from topictables.tables.table import Batch, save

CHECKOUT_SCHEMA = "order_id string, channel string, gift boolean, tags array<string>, shipping struct<town: string, price: double>"


def decode_orders_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid records into deduplicated, typed orders with their topic, partition and offset."""
    return get_accepted_records(decode_orders(read_records(spark, data_dir)))


def decode_orders_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate parseable records, defaulting missing fields and not requiring an order ID."""
    return get_accepted_records(
        decode_orders(read_records(spark, data_dir), Mode.LENIENT)
    )


def dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected records unchanged, with their rejection reason, for inspection and retry."""
    rejected_df = get_rejected_records(
        decode_orders(get_topic_source(spark, data_dir).read())
    )
    return save(rejected_df, f"{resolve_output_dir(spark, output)}/quarantine")


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's event time format, its parsed timestamp, and the effect of ignoring its UTC offset."""
    return decoding.classify_event_time_formats(read_records(spark, data_dir))


def decode_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a fail-fast consumer would stop in each partition and how many records would be blocked."""
    return decoding.find_first_fatal_records(get_topic_source(spark, data_dir).read())


def decode_custom_schema(
    spark: SparkSession, data_dir: str, schema: StructType | str = CHECKOUT_SCHEMA
) -> DataFrame:
    """Decode payloads with `schema`, without type coercion, flattening structs into `parent_field` columns."""
    decoded_df = payloads.decode_with_schema(read_records(spark, data_dir), schema)
    return decoded_df.select(
        *POSITION_KEY,
        *payloads.flatten_struct(col("payload"), decoded_df.schema["payload"].dataType),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fields and JSON types observed in each topic, to show what the order schema drops."""
    return payloads.summarize_schema_drift(get_topic_source(spark, data_dir).read())


def decode_avro_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and decode Avro records, returning a typed order or a rejection reason for each."""
    # A binary payload is no larger than its decoded fields, so deduplicate before decoding.
    records = deduplicate_records(
        read_records(spark, data_dir, "avro_records"), *POSITION_KEY, "record_value"
    )
    return binary.decode_binary_orders(records).select(
        *POSITION_KEY, *ORDER_COLUMNS, "reason"
    )


def encode_avro_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, run: int = 0
) -> DataFrame:
    """Publish stored orders as Avro, quarantine schema mismatches, and return the messages with hex payloads.

    Publishing is idempotent for a given `run` number.
    """
    output_dir = resolve_output_dir(spark, output)
    sink = TableMessageSink(spark, f"{output_dir}/topics")
    orders = deduplicate_replays(read_table(spark, data_dir, "order_rows")).withColumn(
        "reason", binary.schema_mismatch_reason()
    )
    with cached(orders):
        save(orders.filter("reason IS NOT NULL"), f"{output_dir}/quarantine")
        valid_df = orders.filter("reason IS NULL")
        messages = build_order_messages(
            valid_df, col("table_name"), "customer_id", binary.encode_avro_order()
        )
        sink.publish(messages, SOURCE_ORDER, Batch("encode", run))
    return sink.read().selectExpr(
        "topic AS table_name",
        "source_partition AS kafka_partition",
        "source_offset AS kafka_offset",
        "record_key",
        "hex(record_value) AS value_hex",
    )
