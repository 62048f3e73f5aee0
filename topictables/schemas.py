"""Schemas, key columns and status values shared across the library."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# Order lifecycle statuses, listed in the same order as the Avro enum symbols.
ORDER_STATUSES = ["PLACED", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED"]

# Registration statuses, and the subset in which a registration should have a worker.
REGISTRY_STATUSES = ["starting", "running", "stopping", "stopped", "error"]
ACTIVE_STATUSES = ["starting", "running"]

PARTITION_KEY = ["topic", "kafka_partition"]
POSITION_KEY = [*PARTITION_KEY, "kafka_offset"]
OFFSET_BITMAP_KEY = [*PARTITION_KEY, "word"]
TABLE_PARTITION_KEY = ["table_name", "kafka_partition"]
TABLE_POSITION_KEY = [*TABLE_PARTITION_KEY, "kafka_offset"]
DATA_FILE_KEY = ["table_name", "snapshot_id"]
CONSUMER_PARTITION_KEY = ["table_id", *PARTITION_KEY]


def required_fields(**types: DataType) -> list[StructField]:
    """Build non-nullable fields from column names and types."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in types.items()
    ]


def optional_fields(**types: DataType) -> list[StructField]:
    """Build nullable fields from column names and types."""
    return [StructField(name, data_type) for name, data_type in types.items()]


POSITION_FIELDS = required_fields(topic=STRING, kafka_partition=INT, kafka_offset=LONG)
AUDIT_FIELDS = required_fields(kafka_offset=LONG, kafka_partition=INT)
_ENVELOPE_FIELDS = (
    POSITION_FIELDS
    + required_fields(record_ts=TIMESTAMP)
    + optional_fields(record_key=STRING)
)

RECORDS_SCHEMA = StructType(_ENVELOPE_FIELDS + optional_fields(record_value=STRING))
BINARY_RECORDS_SCHEMA = StructType(
    _ENVELOPE_FIELDS + optional_fields(record_value=BINARY)
)

# `price` is the line total, so revenue is never multiplied by `quantity`.
ORDER_SCHEMA = StructType(
    optional_fields(
        order_id=STRING,
        customer_id=STRING,
        product_id=STRING,
        quantity=INT,
        price=DOUBLE,
        status=STRING,
        event_time=TIMESTAMP,
    )
)
ORDER_COLUMNS = ORDER_SCHEMA.fieldNames()

# Only tables that ingest multiple topics need a topic column.
SINGLE_TOPIC_ORDERS_SCHEMA = StructType(ORDER_SCHEMA.fields + AUDIT_FIELDS)
MULTI_TOPIC_ORDERS_SCHEMA = StructType(POSITION_FIELDS + ORDER_SCHEMA.fields)

ORDER_ROWS_SCHEMA = StructType(
    required_fields(table_name=STRING, snapshot_id=LONG)
    + SINGLE_TOPIC_ORDERS_SCHEMA.fields
)

SNAPSHOTS_SCHEMA = StructType(
    required_fields(
        snapshot_id=LONG, table_name=STRING, committed_at=TIMESTAMP, table_id=STRING
    )
    + required_fields(added_records=LONG, file_bytes=LONG)
    + optional_fields(parent_id=LONG, flush_seconds=DOUBLE)
)

OFFSET_COMMITS_SCHEMA = StructType(
    required_fields(table_id=STRING, topic=STRING, kafka_partition=INT)
    + required_fields(commit_id=LONG, next_offset=LONG, committed_at=TIMESTAMP)
)

WORKERS_SCHEMA = StructType(
    required_fields(
        table_id=STRING,
        topic=STRING,
        table_name=STRING,
        status=STRING,
        records_written=LONG,
    )
    + optional_fields(error_text=STRING)
)
WORKER_REPORTS_SCHEMA = StructType(
    WORKERS_SCHEMA.fields + required_fields(polled_at=TIMESTAMP)
)
REGISTRY_SCHEMA = StructType(
    WORKERS_SCHEMA.fields + required_fields(created_at=TIMESTAMP)
)

REGISTRY_CHANGES_SCHEMA = StructType(
    required_fields(change_id=LONG, changed_at=TIMESTAMP, op=STRING, table_id=STRING)
    + optional_fields(
        topic=STRING,
        table_name=STRING,
        status=STRING,
        records_written=LONG,
        error_text=STRING,
    )
)

REGISTER_REQUESTS_SCHEMA = StructType(
    required_fields(request_id=LONG, received_at=TIMESTAMP)
    + optional_fields(request_body=STRING)
)

PRODUCT_PRICES_SCHEMA = StructType(
    required_fields(product_id=STRING, unit_price=DOUBLE)
)
