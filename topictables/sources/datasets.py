"""Readers for the service's tables, stored in a single directory as `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from topictables import schemas
from topictables.sources.folders import ParquetSource, TopicFolder

TABLE_SCHEMAS = {
    "topic_records": schemas.RECORDS_SCHEMA,
    "avro_records": schemas.BINARY_RECORDS_SCHEMA,
    "order_rows": schemas.ORDER_ROWS_SCHEMA,
    "table_snapshots": schemas.SNAPSHOTS_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMITS_SCHEMA,
    "table_registry": schemas.REGISTRY_SCHEMA,
    "registry_changes": schemas.REGISTRY_CHANGES_SCHEMA,
    "register_requests": schemas.REGISTER_REQUESTS_SCHEMA,
    "live_workers": schemas.WORKERS_SCHEMA,
    "worker_reports": schemas.WORKER_REPORTS_SCHEMA,
    "product_prices": schemas.PRODUCT_PRICES_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def get_table_source(spark: SparkSession, data_dir: str, name: str) -> ParquetSource:
    """Return a batch and streaming source for the named table, using its declared schema."""
    return ParquetSource(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of the named table."""
    return get_table_source(spark, data_dir, name).read()


def get_topic_source(
    spark: SparkSession, data_dir: str, name: str = "topic_records"
) -> TopicFolder:
    """Return a topic source over the retained records."""
    return TopicFolder(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_records(
    spark: SparkSession, data_dir: str, name: str = "topic_records"
) -> DataFrame:
    """Read all retained records, including duplicate deliveries."""
    return read_table(spark, data_dir, name)
