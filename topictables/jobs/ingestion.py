"""Jobs that ingest topics into tables."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from topictables.operators.codecs import AVRO
from topictables.operators.decoding import Mode
from topictables.operators.messages import ORDERS_TOPIC
from topictables.operators.metrics import compute_ingestion_metrics
from topictables.operators.registry import filter_active, deduplicate_routes
from topictables.plans.counting import count_rows_by_key
from topictables.plans.workspace import resolve_output_dir
from topictables.schemas import (
    MULTI_TOPIC_ORDERS_SCHEMA,
    ORDER_COLUMNS,
    PARTITION_KEY,
    TABLE_POSITION_KEY,
)
from topictables.settings import DEFAULT_FLUSH_POLICY, FlushPolicy
from topictables.sources.broker import KafkaSink, KafkaSource
from topictables.sources.datasets import (
    read_table,
    get_table_path,
    get_table_source,
    get_topic_source,
)
from topictables.sources.outputs import TableMessageSink
from topictables.streaming.app import Application, PlacedOrderForwarder
from topictables.streaming.drills import InterruptedMaterializer
from topictables.streaming.follower import RegistryFollower
from topictables.streaming.materialize import (
    Deduplicator,
    Materializer,
    RoutedMaterializer,
    TopicMaterializer,
)
from topictables.streaming.monitoring import CommittedOffsetTracker
from topictables.streaming.progress import ProgressLog
from topictables.tables.catalog import CatalogTable
from topictables.tables.table import Table
from topictables.tables.warehouse import Warehouse
from topictables.workflows.catch_up import CatchUp
from topictables.workflows.registry import Registry

_DRAIN_REPORT_COLUMNS = [
    "table_id",
    "table_name",
    "n_drained",
    "n_rejected",
    "status",
    "error_text",
    "records_written",
]

# Has no dependency on this library, and returns UTC dates regardless of the session time zone.
DAILY_STATUS_TOTALS_SQL = """
SELECT topic, date_from_unix_date(int(floor(unix_seconds(event_time) / 86400))) AS event_date, status,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders, sum(quantity) AS total_quantity,
       sum(if(price > 0 AND price < double('Infinity'), price, 0)) AS revenue
FROM IDENTIFIER(:table)
GROUP BY ALL
"""


def materialize_orders_topic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = ORDERS_TOPIC,
    table_name: str = "orders",
    checkpoint: str | None = None,
    flush: FlushPolicy = DEFAULT_FLUSH_POLICY,
) -> DataFrame:
    """Stream one topic into an append-only table, one atomic snapshot per batch, and return the table.

    `output` is the warehouse directory for the table and, by default, for the `checkpoint`.
    """
    job = TopicMaterializer(
        topic, table_name, Warehouse(spark, resolve_output_dir(spark, output))
    )
    job.start(
        get_topic_source(spark, data_dir), checkpoint, flush=flush, until_drained=True
    ).awaitTermination()
    return job.table.read()


def materialize_registered_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream each active registration's topic into its table in a single query, and return all tables' rows."""
    routes = deduplicate_routes(
        filter_active(read_table(spark, data_dir, "table_registry"))
    )
    source = get_topic_source(spark, data_dir)
    job = RoutedMaterializer(
        routes, Warehouse(spark, resolve_output_dir(spark, output)), source
    )
    return (
        job.drain(source)
        .catch_up.tables.read()
        .select("table_name", *MULTI_TOPIC_ORDERS_SCHEMA.names)
    )


def own_ingestion_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the registered topics and return the recorded rows-written counts and flush latency histogram."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    materialize_registered_topics(spark, data_dir, warehouse.path)
    return compute_ingestion_metrics(warehouse.flushes())


def materialize_avro_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream Avro order events into a table, quarantine those that fail to decode, and return the table."""
    output_dir = resolve_output_dir(spark, output)
    job = Materializer(
        spark,
        output_dir,
        Table.create(spark, f"{output_dir}/orders", MULTI_TOPIC_ORDERS_SCHEMA),
        AVRO,
    )
    return job.drain(get_topic_source(spark, data_dir, "avro_records")).table.read()


def materialize_from_saved_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume active registrations from their committed offsets with lenient decoding, and return the new rows."""
    catch_up = _build_catch_up(
        Warehouse(spark, resolve_output_dir(spark, output)),
        data_dir,
        "table_id",
        Mode.LENIENT,
    )
    _, appended_df = catch_up.run(
        filter_active(read_table(spark, data_dir, "table_registry"))
    )
    return appended_df.select("table_id", *TABLE_POSITION_KEY, *ORDER_COLUMNS)


def sync_registered_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pending records for active registrations, and update their status and counter in the registry."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    return (
        _build_registry(warehouse, data_dir)
        .sync(_build_catch_up(warehouse, data_dir))
        .select(*_DRAIN_REPORT_COLUMNS)
    )


def stop_and_drain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pending records for stopping registrations, commit their offsets and mark them as stopped."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    catch_up = _build_catch_up(warehouse, data_dir, "table_id")
    return (
        _build_registry(warehouse, data_dir)
        .finish_stops(catch_up)
        .select(*_DRAIN_REPORT_COLUMNS)
    )


def follow_registry_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream registered topics from committed offsets, complete pending starts and stops, and return the registry."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    registry = _build_registry(warehouse, data_dir)
    catch_up = _build_catch_up(warehouse, data_dir)
    RegistryFollower(registry, catch_up).drain(catch_up.source)
    return registry.read()


def dedupe_records_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream the retained records in `batches` micro-batches and return the deduplicated output."""
    output_dir = resolve_output_dir(spark, output)
    backlog = get_topic_source(spark, data_dir).in_batches(
        batches, f"{output_dir}/backlog"
    )
    return Deduplicator(spark, output_dir).drain(backlog).table.read()


def upsert_saved_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed offset commits into a table and return the current offsets of each existing registration."""
    job = CommittedOffsetTracker(
        spark,
        resolve_output_dir(spark, output),
        get_table_source(spark, data_dir, "table_registry"),
    )
    return job.drain(get_table_source(spark, data_dir, "offset_commits")).positions()


def ingest_progress_log(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Ingest all topics in `batches` micro-batches and return each batch's status, row counts, rates and duration."""
    output_dir = resolve_output_dir(spark, output)
    progress = ProgressLog(spark, f"{output_dir}/progress")
    job = Materializer(
        spark,
        output_dir,
        Table.create(spark, f"{output_dir}/orders", MULTI_TOPIC_ORDERS_SCHEMA),
    )
    job.drain(
        get_topic_source(spark, data_dir).in_batches(batches, f"{output_dir}/backlog"),
        progress=progress,
    )
    return progress.read()


def broker_to_catalog_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = ORDERS_TOPIC,
    servers: str | None = None,
    table: str | None = None,
    provider: str = "parquet",
) -> DataFrame:
    """Ingest a topic into a catalog table, publish its placed orders, and return totals per partition.

    If `servers` is set, the job reads from and publishes to Kafka. Otherwise it reads the retained records
    and publishes to a directory. If `table` is omitted, one is created in a namespace under `output`.
    """
    output_dir = resolve_output_dir(spark, output)
    source = (
        KafkaSource(spark, servers) if servers else get_topic_source(spark, data_dir)
    )
    sink = (
        KafkaSink(servers)
        if servers
        else TableMessageSink(spark, f"{output_dir}/topics")
    )
    orders_table = _build_catalog_table(spark, output_dir, table, provider)
    materializer = Materializer(spark, f"{output_dir}/ingest", orders_table)
    branches = {
        "ingest": materializer,
        "publish": PlacedOrderForwarder(spark, f"{output_dir}/publish", sink),
    }
    application = Application(spark, output_dir, branches).drain(
        source.subscribe(topic)
    )
    counts = count_rows_by_key(
        PARTITION_KEY,
        n_stored=orders_table.read(),
        n_rejected=materializer.quarantine.read(),
    )
    return application.ledger.positions().join(counts, PARTITION_KEY)


def catalog_table_for_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
    provider: str = "parquet",
) -> DataFrame:
    """Ingest all topics into a catalog table with a simulated crash, and return daily totals using plain SQL.

    The stream is interrupted after its first write and restarted, which shows whether the catalog and format
    give readers exactly-once results. If `table` is omitted, one is created in a namespace under `output`.
    """
    output_dir = resolve_output_dir(spark, output)
    source = get_topic_source(spark, data_dir)
    InterruptedMaterializer(
        spark, output_dir, _build_catalog_table(spark, output_dir, table, provider)
    ).crash(source)
    reloaded_table = _build_catalog_table(spark, output_dir, table, provider)
    Materializer(spark, output_dir, reloaded_table).drain(source)
    return spark.sql(DAILY_STATUS_TOTALS_SQL, {"table": reloaded_table.name})


def _build_catalog_table(
    spark: SparkSession, folder: str, name: str | None, provider: str
) -> CatalogTable:
    default_name = f"ingest_{hashlib.sha256(folder.encode()).hexdigest()[:12]}.orders"
    return CatalogTable(
        spark,
        name or default_name,
        MULTI_TOPIC_ORDERS_SCHEMA,
        provider,
        None if name else f"{folder}/catalog",
    )


def _build_registry(warehouse: Warehouse, data_dir: str) -> Registry:
    return Registry(warehouse, get_table_path(data_dir, "table_registry"))


def _build_catch_up(
    warehouse: Warehouse,
    data_dir: str,
    dedup_scope: str = "table_name",
    mode: Mode = Mode.STRICT,
) -> CatchUp:
    source = get_topic_source(warehouse.spark, data_dir)
    return CatchUp(
        warehouse,
        source,
        read_table(warehouse.spark, data_dir, "offset_commits"),
        mode,
        dedup_scope,
    )
