"""Materialize topics into append-only tables."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from topictables.operators.codecs import JSON, Codec
from topictables.operators.decoding import is_rejected, select_with_rejected_payloads
from topictables.plans.copies import deduplicate_records
from topictables.schemas import (
    AUDIT_FIELDS,
    PARTITION_KEY,
    POSITION_KEY,
    RECORDS_SCHEMA,
)
from topictables.settings import FlushPolicy
from topictables.sources.folders import TopicSource
from topictables.streaming.job import StreamJob, TopicJob
from topictables.tables.catalog import CatalogTable
from topictables.tables.destinations import TableSink
from topictables.tables.flush_log import FlushLog
from topictables.tables.table import Batch, DivertRule, Table
from topictables.tables.warehouse import Warehouse
from topictables.workflows.catch_up import CatchUp


class Materializer(TopicJob):
    """Appends the decoded records of all topics in the source to `table`, one snapshot per batch.

    Invalid records go to `quarantine` with a rejection reason. They stop the job only with a fail-fast codec.
    """

    def __init__(
        self, spark: SparkSession, location: str, table: TableSink, codec: Codec = JSON
    ) -> None:
        super().__init__(spark, location)
        self.table = table
        self.codec = codec
        self.quarantine = Table.create(
            spark, f"{location}/quarantine", codec.dead_letters
        )

    def run_batch(self, rows: DataFrame, batch: Batch) -> int:
        if (written_positions := self._written_before(batch)) is None:
            return super().run_batch(rows, batch)
        with self.ledger.resuming(rows, batch, written_positions) as records:
            return self.process(records, batch)

    def process(self, rows: DataFrame, batch: Batch) -> int:
        return self.handle(self.codec.decode(rows), batch)

    def handle(self, decoded: DataFrame, batch: Batch) -> int:
        """Deduplicate and write a batch of already decoded records."""
        rows = deduplicate_records(
            select_with_rejected_payloads(decoded, *self.codec.payload.names)
        )
        return self.table.append(
            rows, batch, DivertRule(is_rejected(), self.quarantine)
        )

    def stored_rows(self, batch: Batch | None = None) -> DataFrame:
        """Return all rows, or those of a writer's latest `batch`, with their topic, partition and offset."""
        return self.table.added_by(batch) if batch else self.table.read()

    def audit(self, **sum_columns: str) -> DataFrame:
        """Return the stored and rejected record counts and the committed offset for each partition.

        `sum_columns` maps output names to the columns to sum over the stored rows.
        """
        sums = (F.sum(column).alias(name) for name, column in sum_columns.items())
        stored_totals = (
            self.stored_rows()
            .groupBy(*PARTITION_KEY)
            .agg(
                expr("count(*) AS n_rows"),
                expr("count(DISTINCT kafka_offset) AS n_offsets"),
                *sums,
            )
        )
        rejected_counts = (
            self.quarantine.read()
            .groupBy(*PARTITION_KEY)
            .agg(expr("count(*) AS n_rejected"))
        )
        joined = (
            self.ledger.positions()
            .join(stored_totals, PARTITION_KEY, "left")
            .join(rejected_counts, PARTITION_KEY, "left")
            .fillna(0)
        )
        return joined.select(
            *PARTITION_KEY,
            "n_rows",
            "n_offsets",
            "n_rejected",
            *sum_columns,
            "next_offset",
        )

    def _written_before(self, batch: Batch) -> DataFrame | None:
        """Return the positions stored or quarantined by an interrupted write to a catalog table, or None.

        Other tables detect an already committed batch from their commit log and skip it without reading it.
        """
        if not (isinstance(self.table, CatalogTable) and self.table.has_begun(batch)):
            return None
        stored = self.stored_rows(batch)
        if not set(POSITION_KEY) <= set(stored.columns):
            return None
        return stored.select(*POSITION_KEY).union(
            self.quarantine.added_by(batch).select(*POSITION_KEY)
        )


class TopicMaterializer(Materializer):
    """Ingests one topic into a dedicated table, creating the namespace and table if needed."""

    def __init__(
        self, topic: str, table_name: str, warehouse: Warehouse, codec: Codec = JSON
    ) -> None:
        schema = StructType(codec.payload.fields + AUDIT_FIELDS)
        spark = warehouse.spark
        catalog = warehouse.catalog
        location = warehouse.location(table_name)
        table = (
            catalog.create(table_name, schema)
            if catalog
            else Table.create(spark, location, schema)
        )
        super().__init__(spark, f"{location}/ingest", table, codec)
        self.topic = topic
        self.table_name = table_name
        self.flushes = FlushLog(spark, location)

    def run_batch(self, rows: DataFrame, batch: Batch) -> int:
        start_time = time.monotonic()
        n_rows = super().run_batch(rows, batch)
        self.flushes.record(
            self.table.added_by(batch).withColumn("table_name", lit(self.table_name)),
            batch,
            start_time,
        )
        return n_rows

    def read(self, source: TopicSource, flush: FlushPolicy) -> DataFrame:
        return source.subscribe(self.topic).stream(flush)

    def settings(self) -> dict[str, object]:
        return {"topic": self.topic}

    def stored_rows(self, batch: Batch | None = None) -> DataFrame:
        return super().stored_rows(batch).withColumn("topic", lit(self.topic))


class RoutedMaterializer(StreamJob):
    """Routes the topics of a fixed set of `registrations` to their tables using a single stream.

    Other topics are ignored. Records already in a table are skipped, regardless of how they were ingested.
    """

    def __init__(
        self, registrations: DataFrame, warehouse: Warehouse, source: TopicSource
    ) -> None:
        super().__init__(warehouse.spark, f"{warehouse.family_location}/ingest")
        self.registrations = registrations
        self.catch_up = CatchUp(warehouse, source)

    def process(self, rows: DataFrame, batch: Batch) -> int:
        return self.catch_up.run(self.registrations, rows)[0]


class Deduplicator(TopicJob):
    """Appends each record to `table` unchanged and exactly once, even with duplicate or late delivery."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        envelope_schema: StructType = RECORDS_SCHEMA,
    ) -> None:
        super().__init__(spark, location)
        self.table = Table.create(spark, f"{location}/records", envelope_schema)

    def process(self, rows: DataFrame, batch: Batch) -> int:
        return self.table.append(deduplicate_records(rows), batch)
