"""Write registered topics to their tables. Shared by the streaming, sync and stop workflows."""

import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from topictables.operators.decoding import (
    Mode,
    decode_orders,
    is_rejected,
    select_with_rejected_payloads,
)
from topictables.operators.offsets import get_committed_offsets
from topictables.plans.copies import deduplicate_records
from topictables.plans.joins import Lookup, min_max_metrics, within_bounds
from topictables.schemas import (
    CONSUMER_PARTITION_KEY,
    INT,
    LONG,
    MULTI_TOPIC_ORDERS_SCHEMA,
    ORDER_COLUMNS,
    PARTITION_KEY,
    POSITION_KEY,
    RECORDS_SCHEMA,
    STRING,
    TIMESTAMP,
    required_fields,
)
from topictables.sources.folders import TopicSource
from topictables.streaming.ledger import OffsetLedger
from topictables.tables.commits import CommitConflict
from topictables.tables.destinations import REGISTERED_TABLES_NAME, TableSink
from topictables.tables.family import TableFamily
from topictables.tables.flush_log import FlushLog
from topictables.tables.partitioned import HashPartitioner, PartitionedTable
from topictables.tables.table import Batch, DivertRule, Table
from topictables.tables.warehouse import Warehouse

# If more topics than this fail, assume an outage rather than a problem with individual registrations.
MAX_FAILED_TOPICS = 16

_COUNT_COLUMNS = ["n_drained", "n_rejected"]
_OFFSETS_SCHEMA = StructType(
    required_fields(table_id=STRING, topic=STRING, kafka_partition=INT)
    + required_fields(
        first_offset=LONG, saved_offset=LONG, n_drained=LONG, n_rejected=LONG
    )
)
_ROW_FIELDS = (
    required_fields(table_id=STRING)
    + MULTI_TOPIC_ORDERS_SCHEMA.fields
    + required_fields(record_ts=TIMESTAMP)
)
_QUARANTINE_SCHEMA = StructType(
    RECORDS_SCHEMA.fields
    + required_fields(reason=STRING, table_id=STRING, table_name=STRING)
)
_WRITER = "catch-up"


class CatchUp:
    """Append missing topic records to every registered table in a single pass.

    A ledger tracks the records written to each table, so records can arrive in any order and through
    any ingestion path. `offsets` stores each registration's offsets and row counts. It is initialized
    once from the `commits` of previous workers; records below those offsets are never written. Only
    one process at a time may write to a warehouse's registered tables.

    If a topic is registered twice for the same table, a record pending for both is written under the
    lower `table_id`. With `once_per="table_id"`, each writes its own copy, as separate workers would.

    Rows are written first, then the offsets and ledger are updated from the written rows. If a run is
    interrupted, the next run recovers that state before processing new records.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: TopicSource,
        commits: DataFrame | None = None,
        mode: Mode = Mode.STRICT,
        once_per: str = "table_name",
    ) -> None:
        spark = warehouse.spark
        location = f"{warehouse.family_location}/catch-up"
        self.source = source
        self.mode = mode
        self.once_per = once_per
        self.tables: TableSink = (
            warehouse.catalog.create(
                REGISTERED_TABLES_NAME,
                StructType(required_fields(table_name=STRING) + _ROW_FIELDS),
            )
            if warehouse.catalog
            else TableFamily.create(
                spark, warehouse.family_location, StructType(_ROW_FIELDS)
            )
        )
        self.quarantine = Table.create(
            spark, f"{location}/quarantine", _QUARANTINE_SCHEMA
        )
        self.offsets = PartitionedTable(
            spark, f"{location}/offsets", _OFFSETS_SCHEMA, HashPartitioner(["table_id"])
        )
        self.flushes = FlushLog(spark, warehouse.family_location)
        self._ledger = OffsetLedger(spark, f"{location}/ledger", per=["table_name"])
        self._may_be_interrupted = True
        if commits is not None:
            initial_offsets = get_committed_offsets(commits).withColumns(
                dict.fromkeys(_COUNT_COLUMNS, lit(0))
            )
            self.offsets.merge(
                initial_offsets.withColumn("first_offset", col("saved_offset")),
                _merged,
                Batch("commits", 0),
            )

    def run(
        self, registrations: DataFrame, records: DataFrame | None = None
    ) -> tuple[int, DataFrame]:
        """Write `records`, or all pending source records if omitted. Return the row count and the appended rows."""
        if self._may_be_interrupted:
            self._recover()
        self._may_be_interrupted = True
        batch = self._next_batch()
        pending_df = self._ledger.unseen(self.pending(registrations, records))
        decoded_df = select_with_rejected_payloads(
            decode_orders(pending_df, self.mode),
            "table_id",
            "table_name",
            *ORDER_COLUMNS,
        )
        decoded_df = deduplicate_records(
            decoded_df, per=[self.once_per], lowest="table_id"
        )
        start_time = time.monotonic()
        n_rows = self.tables.append(
            decoded_df, batch, DivertRule(is_rejected(), self.quarantine)
        )
        appended_df = self.tables.added_by(batch)
        if not n_rows and not appended_df.isEmpty():
            raise CommitConflict("another process is writing the registered tables")
        summary_df = self._account_for(batch, is_complete=True)
        if n_rows:
            self.flushes.record(
                summary_df.filter("n_drained > 0"),
                batch,
                start_time,
                counted_in="n_drained",
            )
        self._may_be_interrupted = False
        return n_rows, appended_df

    def run_apart(
        self, registrations: DataFrame, records: DataFrame | None = None
    ) -> tuple[int, dict[str, str]]:
        """Like `run`, but bisect the registrations to isolate and skip topics that cause Spark errors.

        Return the number of appended rows and the error message for each failed topic.
        """
        n_rows = 0
        errors_by_topic = {}
        stack = [registrations]
        while stack:
            subset_df = stack.pop()
            try:
                n_rows += self.run(subset_df, records)[0]
            except (Py4JJavaError, PySparkException) as error:
                topic_hashes = subset_df.select(
                    "topic", xxhash64("topic").alias("hash")
                ).distinct()
                topic, min_hash, max_hash = topic_hashes.agg(
                    F.min("topic"), F.min("hash"), F.max("hash")
                ).first()
                if topic is None or len(errors_by_topic) == MAX_FAILED_TOPICS:
                    raise
                if min_hash == max_hash:
                    errors_by_topic[topic] = str(error).partition("\n\tat ")[0].strip()
                else:
                    in_lower_half = xxhash64("topic") <= (min_hash + max_hash) // 2
                    stack += [
                        subset_df.filter(in_lower_half),
                        subset_df.filter(~in_lower_half),
                    ]
        return n_rows, errors_by_topic

    def pending(
        self, registrations: DataFrame, records: DataFrame | None = None
    ) -> DataFrame:
        """Return the records each registration may still need to write, with its `table_id` and `table_name`."""
        offset_entry = struct("kafka_partition", struct("first_offset", "saved_offset"))
        offsets_by_partition = map_from_entries(collect_list(offset_entry))
        saved_offsets = (
            self.offsets.read()
            .groupBy("table_id", "topic")
            .agg(offsets_by_partition.alias("positions"))
        )
        consumers = registrations.select("table_id", "topic", "table_name").join(
            saved_offsets, ["table_id", "topic"], "left"
        )
        consumers = Lookup(consumers, **min_max_metrics("topic"))
        offset_field = (
            "saved_offset"
            if records is None and self.source.in_order
            else "first_offset"
        )
        if records is None:
            records = self.source.read_from(_starts(consumers.rows, offset_field))
        routed_df = consumers.join(
            records.filter(within_bounds(consumers.measured, "topic")), ["topic"]
        )
        start_offset = try_element_at("positions", "kafka_partition")[offset_field]
        return routed_df.filter(col("kafka_offset") >= zeroifnull(start_offset)).drop(
            "positions"
        )

    def version(self) -> int:
        """Return the offsets table's snapshot ID, which increases whenever records are written."""
        return self.offsets.current().snapshot_id

    def counts_since(self, version: int) -> DataFrame:
        """Return each registration's `n_drained` and `n_rejected` counts since `version`."""
        negated_baseline = self.offsets.read(as_of=version).withColumns(
            {name: -col(name) for name in _COUNT_COLUMNS}
        )
        return (
            self.offsets.read()
            .union(negated_baseline)
            .groupBy("table_id")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )

    def _recover(self) -> None:
        """Complete the offset, ledger and flush log updates for the last written batch."""
        start_time = time.monotonic()
        self._account_for(self._next_batch(), is_complete=False)
        last_batch = Batch(_WRITER, self._next_batch().number - 1)
        if last_batch.number >= 0:
            self.flushes.record(
                self.tables.added_by(last_batch), last_batch, start_time
            )

    def _next_batch(self) -> Batch:
        return Batch(_WRITER, self._ledger.table.current().snapshot_id)

    def _account_for(self, batch: Batch, is_complete: bool) -> DataFrame | None:
        """Update the offsets and ledger in one pass over a batch's written rows. Return the batch summary, if any."""
        columns = ["table_id", "table_name", *POSITION_KEY, "record_ts"]
        appended_df = self.tables.added_by(batch).selectExpr(
            *columns, "1L AS n_drained", "0L AS n_rejected"
        )
        written_df = appended_df.union(
            self.quarantine.added_by(batch).selectExpr(*columns, "0L", "1L")
        )
        if not is_complete and written_df.isEmpty():
            return None
        # An interrupted batch may be missing records, so do not advance the saved offsets.
        saved_offset = col("next_offset") if is_complete else lit(0)
        with self._ledger.marking(
            written_df,
            batch,
            "table_id",
            **{name: F.sum(name) for name in _COUNT_COLUMNS},
        ) as summary_df:
            offset_updates = summary_df.withColumns(
                {"first_offset": lit(0), "saved_offset": saved_offset}
            )
            self.offsets.merge(_merged(offset_updates), _merged, batch)
        return summary_df


def _starts(consumers: DataFrame, offset_field: str) -> DataFrame:
    """Return every topic, with the minimum `offset_field` for each partition where all its consumers have an offset."""
    partition_offsets = consumers.select(
        "topic", explode("positions").alias("kafka_partition", "value")
    )
    min_offsets = partition_offsets.groupBy(*PARTITION_KEY).agg(
        F.min(f"value.{offset_field}").alias("start_offset"), count("*").alias("count")
    )
    return (
        consumers.groupBy("topic")
        .count()
        .join(min_offsets, ["topic", "count"], "left")
        .drop("count")
    )


def _merged(offsets: DataFrame) -> DataFrame:
    max_offsets = (
        F.max(name).cast("long").alias(name)
        for name in ("first_offset", "saved_offset")
    )
    return offsets.groupBy(*CONSUMER_PARTITION_KEY).agg(
        *max_offsets, *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
