"""Kafka source and sink. Requires Spark's `spark-sql-kafka-0-10` package."""

import json
from contextlib import AbstractContextManager, closing
from dataclasses import dataclass, field, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count, lit, struct, when
from pyspark.sql.types import StructType

from topictables.plans.workspace import cached
from topictables.schemas import RECORDS_SCHEMA
from topictables.settings import FlushPolicy
from topictables.tables.table import Batch

Offsets = dict[str, dict[int, int]]

CONNECTOR = "kafka"

# The connector's sentinel value for the earliest retained offset.
_EARLIEST_OFFSET = -2

# Sends are acknowledged by all replicas, idempotent on retry, batched and compressed.
PRODUCER_SETTINGS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "65536",
}


@dataclass(frozen=True)
class KafkaSource:
    """Reads the subscribed Kafka topics, or all non-internal topics by default.

    New partitions are discovered automatically. `extra` passes additional reader options, such as
    credentials or `minPartitions`.
    """

    spark: SparkSession
    servers: str
    topics: tuple[str, ...] = ()
    schema: StructType = RECORDS_SCHEMA
    extra: dict[str, str] = field(default_factory=dict)
    in_order: ClassVar[bool] = True

    def subscribe(self, *topics: str) -> Self:
        """Return a copy of this source restricted to `topics`, matched by exact name."""
        return replace(self, topics=topics)

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        """Read from the `start` offsets (inclusive) to the `end` offsets (exclusive), per topic and partition."""
        return self.envelope(
            self.spark.read.format(CONNECTOR)
            .options(**self.range_options(start, end))
            .load()
        )

    def stream(self, flush: FlushPolicy) -> DataFrame:
        return self.envelope(
            self.spark.readStream.format(CONNECTOR)
            .options(**self.stream_options(flush))
            .load()
        )

    def read_from(self, starts: DataFrame) -> DataFrame:
        """Read only the topics in `starts`, from their offsets. The connector requires all offsets in one option."""
        requested = {
            (row.topic, row.kafka_partition): row.start_offset
            for row in starts.collect()
        }
        offsets = {
            topic: {
                partition: requested.get((topic, partition)) or _EARLIEST_OFFSET
                for partition in range(n_partitions)
            }
            for topic, n_partitions in sorted(
                self.partition_counts({topic for topic, _ in requested}).items()
            )
        }
        return (
            self.subscribe(*offsets).read(offsets)
            if offsets
            else self.spark.createDataFrame([], self.schema)
        )

    def unknown(self, topics: DataFrame) -> DataFrame:
        existing_topics = self.partition_counts({row.topic for row in topics.collect()})
        return topics.filter(~col("topic").isin(list(existing_topics)))

    def partition_counts(self, topics: set[str]) -> dict[str, int]:
        """Return partition counts for the `topics` that exist, using the connector's bundled admin client."""
        settings = {
            key[len("kafka.") :]: value
            for key, value in self._options().items()
            if key.startswith("kafka.")
        }
        with closing(
            getattr(
                self.spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
            ).create(settings)
        ) as admin:
            existing_topics = [
                topic for topic in admin.listTopics().names().get() if topic in topics
            ]
            descriptions = admin.describeTopics(existing_topics).allTopicNames().get()
            return {
                topic: descriptions[topic].partitions().size()
                for topic in existing_topics
            }

    def holding(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache the batch, since every read would otherwise fetch full records from the broker again."""
        return cached(batch)

    def range_options(
        self, start: Offsets | None, end: Offsets | None
    ) -> dict[str, str]:
        """Return reader options for a bounded scan."""
        return self._options(
            startingOffsets=json.dumps(start) if start else "earliest",
            endingOffsets=json.dumps(end) if end else "latest",
        )

    def stream_options(self, flush: FlushPolicy) -> dict[str, str]:
        """Return reader options that wait for the row or time threshold, then read all available records."""
        return self._options(
            startingOffsets="earliest",
            minOffsetsPerTrigger=str(flush.rows),
            maxTriggerDelay=f"{flush.millis}ms",
        )

    def envelope(self, kafka_df: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the library's record schema."""
        return kafka_df.select(
            "topic",
            col("partition").alias("kafka_partition"),
            col("offset").alias("kafka_offset"),
            col("timestamp").alias("record_ts"),
            col("key").cast("string").alias("record_key"),
            col("value")
            .cast(self.schema["record_value"].dataType)
            .alias("record_value"),
        )

    def _options(self, **overrides: str) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(self.topics)}
            if self.topics
            else {"subscribePattern": "[^_].*"}
        )
        base_options = {
            "kafka.bootstrap.servers": self.servers,
            "failOnDataLoss": "true",
            # Lets multiple tasks read one hot partition; it does not limit the batch size.
            "maxRecordsPerPartition": "1000000",
        }
        return base_options | subscription | overrides | self.extra


@dataclass(frozen=True)
class KafkaSink:
    """Publishes messages to Kafka topics, partitioned by message key.

    Spark's connector is not transactional, so a retried batch is sent again. The `order` columns
    are sent as headers, which consumers can use to deduplicate.
    """

    servers: str
    extra: dict[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, order: list[str], batch: Batch) -> int:
        observation = Observation()
        rows = self.producer_rows(messages, order).observe(
            observation, count("*").alias("n")
        )
        rows.write.format(CONNECTOR).options(**self.options()).mode("append").save()
        return observation.get["n"]

    def options(self) -> dict[str, str]:
        """Return the Kafka writer options."""
        return (
            {"kafka.bootstrap.servers": self.servers} | PRODUCER_SETTINGS | self.extra
        )

    @staticmethod
    def producer_rows(messages: DataFrame, order: list[str]) -> DataFrame:
        """Repartition and sort messages, and map them to the connector's columns.

        Kafka preserves order only within one producer, so messages that share a key and all but the
        last `order` column are routed to the same task. Messages with a null key need no ordering
        and are distributed across tasks.
        """
        *group_cols, position_col = order
        null_key_salt = when(col("record_key").isNull(), col(position_col))
        headers = [
            struct(
                lit(name).alias("key"),
                col(name).cast("string").cast("binary").alias("value"),
            )
            for name in order
        ]
        return (
            messages.repartition("topic", "record_key", *group_cols, null_key_salt)
            .sortWithinPartitions(*order)
            .select(
                "topic",
                col("record_key").alias("key"),
                col("record_value").alias("value"),
                array(*headers).alias("headers"),
            )
        )
