"""Sinks for publishing keyed messages."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, when, xxhash64

from topictables.tables.table import Batch, Table

DEFAULT_PARTITIONS = 3


class Output(Protocol):
    """A sink for messages with the columns `topic`, `record_key` and `record_value`."""

    def publish(self, messages: DataFrame, order: list[str], batch: Batch) -> int:
        """Publish `messages`, sorted within each key by the `order` columns. Returns the message count."""


def out_partition(partitions: int, *fallback_cols: str) -> Column:
    """Compute a message's partition by hashing its key, or `fallback_cols` if the key is null."""
    key_hash = when(col("record_key").isNotNull(), xxhash64("record_key"))
    return pmod(key_hash.otherwise(xxhash64(*fallback_cols)), partitions).cast("int")


class TableMessageSink:
    """A table-backed sink that emulates output topics. Publishing is idempotent per batch.

    Within a batch, files and their rows are sorted by topic, partition and publish order. Additional
    message columns are preserved.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = DEFAULT_PARTITIONS
    ) -> None:
        if partitions < 1:
            raise ValueError("a topic needs at least one partition")
        self.spark = spark
        self.path = path
        self.partitions = partitions

    def publish(
        self,
        messages: DataFrame,
        order: list[str],
        batch: Batch,
        drop_copies: bool = False,
    ) -> int:
        """Append `messages`. `drop_copies` deduplicates on topic, partition and `order` without an extra shuffle."""
        assigned = messages.withColumn(
            "out_partition", out_partition(self.partitions, *order)
        )
        sort_cols = ["topic", "out_partition", *order]
        table = Table.create(
            self.spark, self.path, assigned.schema.toNullable(), sort_by=sort_cols
        )
        # Range partitioning lets multiple tasks write one hot partition while preserving its order.
        repartitioned = assigned.repartitionByRange(*sort_cols)
        return table.append(
            repartitioned.dropDuplicates(sort_cols) if drop_copies else repartitioned,
            batch,
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return Table(self.spark, self.path).read()
