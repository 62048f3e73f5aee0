"""Parquet files as batch and streaming sources."""

import math
import uuid
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from topictables.plans.joins import Lookup, min_max_metrics, within_bounds
from topictables.schemas import RECORDS_SCHEMA
from topictables.settings import PARQUET_OPTIONS, FlushPolicy
from topictables.sources.files import HadoopFileSystem

# By default, a file stream silently skips new files whose modification time is more than a week old.
_MAX_FILE_AGE = "36500d"

# Push down offset filters only for the partitions with the most to skip; a larger predicate costs more than it saves.
_MAX_PUSHDOWN_PARTITIONS = 32


class Source(Protocol):
    """A data source that supports both batch and streaming reads."""

    def read(self) -> DataFrame:
        """Read all currently available rows."""

    def stream(self, flush: FlushPolicy) -> DataFrame:
        """Stream all existing and future rows, starting from the earliest."""

    def holding(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return a context in which the micro-batch is cheap to read repeatedly."""


class TopicSource(Source, Protocol):
    """A source of topic records. `in_order` is true if no record ever arrives below an offset already seen."""

    in_order: bool

    def subscribe(self, *topics: str) -> Self:
        """Return a copy of this source restricted to `topics`, matched by exact name."""

    def read_from(self, starts: DataFrame) -> DataFrame:
        """Read each `topic` from the `start_offset` of each `kafka_partition`. May return additional records."""

    def unknown(self, topics: DataFrame) -> DataFrame:
        """Return the rows whose `topic` does not exist in the source."""


@dataclass(frozen=True)
class ParquetSource:
    """Reads a Parquet file or a landing directory of Parquet files.

    Each file is a batch already flushed by its producer, so a stream reads it on the next poll without
    waiting for either flush threshold. Batch size is unlimited unless `files_per_batch` is set.
    """

    spark: SparkSession
    path: str
    schema: StructType
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return self._shaped(self.spark.read.schema(self.schema).parquet(self.path))

    def stream(self, flush: FlushPolicy) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._shaped(reader.parquet(self._stream_path()))

    def holding(self, batch: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return a no-op context, since rereading compressed Parquet is cheaper than caching it."""
        return nullcontext(batch)

    def _shaped(self, rows: DataFrame) -> DataFrame:
        return rows

    def _stream_path(self) -> str:
        """Return the path to stream, as a glob for a single file because file streams need a directory or glob."""
        return (
            self._as_pattern()
            if HadoopFileSystem(self.spark, self.path).is_file(self.path)
            else self.path
        )

    def _as_pattern(self) -> str:
        parent, _, name = (
            HadoopFileSystem(self.spark, self.path).qualified(self.path).rpartition("/")
        )
        return f"{parent}/{{{name}}}"


@dataclass(frozen=True)
class TopicFolder(ParquetSource):
    """Reads topic records from Parquet files. Records may be out of order or duplicated.

    Setting `in_order` declares that files arrive in offset order, so a catch-up can skip records below its
    saved offsets. A topic without records is treated as unknown, or as empty if `has_every_topic` is set.
    """

    schema: StructType = RECORDS_SCHEMA
    topics: tuple[str, ...] = ()
    in_order: bool = False
    has_every_topic: bool = False

    def subscribe(self, *topics: str) -> Self:
        return replace(self, topics=topics)

    def read_from(self, starts: DataFrame) -> DataFrame:
        top_offsets = (
            starts.filter("start_offset > 0")
            .orderBy(desc("start_offset"))
            .take(_MAX_PUSHDOWN_PARTITIONS)
        )
        offset_filters = (
            (col("topic") != start.topic)
            | expr(
                f"kafka_partition != {start.kafka_partition} OR kafka_offset >= {start.start_offset}"
            )
            for start in top_offsets
        )
        return self.read().filter(reduce(and_, offset_filters, lit(True)))

    def unknown(self, topics: DataFrame) -> DataFrame:
        if self.has_every_topic:
            return topics.limit(0)
        lookup = Lookup(topics, **min_max_metrics("topic"))
        existing_topics = (
            self.read()
            .filter(within_bounds(lookup.measured, "topic"))
            .select("topic")
            .distinct()
        )
        return lookup.rows.join(existing_topics, "topic", "left_anti")

    def in_batches(self, min_batches: int, scratch_dir: str) -> Self:
        """Return a source that streams the same records in at least `min_batches` batches, given enough records.

        Streams read whole files, so a backlog with too few files is first split into smaller ones under `scratch_dir`.
        """
        if min_batches <= 1:
            return self
        # Using a glob lets the backlog share a checkpoint with the files split by an earlier run.
        source = replace(self, path=self._as_pattern())
        n_files = self._count_files(self.path)
        if n_files < min_batches:
            records = self.read()
            split_dir = f"{scratch_dir}/{uuid.uuid4().hex}"
            rows_per_file = max(records.count() // min_batches, 1)
            records.write.options(
                maxRecordsPerFile=rows_per_file, **PARQUET_OPTIONS
            ).parquet(split_dir)
            source = replace(self, path=f"{scratch_dir}/*")
            n_files = self._count_files(split_dir)
        target_files_per_batch = math.ceil(n_files / min_batches)
        max_files_per_batch = (n_files - 1) // (min_batches - 1)
        return replace(
            source,
            files_per_batch=max(1, min(target_files_per_batch, max_files_per_batch)),
        )

    def _count_files(self, path: str) -> int:
        return self.spark.read.format("binaryFile").load(path).count()

    def _shaped(self, rows: DataFrame) -> DataFrame:
        return rows.filter(col("topic").isin(*self.topics)) if self.topics else rows
