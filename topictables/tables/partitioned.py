"""Partitioned tables that a stream updates by overwriting the partitions affected by each batch.

Each partition is a directory of plain Parquet holding fully merged rows (copy-on-write), so reads
need no merge and the cost of a batch is independent of the rest of the table.
"""

import time
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from topictables.functions.times import epoch_hour
from topictables.plans.joins import Lookup
from topictables.plans.workspace import inherit_spark_thread_context
from topictables.settings import get_partition_bytes
from topictables.sources.files import StagingDirectory, HadoopFileSystem
from topictables.tables.commits import CommitLog, Snapshot
from topictables.tables.evolution import check_same_columns
from topictables.tables.table import Batch

_PARTITION_COLUMN = "part"
# Approximate ratio of measured row size to size in Parquet.
_COMPRESSION_RATIO = 4
_MAX_HASH_BITS = 32
_FILE_BYTES = 32 * 2**20


@dataclass(frozen=True)
class HourlyPartitioner:
    """Partitions rows by the hour of a timestamp column."""

    column: str

    def partition(self, partition_ids: Collection[int]) -> Column:
        return epoch_hour(self.column)

    def split(self, partition: int, n_parts: int) -> Collection[int]:
        return [partition]


@dataclass(frozen=True)
class HashPartitioner:
    """Buckets rows by hash prefix, extending the prefix by one bit whenever a bucket doubles in size.

    A bucket id is a 1 bit followed by the prefix, so the root bucket is 1 and splits into 2 and 3.
    """

    columns: list[str]

    def partition(self, partition_ids: Collection[int]) -> Column:
        split_buckets = {
            bucket >> shift
            for bucket in partition_ids
            for shift in range(1, bucket.bit_length())
        }
        leaf_id = (
            shiftrightunsigned(xxhash64(*self.columns), 64 - _MAX_HASH_BITS)
            + 2**_MAX_HASH_BITS
        )
        prefixes = [
            shiftright(leaf_id, _MAX_HASH_BITS - bits)
            for bits in range(max(partition_ids, default=1).bit_length())
        ]
        return coalesce(
            *(when(~prefix.isin(split_buckets), prefix) for prefix in prefixes)
        )

    def split(self, partition: int, n_parts: int) -> Collection[int]:
        extra_bits = min(
            (n_parts - 1).bit_length(), _MAX_HASH_BITS + 1 - partition.bit_length()
        )
        return range(partition << extra_bits, (partition + 1) << extra_bits)


class PartitionedTable:
    """A single-writer partitioned table at `path`, created if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioner: HourlyPartitioner | HashPartitioner,
    ) -> None:
        self.spark = spark
        self.schema = schema.toNullable()
        self._layout = partitioner
        self._files = HadoopFileSystem(spark, path)
        self._path = self._files.qualified(path)
        self._log = CommitLog(self._files, f"{self._path}/commits")
        if latest_snapshot := self._log.newest():
            check_same_columns(latest_snapshot.schema, self.schema)
        else:
            self._log.add(Snapshot(0, "create", time.time(), self.schema.json()))

    def current(self) -> Snapshot:
        """Return the latest snapshot."""
        return self._log.newest()

    def has(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return self.current().has(batch.writer, batch.number)

    def read(
        self, partitions: Collection[int] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), optionally as of a snapshot id."""
        folders = (self.current() if as_of is None else self._log.get(as_of)).partitions
        selected_partitions = (
            folders if partitions is None else folders.keys() & map(str, partitions)
        )
        return self._scan([folders[partition] for partition in selected_partitions])

    def written_by(self, batch: Batch) -> DataFrame:
        """Read the partitions written by a writer's latest batch."""
        batch_number, folder = self.current().batches.get(batch.writer, (None, None))
        return self._scan([folder] if batch_number == batch.number else [])

    def stage(self, changes_df: DataFrame, **metrics: Column) -> Lookup:
        """Materialize a batch's changes and collect the affected partition ids as the `partitions` metric."""
        return Lookup(
            changes_df,
            partitions=collect_set(self._layout.partition(self._existing())),
            **metrics,
        )

    def touched_by(self, staged: Lookup) -> DataFrame:
        """Read the existing rows of the partitions affected by the staged changes."""
        return self.read(staged.measured["partitions"] or [])

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: Batch,
    ) -> int:
        """Merge `changes_df` into the affected partitions using `merge_fn` and return the number of changes."""
        if self.has(batch):
            return 0
        staged = self.stage(changes_df, n_rows=count("*"))
        self.replace(
            staged, merge_fn(self.touched_by(staged).unionByName(staged.rows)), batch
        )
        return staged.measured["n_rows"] or 0

    def replace(
        self, staged: Lookup, rows: DataFrame, batch: Batch, **properties: int
    ) -> None:
        """Atomically overwrite the affected partitions with `rows`. Retrying a committed batch is a no-op."""
        with self.replacing(staged, rows, batch, **properties):
            pass

    @contextmanager
    def replacing(
        self, staged: Lookup, rows: DataFrame, batch: Batch, **properties: int
    ) -> Iterator[None]:
        """Like `replace`, but write concurrently with the `with` block and commit only if it succeeds."""
        base = self.current()
        affected_partitions = set(staged.measured["partitions"] or [])
        if self.has(batch) or not (affected_partitions or properties):
            yield
            return
        staging_dir = StagingDirectory(self.spark, f"{self._path}/data")
        with ThreadPoolExecutor(1) as pool:
            write = inherit_spark_thread_context(self.spark, self._write)
            write_future = pool.submit(
                write,
                rows,
                staging_dir,
                affected_partitions,
                staged.measured["n_bytes"] or 0,
            )
            yield
        unchanged_partitions = {
            name: folder
            for name, folder in base.partitions.items()
            if int(name) not in affected_partitions
        }
        changes = {
            "partitions": unchanged_partitions | write_future.result(),
            "batches": base.batches | {batch.writer: (batch.number, staging_dir.path)},
            "properties": base.properties | properties,
        }
        self._log.add(base.followed_by("replace", **changes))

    def _existing(self) -> list[int]:
        return list(map(int, self.current().partitions))

    def _write(
        self,
        rows: DataFrame,
        staging_dir: StagingDirectory,
        affected_partitions: set[int],
        incoming_bytes: int,
    ) -> dict[str, str]:
        """Write the replacements for the affected partitions and return their directories by partition id."""
        folders, target_partitions, max_partition_bytes = (
            self.current().partitions,
            [],
            0,
        )
        for partition in affected_partitions:
            folder = folders.get(str(partition))
            n_bytes = (
                self._files.size(folder) if folder else 0
            ) + incoming_bytes // _COMPRESSION_RATIO // len(affected_partitions)
            splits = self._layout.split(
                partition, n_bytes // get_partition_bytes(self.spark) + 1
            )
            target_partitions += splits
            max_partition_bytes = max(max_partition_bytes, n_bytes // len(splits))
        # Spread large partitions across multiple write tasks.
        n_files = max_partition_bytes // _FILE_BYTES + 1
        n_tasks = min(
            max(len(target_partitions), 1) * n_files,
            self.spark.sparkContext.defaultParallelism,
        )
        output_df = rows.select(*self.schema.names).withColumn(
            _PARTITION_COLUMN, self._layout.partition(target_partitions)
        )
        repartitioned_df = output_df.repartition(
            n_tasks, _PARTITION_COLUMN, pmod(xxhash64(*self.schema.names), lit(n_files))
        )
        repartitioned_df.write.parquet(staging_dir.path, partitionBy=_PARTITION_COLUMN)

        expected_dirs = {
            str(partition): f"{_PARTITION_COLUMN}={partition}"
            for partition in target_partitions
        }
        written_dirs = {
            name
            for name in staging_dir.names_in(staging_dir.path)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }
        if unexpected_dirs := written_dirs - set(expected_dirs.values()):
            raise ValueError(
                f"rows for {self._path} lie outside the touched partitions, in {sorted(unexpected_dirs)}"
            )
        # Keep empty partitions in the mapping, since the buckets must cover the entire key space.
        return {
            partition: f"{staging_dir.path}/{name}" if name in written_dirs else ""
            for partition, name in expected_dirs.items()
        }

    def _scan(self, folders: list[str]) -> DataFrame:
        if any(folders):
            return self.spark.read.schema(self.schema).parquet(
                *filter(None, folders), recursiveFileLookup=True
            )
        return self.spark.createDataFrame([], self.schema).limit(0)
