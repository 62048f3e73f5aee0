"""Base classes for streaming jobs: startup, draining and exactly-once batch processing.

Spark logs a batch's input range, calls the job, and only then commits the batch. After a crash it
replays the same batch with the same batch number. Each table skips batch numbers it has already
committed, so a job that writes multiple tables only completes the missing writes.
"""

import json
import uuid
from abc import ABC, abstractmethod
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topictables.settings import DEFAULT_FLUSH_POLICY, FlushPolicy
from topictables.sources.files import HadoopFileSystem
from topictables.sources.folders import Source
from topictables.streaming.ledger import OffsetLedger
from topictables.streaming.progress import ProgressLog
from topictables.tables.table import Batch


class ForeignCheckpoint(ValueError):
    """Raised when a checkpoint does not match a job's tables or settings."""


class StreamJob(ABC):
    """A streaming job whose tables are stored under `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    @abstractmethod
    def process(self, rows: DataFrame, batch: Batch) -> int:
        """Write one batch's results, using `batch` as the idempotency key. Returns the number of rows written."""

    def start(
        self,
        source: Source,
        checkpoint: str | None = None,
        *,
        flush: FlushPolicy = DEFAULT_FLUSH_POLICY,
        progress: ProgressLog | None = None,
        until_drained: bool = False,
    ) -> StreamingQuery:
        """Start the query or resume from `checkpoint`. With `until_drained`, stop after the available input."""
        checkpoint = checkpoint or f"{self.location}/checkpoint"
        writer_id = self._pair_with(checkpoint)

        def on_batch(rows: DataFrame, batch_id: int) -> None:
            with source.holding(rows):
                if progress:
                    progress.run(self.run_batch, rows, Batch(writer_id, batch_id))
                else:
                    self.run_batch(rows, Batch(writer_id, batch_id))

        stream = (
            self.read(source, flush)
            .writeStream.outputMode("update")
            .foreachBatch(on_batch)
        )
        if until_drained:
            stream = stream.trigger(availableNow=True)
        else:
            stream = stream.trigger(processingTime=f"{flush.poll_millis} milliseconds")
        return stream.option("checkpointLocation", checkpoint).start()

    def drain(
        self,
        source: Source,
        checkpoint: str | None = None,
        progress: ProgressLog | None = None,
    ) -> Self:
        """Process all currently available input, then stop. Raises if a batch fails."""
        self.wait_for(
            self.start(source, checkpoint, progress=progress, until_drained=True)
        )
        return self

    def wait_for(self, query: StreamingQuery) -> None:
        """Block until the query terminates. Raises if a batch fails."""
        query.awaitTermination()

    def read(self, source: Source, flush: FlushPolicy) -> DataFrame:
        """Return the job's input stream."""
        return source.stream(flush)

    def run_batch(self, rows: DataFrame, batch: Batch) -> int:
        """Process one micro-batch."""
        return self.process(rows, batch)

    def settings(self) -> dict[str, object]:
        """Return the parameters that must stay fixed for the lifetime of the job's state."""
        return {}

    def _pair_with(self, checkpoint: str) -> str:
        """Bind the checkpoint to the job's tables and return their shared writer ID.

        Reusing a checkpoint with other tables would skip input, and using a new checkpoint with these
        tables could double-count a partially committed batch.
        """
        checkpoint_fs = HadoopFileSystem(self.spark, checkpoint)
        table_fs = HadoopFileSystem(self.spark, self.location)
        checkpoint_marker = f"{checkpoint}/job.json"
        table_marker = f"{self.location}/checkpoint.json"
        job_config = {"location": table_fs.qualified(self.location)} | self.settings()
        if not checkpoint_fs.exists(checkpoint_marker):
            if table_fs.exists(table_marker):
                raise ForeignCheckpoint(
                    f"{self.location} was written with another checkpoint than {checkpoint}"
                )
            checkpoint_fs.create_text(
                checkpoint_marker,
                json.dumps({"job": job_config, "writer": uuid.uuid4().hex}),
            )
        marker_json = checkpoint_fs.read_text(checkpoint_marker)
        if json.loads(marker_json)["job"] != job_config:
            raise ForeignCheckpoint(
                f"{checkpoint} belongs to {json.loads(marker_json)['job']}, not to {job_config}"
            )
        if not table_fs.exists(table_marker) and not checkpoint_fs.exists(
            f"{checkpoint}/offsets"
        ):
            table_fs.create_text(table_marker, marker_json)
        elif (
            not table_fs.exists(table_marker)
            or table_fs.read_text(table_marker) != marker_json
        ):
            raise ForeignCheckpoint(
                f"{checkpoint} belongs to tables that are no longer at {self.location}"
            )
        return json.loads(marker_json)["writer"]


class TopicJob(StreamJob):
    """A streaming job over topic records. Records delivered in earlier batches are dropped before `process`."""

    @cached_property
    def ledger(self) -> OffsetLedger:
        """The ledger of processed offsets, committed after each batch's results are written."""
        return OffsetLedger(self.spark, f"{self.location}/offsets")

    def run_batch(self, rows: DataFrame, batch: Batch) -> int:
        with self.ledger.handling(rows, batch) as new_records:
            return self.process(new_records, batch)
