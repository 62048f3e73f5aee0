"""The service's main loop: a single stream for all registered topics, which can be added or removed at runtime."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from topictables.sources.folders import Source
from topictables.streaming.job import StreamJob
from topictables.tables.table import Batch
from topictables.workflows.catch_up import CatchUp
from topictables.workflows.registry import Registry, is_active_or_awaiting_topic

RECONCILE_INTERVAL_SECONDS = 10

_REGISTRATION_KEY = ["table_id", "topic"]


class RegistryFollower(StreamJob):
    """Appends each batch to the tables of the tracked registrations, regardless of record arrival order.

    The registry is reconciled before the stream starts, every `settle_seconds` during `wait_for`, and when the
    stream ends, even if no records arrive. Reconciliation backfills new registrations from the retained records
    and adds them to the stream, drains stopping registrations, and updates counters. A registration whose
    records cannot be read or written moves to `error` without affecting the others.
    """

    def __init__(
        self,
        registry: Registry,
        catch_up: CatchUp,
        settle_seconds: float = RECONCILE_INTERVAL_SECONDS,
    ) -> None:
        super().__init__(
            registry.warehouse.spark, f"{registry.warehouse.family_location}/follower"
        )
        self.registry = registry
        self.catch_up = catch_up
        self.settle_seconds = settle_seconds
        self._turn = Lock()

    def start(
        self, source: Source, checkpoint: str | None = None, **options: object
    ) -> StreamingQuery:
        self.settle()
        return super().start(source, checkpoint, **options)

    def wait_for(self, query: StreamingQuery) -> None:
        try:
            while not query.awaitTermination(self.settle_seconds):
                self.settle()
        finally:
            query.stop()
        self.settle()

    def process(self, rows: DataFrame, batch: Batch) -> int:
        with self._turn:
            tracked = (
                self.registry.read()
                .filter(is_active_or_awaiting_topic())
                .join(self._admitted(), _REGISTRATION_KEY, "left_semi")
            )
            n_rows, failures = self.catch_up.run_apart(tracked, rows)
            self.registry.record_failures(tracked, failures)
            return n_rows

    def settle(self) -> None:
        """Reconcile pending starts and stops and update the counters. No-op if nothing has changed."""
        with self._turn:
            snapshot = self.registry.table.current()
            is_unchanged = (
                snapshot.properties.get("followed_version") == snapshot.snapshot_id - 1
            )
            if (
                is_unchanged
                and snapshot.properties["counted_through"] == self.catch_up.version()
            ):
                return
            entries = self.registry.table.read(snapshot.snapshot_id)
            stopping = entries.filter(col("status") == "stopping")
            active = entries.filter(is_active_or_awaiting_topic())
            new_registrations = active.join(
                self._admitted(), _REGISTRATION_KEY, "left_anti"
            )
            to_backfill = new_registrations.unionByName(stopping)
            self.registry.drain(
                self.catch_up,
                active.union(stopping),
                to_backfill,
                followed_version=snapshot.snapshot_id,
            )

    def _admitted(self) -> DataFrame:
        """Return the registrations that have not missed a batch.

        Initially all active registrations qualify, because the first stream starts from the earliest record.
        """
        version = self.registry.table.current().properties.get("followed_version")
        return self.registry.table.read(version).filter(is_active_or_awaiting_topic())
