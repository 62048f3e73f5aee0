"""Placed-order forwarding, and an application that fans one stream out to multiple consumers."""

from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from topictables.operators.decoding import decode_orders, drop_accepted_payloads
from topictables.operators.messages import (
    PLACED_TOPIC,
    REVENUE_TOPIC,
    SOURCE_ORDER,
    build_placed_messages,
)
from topictables.plans.copies import deduplicate_records
from topictables.plans.workspace import cached, inherit_spark_thread_context
from topictables.sources.outputs import Output
from topictables.streaming.job import TopicJob
from topictables.streaming.revenue import TumblingRevenue
from topictables.tables.table import Batch


class Branch(Protocol):
    """A consumer of decoded records."""

    def handle(self, decoded: DataFrame, batch: Batch) -> int:
        """Write one batch's results, using `batch` as the idempotency key. Returns the number of rows written."""


class BranchFailedError(RuntimeError):
    """Raised when an application branch fails to process a batch."""


class PlacedOrderForwarder(TopicJob):
    """Publishes newly placed orders to a dedicated topic."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        output: Output,
        topic: str = PLACED_TOPIC,
    ) -> None:
        super().__init__(spark, location)
        self.output = output
        self.topic = topic

    def process(self, rows: DataFrame, batch: Batch) -> int:
        return self.handle(decode_orders(rows), batch)

    def handle(self, decoded: DataFrame, batch: Batch) -> int:
        """Publish the placed orders from a batch of decoded records."""
        return self.output.publish(
            build_placed_messages(decoded, self.topic), SOURCE_ORDER, batch
        )


class Application(TopicJob):
    """Reads and decodes each batch once for all branches, which share a lifecycle and run concurrently.

    A failing branch stops the stream with an error that names it. After a restart, branches that
    already committed the batch skip it and the others retry it.
    """

    def __init__(
        self, spark: SparkSession, location: str, branches: dict[str, Branch]
    ) -> None:
        super().__init__(spark, location)
        self.branches = branches

    def process(self, rows: DataFrame, batch: Batch) -> int:
        with cached(
            deduplicate_records(drop_accepted_payloads(decode_orders(rows)))
        ) as decoded, ThreadPoolExecutor() as pool:

            def run_branch(name: str) -> int:
                try:
                    return self.branches[name].handle(decoded, batch)
                except Exception as error:
                    raise BranchFailedError(
                        f"branch {name} failed in batch {batch.number}: {error}"
                    ) from error

            return sum(
                pool.map(
                    inherit_spark_thread_context(rows.sparkSession, run_branch),
                    self.branches,
                )
            )


def build_metrics_application(
    spark: SparkSession, location: str, placed_sink: Output, revenue_sink: Output
) -> Application:
    """Build the application that forwards placed orders and publishes revenue per one-minute window."""
    branches = {
        PLACED_TOPIC: PlacedOrderForwarder(spark, f"{location}/placed", placed_sink),
        REVENUE_TOPIC: TumblingRevenue(spark, f"{location}/revenue", revenue_sink),
    }
    return Application(spark, location, branches)
