"""Streaming revenue aggregation per product and window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from topictables.functions.money import MONEY_DECIMAL
from topictables.functions.times import SECONDS_PER_MINUTE
from topictables.operators.decoding import decode_orders
from topictables.operators.messages import build_revenue_messages
from topictables.operators.revenue import (
    PRODUCT_KEY,
    PRODUCT_WINDOW_KEY,
    extract_sales,
    aggregate_revenue_by_window,
)
from topictables.operators.windows import (
    aggregate_hopping_windows,
    is_late,
    with_lateness,
)
from topictables.plans.workspace import cached
from topictables.schemas import (
    DOUBLE,
    INT,
    LONG,
    PARTITION_KEY,
    STRING,
    TIMESTAMP,
    optional_fields,
    required_fields,
)
from topictables.sources.outputs import Output
from topictables.streaming.job import TopicJob
from topictables.tables.partitioned import HourlyPartitioner, PartitionedTable
from topictables.tables.table import Batch, Table

_WINDOW_FIELDS = required_fields(
    topic=STRING, product_id=STRING, window_start=TIMESTAMP, last_batch=LONG
)
_SUM_COLUMN_TYPES = {"n_records": LONG, "revenue": DOUBLE}
_STREAM_TIMES_SCHEMA = StructType(
    required_fields(topic=STRING, kafka_partition=INT, stream_time=TIMESTAMP)
)


class WindowTotals(PartitionedTable):
    """A table of revenue per topic, product and window that can be queried between batches.

    With `to_cents`, it also stores a decimal `exact_revenue` for rounding to cents.
    """

    def __init__(self, spark: SparkSession, path: str, to_cents: bool = False) -> None:
        self._sums = (
            (_SUM_COLUMN_TYPES | {"exact_revenue": MONEY_DECIMAL})
            if to_cents
            else _SUM_COLUMN_TYPES
        )
        super().__init__(
            spark,
            path,
            StructType(_WINDOW_FIELDS + optional_fields(**self._sums)),
            HourlyPartitioner("window_start"),
        )

    def add(self, increments: DataFrame, batch: Batch) -> int:
        """Add a batch's totals to the stored totals, reading only the affected hourly partitions."""
        return self.merge(
            increments.withColumn("last_batch", lit(batch.number).cast(LONG)),
            self._summed,
            batch,
        )

    def changed_by(self, batch: Batch) -> DataFrame:
        """Return the totals updated by the latest batch."""
        return self.written_by(batch).filter(col("last_batch") == batch.number)

    def _summed(self, totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._sums)
        return totals.groupBy(*PRODUCT_WINDOW_KEY).agg(
            F.max("last_batch").alias("last_batch"), *sums
        )


class TumblingRevenue(TopicJob):
    """Aggregates revenue in tumbling windows and publishes each updated window to `output`, if set.

    A record is dropped once its partition's stream time has passed the window end plus the grace period.
    As long as each partition's records arrive in offset order, the totals do not depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        output: Output | None = None,
        window_seconds: int = SECONDS_PER_MINUTE,
        grace_seconds: int = 0,
    ) -> None:
        super().__init__(spark, location)
        self.output = output
        self.window_seconds = window_seconds
        self.grace_seconds = grace_seconds
        self.totals = WindowTotals(spark, f"{location}/totals", to_cents=True)
        self._clocks = Table.create(spark, f"{location}/clocks", _STREAM_TIMES_SCHEMA)

    def settings(self) -> dict[str, object]:
        return {"window_seconds": self.window_seconds}

    def process(self, rows: DataFrame, batch: Batch) -> int:
        return self.handle(decode_orders(rows), batch)

    def handle(self, decoded: DataFrame, batch: Batch) -> int:
        """Aggregate a batch of already decoded records into the window totals."""
        stream_times = self._clocks.read()
        with cached(extract_sales(decoded)) as sales:
            on_time_sales = with_lateness(
                sales, self.window_seconds, stream_times
            ).filter(~is_late(self.grace_seconds))
            n_updated = self.totals.add(
                aggregate_revenue_by_window(on_time_sales, self.window_seconds), batch
            )
            if self.output:
                messages = build_revenue_messages(
                    self.totals.changed_by(batch), batch.number
                )
                self.output.publish(messages, ["batch_no", "window_start_ms"], batch)
            # Advance stream times last, so a retry evaluates lateness against the same values as the first attempt.
            timestamps = stream_times.union(sales.select(*PARTITION_KEY, "record_ts"))
            self._clocks.overwrite(
                timestamps.groupBy(*PARTITION_KEY).agg(
                    F.max("stream_time").alias("stream_time")
                ),
                batch,
            )
        return n_updated


class HoppingRevenue(TopicJob):
    """Aggregates revenue in overlapping (hopping) windows. Late records always update their windows."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        window_seconds: int = 5 * SECONDS_PER_MINUTE,
        hop_seconds: int = SECONDS_PER_MINUTE,
    ) -> None:
        super().__init__(spark, location)
        self.window_seconds = window_seconds
        self.hop_seconds = hop_seconds
        self.totals = WindowTotals(spark, f"{location}/totals")

    def settings(self) -> dict[str, object]:
        return {"window_seconds": self.window_seconds, "hop_seconds": self.hop_seconds}

    def process(self, rows: DataFrame, batch: Batch) -> int:
        panes = aggregate_revenue_by_window(
            extract_sales(decode_orders(rows)), self.hop_seconds
        )
        return self.totals.add(
            aggregate_hopping_windows(
                panes,
                self.window_seconds,
                self.hop_seconds,
                PRODUCT_KEY,
                list(_SUM_COLUMN_TYPES),
            ),
            batch,
        )
