"""Row counts and durations of ingestion flushes, independent of where the data is stored."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from topictables.schemas import DOUBLE, LONG, STRING, required_fields
from topictables.tables.table import Batch, Table

FLUSH_LOG_SCHEMA = StructType(
    required_fields(table_name=STRING, added_records=LONG, flush_seconds=DOUBLE)
)


class FlushLog:
    """A log with one row for each table a batch wrote to, stored alongside the tables at `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = Table(spark, f"{location}/flushes")

    def record(
        self,
        batch_df: DataFrame,
        batch: Batch,
        start_time: float,
        counted_in: str | None = None,
    ) -> None:
        """Log a batch's row count per `table_name`. Call this after its offsets are saved.

        `start_time` is the `time.monotonic()` value taken before the write. A retried batch is logged
        only once, and an interrupted batch is timed by the attempt that completes it. If `batch_df` is
        pre-aggregated, `counted_in` names the column that holds the row counts.
        """
        duration = lit(time.monotonic() - start_time)
        n_rows = F.sum(counted_in) if counted_in else count("*")
        flushes_df = batch_df.groupBy("table_name").agg(
            n_rows.alias("added_records"), duration.alias("flush_seconds")
        )
        Table.create(self.table.spark, self.table.path, FLUSH_LOG_SCHEMA).append(
            flushes_df, batch
        )
