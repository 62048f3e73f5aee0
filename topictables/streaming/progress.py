"""A progress log table with one row per batch attempt."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from topictables.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    optional_fields,
    required_fields,
)
from topictables.tables.table import Batch, Table

_PROGRESS_SCHEMA = StructType(
    required_fields(
        batch_id=LONG, started_at=TIMESTAMP, status=STRING, duration_seconds=DOUBLE
    )
    + optional_fields(rows_read=LONG, rows_written=LONG, error_text=STRING)
)


class ProgressLog:
    """Records the batch metrics of one streaming job, which dashboards can query while it runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table.create(spark, path, _PROGRESS_SCHEMA)

    def run(
        self,
        process_batch: Callable[[DataFrame, Batch], int],
        rows: DataFrame,
        batch: Batch,
    ) -> None:
        """Run `process_batch` and log its status and metrics. Exceptions are logged and re-raised."""
        start_time = time.time()
        entry = {"batch_id": batch.number, "started_at": start_time, "status": "failed"}
        try:
            entry["rows_read"] = rows.count()
            entry |= {"rows_written": process_batch(rows, batch), "status": "committed"}
        except Exception as error:
            entry["error_text"] = f"{type(error).__name__}: {error}"
            raise
        finally:
            entry["duration_seconds"] = time.time() - start_time
            values = (
                lit(entry.get(field.name)).cast(field.dataType).alias(field.name)
                for field in _PROGRESS_SCHEMA
            )
            self._table.append(
                self._table.spark.range(0, 1, numPartitions=1).select(*values)
            )

    def read(self) -> DataFrame:
        """Return all batch attempts with their read and write throughput."""
        return self._table.read().selectExpr(
            "*",
            "try_divide(rows_read, duration_seconds) AS rows_read_per_second",
            "try_divide(rows_written, duration_seconds) AS rows_written_per_second",
        )
