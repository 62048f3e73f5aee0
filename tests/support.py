"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topictables.schemas import RECORDS_SCHEMA
from topictables.sources.datasets import TABLE_SCHEMAS
from topictables.sources.folders import TopicFolder

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after noon on the sale day."""
    return NOON + timedelta(seconds=seconds)


def make_order_json(order_id: str | None = "o1", **overrides: object) -> str:
    """Build a valid JSON order payload, with `overrides` replacing the default values."""
    defaults = {
        "customer_id": "c1",
        "product_id": "p1",
        "quantity": 1,
        "price": 10.0,
        "status": "PLACED",
    }
    return json.dumps({"order_id": order_id} | defaults | overrides)


def record(
    offset: int, value: str | bytes | None, seconds: float = 0, **overrides: object
) -> dict:
    """Build a Kafka record for partition 0 of the orders topic, with `overrides` replacing the default values."""
    defaults = {
        "topic": "orders",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "record_ts": timestamp_at(seconds),
    }
    return defaults | {"record_key": "c1", "record_value": value} | overrides


def to_arrow(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(to_arrow(rows, schema), schema.toNullable())


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the tables to `folder` as Parquet and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


class FileStreamFeeder:
    """Writes batches as Parquet files and exposes a source that reads one file per micro-batch."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = RECORDS_SCHEMA
    ) -> None:
        folder.mkdir(parents=True)
        self._folder, self._n_files = folder, 0
        self.source = TopicFolder(spark, str(folder), schema, files_per_batch=1)

    def send(self, *batches: Iterable[dict]) -> TopicFolder:
        for rows in batches:
            self._n_files += 1
            staging_path = self._folder / f".{self._n_files}"
            pq.write_table(to_arrow(rows, self.source.schema), staging_path)
            # The file stream source processes files in modification time order.
            os.utime(staging_path, (self._n_files, self._n_files))
            staging_path.rename(self._folder / f"{self._n_files}.parquet")
        return self.source


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).collect()
    return sorted(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` has the same columns, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: dict) -> tuple[str, str]:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in values
        if not isinstance(v, float)
    ]
    return repr(exact_values), repr(
        [f"{v:.6g}" for v in values if isinstance(v, float)]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
