"""Ingestion sinks: tables in a warehouse directory or a Spark catalog."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from topictables.tables.catalog import CatalogTable
from topictables.tables.commits import TableNotFound
from topictables.tables.table import Batch, DivertRule

# Shared catalog table that holds the rows of all registered tables, distinguished by `table_name`.
REGISTERED_TABLES_NAME = "registered_tables"


class TableSink(Protocol):
    """A table with idempotent batch appends."""

    def append(
        self, rows: DataFrame, batch: Batch, divert: DivertRule | None = None
    ) -> int:
        """Append the rows that are not diverted and return the number written."""

    def added_by(self, batch: Batch) -> DataFrame:
        """Return the rows of a writer's latest batch."""

    def read(self) -> DataFrame:
        """Return all committed rows."""


@dataclass(frozen=True)
class Catalog:
    """A `[catalog.]namespace` whose tables use the `provider` format and can be queried by any engine."""

    spark: SparkSession
    namespace: str
    provider: str = "parquet"

    def create(self, name: str, schema: StructType) -> CatalogTable:
        """Create or load a table."""
        return CatalogTable(
            self.spark, f"{self.namespace}.{name}", schema, self.provider
        )

    def read(self, name: str) -> DataFrame:
        """Read the dedicated table `name`, falling back to its rows in the table shared by registered tables."""
        dedicated_table = f"{self.namespace}.`{name.replace('`', '``')}`"
        shared_table = f"{self.namespace}.{REGISTERED_TABLES_NAME}"
        if self.spark.catalog.tableExists(dedicated_table):
            return self.spark.table(dedicated_table)
        if self.spark.catalog.tableExists(shared_table):
            rows = (
                self.spark.table(shared_table)
                .filter(col("table_name") == name)
                .drop("table_name")
            )
            if not rows.isEmpty():
                return rows
        raise TableNotFound(f"no table {name!r} in {self.namespace}")
