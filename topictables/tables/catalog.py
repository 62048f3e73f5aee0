"""Tables managed by a Spark catalog, such as Iceberg, Delta or metastore Parquet tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit
from pyspark.sql.types import DateType, StructType

from topictables.functions.times import utc_date
from topictables.plans.workspace import checkpoint_with_metrics
from topictables.schemas import LONG, POSITION_KEY, STRING, optional_fields
from topictables.tables.evolution import check_same_columns
from topictables.tables.table import Batch, DivertRule

_BATCH_METADATA_FIELDS = optional_fields(
    writer=STRING, batch_id=LONG, ingest_date=DateType()
)


class CatalogTable:
    """An append-only table named `[catalog.]namespace.table`, created on first use.

    It is partitioned by ingest date and clustered by position, and each row records its writer and
    batch ID. A retried batch appends only the missing rows, so any engine sees each record exactly
    once, even with a format that has no atomic commits. `provider` is the table format, and
    `namespace_location` sets the storage location of a newly created namespace.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        provider: str = "parquet",
        namespace_location: str | None = None,
    ) -> None:
        if not re.fullmatch(r"\w+(\.\w+)+", name) or not re.fullmatch(
            r"[\w.]+", provider
        ):
            raise ValueError(
                f"expected namespace.table and a format name, got {name!r} and {provider!r}"
            )
        self.spark = spark
        self.name = name
        self.schema = schema
        self._finished: tuple[Batch, DataFrame] | None = None
        self._begun: dict[Batch, bool] = {}
        table_schema = StructType(schema.fields + _BATCH_METADATA_FIELDS).toNullable()
        location_clause = " LOCATION :location" if namespace_location else ""
        namespace = name.rpartition(".")[0]
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace}{location_clause}",
            {"location": namespace_location},
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table_schema.toDDL()}) USING {provider} PARTITIONED BY (ingest_date)"
        )
        check_same_columns(spark.table(name).schema, table_schema)

    def append(
        self, rows: DataFrame, batch: Batch, divert: DivertRule | None = None
    ) -> int:
        """Append `rows` and return the number written. Empty and already committed batches add nothing."""
        is_not_diverted = ~divert.when.eqNullSafe(True) if divert else lit(True)
        rows, metrics = checkpoint_with_metrics(rows, n_rows=count_if(is_not_diverted))
        if divert:
            divert.to.append(
                rows.filter(divert.when).select(*divert.to.current().schema.names),
                batch,
            )
        rows = missing_rows = rows.filter(is_not_diverted).select(*self.schema.names)
        check_same_columns(self.schema, rows.schema)
        is_retry = self.has_begun(batch)
        self._finished, self._begun = None, {}
        if is_retry and metrics["n_rows"]:
            missing_rows, metrics = checkpoint_with_metrics(
                rows.exceptAll(self.added_by(batch)), n_rows=count("*")
            )
        if metrics["n_rows"]:
            batch_metadata = (
                lit(batch.writer),
                lit(batch.number).cast("long"),
                utc_date(current_timestamp()),
            )
            output_rows = missing_rows.select("*", *batch_metadata).toDF(
                *self.schema.names, *(field.name for field in _BATCH_METADATA_FIELDS)
            )
            if cluster_keys := [
                name
                for name in ("table_name", *POSITION_KEY)
                if name in self.schema.names
            ]:
                output_rows = output_rows.repartitionByRange(
                    *cluster_keys
                ).sortWithinPartitions("ingest_date", *cluster_keys)
            output_rows.write.insertInto(self.name)
            self.spark.catalog.refreshTable(self.name)
        self._finished = batch, self.added_by(batch) if is_retry else rows
        return metrics["n_rows"] or 0

    def has_begun(self, batch: Batch) -> bool:
        """Return whether an earlier attempt wrote any rows of this batch. The table is queried at most once per append."""
        # Only the first batch, or one that follows a failure, can already be in the table.
        previous_batch = self._finished and self._finished[0]
        if (
            previous_batch
            and previous_batch.writer == batch.writer
            and previous_batch.number < batch.number
        ):
            return False
        if batch not in self._begun:
            self._begun[batch] = not self.added_by(batch).isEmpty()
        return self._begun[batch]

    def read(self) -> DataFrame:
        """Return all committed rows, including those written by other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def added_by(self, batch: Batch) -> DataFrame:
        """Return the rows written by `batch`."""
        if self._finished and self._finished[0] == batch:
            return self._finished[1]
        batch_filter = (col("writer") == batch.writer) & (
            col("batch_id") == batch.number
        )
        return self.read().filter(batch_filter).select(*self.schema.names)
