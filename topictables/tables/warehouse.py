"""Table lookup by name."""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topictables.sources.files import HadoopFileSystem
from topictables.tables.commits import TableNotFound
from topictables.tables.destinations import Catalog
from topictables.tables.family import TableFamily
from topictables.tables.flush_log import FLUSH_LOG_SCHEMA, FlushLog
from topictables.tables.table import Table

_FOLDER_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*")


@dataclass(frozen=True)
class Warehouse:
    """A namespace under `path`. A table is either standalone, in its own directory, or in the shared `TableFamily`.

    If `catalog` is set, ingested rows go there instead, while the registry, progress and rejected
    records remain under `path`.
    """

    spark: SparkSession
    path: str
    namespace: str = "topics"
    catalog: Catalog | None = None

    @property
    def family_location(self) -> str:
        """Path of the shared tables, which are written together."""
        return f"{self.path}/{self.namespace}/shared-tables"

    @property
    def registry_location(self) -> str:
        """Path of the namespace's topic registry."""
        return f"{self.path}/{self.namespace}/topic-registry"

    def location(self, name: str) -> str:
        """Return the path of a standalone table."""
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} cannot name a folder: use letters, digits and underscores"
            )
        return f"{self.path}/{self.namespace}/{name}"

    def table(self, name: str) -> Table:
        """Return the standalone table with this name."""
        return Table(self.spark, self.location(name))

    def scan(
        self, name: str, limit: int | None = None, as_of: int | None = None
    ) -> tuple[int, DataFrame]:
        """Return a table's total row count from metadata and up to `limit` rows, optionally as of a snapshot id."""
        if self.catalog:
            if as_of is not None:
                raise TableNotFound(
                    "earlier snapshots of a catalog table are read with the catalog's own time travel"
                )
            df = self.catalog.read(name)
            n_rows = df.count()
        elif self._has_folder(name):
            table = self.table(name)
            snapshot = table.snapshot(as_of)
            n_rows = snapshot.total_records
            df = table.read(snapshot.snapshot_id)
        else:
            snapshots_df = self._listed(name)
            family = self._family()
            as_of = family.last_snapshot_id() if as_of is None else as_of
            n_rows = (
                snapshots_df.filter(col("snapshot_id") <= as_of)
                .agg(F.sum("added_records"))
                .first()[0]
                or 0
            )
            df = family.read(name, as_of).drop("table_name")
        return n_rows, df if limit is None else df.limit(limit)

    def history(self, name: str) -> DataFrame:
        """Return one row per snapshot of a table, with its added row count and write duration."""
        return (
            self.table(name).history() if self._has_folder(name) else self._listed(name)
        )

    def flushes(self) -> DataFrame:
        """Return `table_name`, `added_records` and `flush_seconds` for every ingested batch across all tables."""
        root = f"{self.path}/{self.namespace}"
        fs = HadoopFileSystem(self.spark, root)
        if not fs.exists(root):
            raise TableNotFound(f"no tables in {root}")
        logs = (
            FlushLog(self.spark, f"{root}/{name}").table for name in fs.names_in(root)
        )
        empty_df = self.spark.createDataFrame([], FLUSH_LOG_SCHEMA).limit(0)
        return reduce(
            DataFrame.union, (log.read() for log in logs if log.exists()), empty_df
        )

    def compact(self, name: str) -> None:
        """Compact the small batches of a table, any tables that share its files, and their flush log."""
        is_standalone = self._has_folder(name)
        (self.table(name) if is_standalone else self._family()).compact()
        log = FlushLog(
            self.spark, self.location(name) if is_standalone else self.family_location
        ).table
        if log.exists():
            log.compact()

    def restore(self, name: str, as_of: int) -> None:
        """Restore a table to an earlier snapshot."""
        if self._has_folder(name):
            self.table(name).restore(as_of)
        else:
            self._family().restore(name, as_of)

    def _family(self) -> TableFamily:
        return TableFamily(self.spark, self.family_location)

    def _listed(self, name: str) -> DataFrame:
        return (
            self._family()
            .snapshots()
            .filter(col("table_name") == name)
            .drop("table_name")
        )

    def _is_registered(self, name: str) -> bool:
        """Return whether the table is registered, which makes it readable even before it has any rows."""
        registry = Table(self.spark, f"{self.registry_location}/registrations")
        return (
            registry.exists()
            and not registry.read().filter(col("table_name") == name).isEmpty()
        )

    def _has_folder(self, name: str) -> bool:
        """Return whether the table is standalone. Raise `TableNotFound` if the name is unknown or ambiguous."""
        is_standalone = (
            bool(_FOLDER_NAME_PATTERN.fullmatch(name)) and self.table(name).exists()
        )
        family_exists = self._family().stored.exists()
        if family_exists and not is_standalone and self._is_registered(name):
            return False
        if is_standalone == (family_exists and not self._listed(name).isEmpty()):
            error_prefix = (
                "both a materialized and a registered" if is_standalone else "no"
            )
            raise TableNotFound(
                f"{error_prefix} table {name!r} in {self.path}/{self.namespace}"
            )
        return is_standalone
