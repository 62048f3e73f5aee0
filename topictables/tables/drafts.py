"""Write rows to staging directories, which are not visible to readers until a table commits them."""

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, when
from pyspark.sql.types import StructType

from topictables.settings import PARQUET_OPTIONS, session_setting
from topictables.sources.files import StagingDirectory
from topictables.tables.commits import Snapshot
from topictables.tables.evolution import SchemaMismatch, check_same_columns

_DIVERTED_COLUMN = "diverted"


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written but not yet committed. `folder` is None if there are no rows."""

    folder: str | None
    n_rows: int
    started: float

    @property
    def folders(self) -> dict[str, int]:
        """The folder-to-row-count mapping, as stored in a snapshot."""
        return {self.folder: self.n_rows} if self.folder else {}


def write_draft(rows: DataFrame, parent: str, target: Snapshot) -> StagedWrite:
    """Stage `rows` under `parent`, using the column order and sort order of the `target` table."""
    check_same_columns(target.schema, rows.schema)
    start_time = time.time()
    rows = rows.select(*target.schema.names)
    folder, n_rows, _ = _write(
        rows, parent, target.sort_by, _has_null_required_field(target.schema)
    )
    return StagedWrite(folder, n_rows, start_time)


def stage_split_write(
    rows: DataFrame,
    parent: str,
    target: Snapshot,
    divert_target: Snapshot,
    condition: Column,
) -> tuple[StagedWrite, StagedWrite]:
    """Stage the rows matching `condition` for `divert_target` and the rest for `target`, in a single pass.

    `rows` must have the columns of both tables. Nothing is cached, and the input plan is evaluated only once.
    """
    for schema in (target.schema, divert_target.schema):
        check_same_columns(
            schema,
            StructType([field for field in rows.schema if field.name in schema.names]),
        )
    start_time = time.time()
    column_names = dict.fromkeys(target.schema.names + divert_target.schema.names)
    rows = rows.select(
        *column_names, condition.eqNullSafe(True).alias(_DIVERTED_COLUMN)
    )
    violates_not_null = when(
        col(_DIVERTED_COLUMN), _has_null_required_field(divert_target.schema)
    ).otherwise(_has_null_required_field(target.schema))
    folder, n_rows, n_diverted = _write(
        rows, parent, target.sort_by, violates_not_null, apart=True
    )

    def build_staged_write(partition_value: str, count: int) -> StagedWrite:
        return StagedWrite(
            f"{folder}/{_DIVERTED_COLUMN}={partition_value}" if count else None,
            count,
            start_time,
        )

    return build_staged_write("false", n_rows - n_diverted), build_staged_write(
        "true", n_diverted
    )


def _has_null_required_field(schema: StructType) -> Column:
    return expr(
        " OR ".join(
            [
                "false",
                *(f"`{field.name}` IS NULL" for field in schema if not field.nullable),
            ]
        )
    )


def _write(
    rows: DataFrame,
    parent: str,
    sort_by: list[str],
    violates_not_null: Column,
    apart: bool = False,
) -> tuple[str | None, int, int]:
    """Write `rows` to a staging directory and return its path (None if empty), total row count and diverted row count."""
    partition_columns = [_DIVERTED_COLUMN] if apart else []
    observation = Observation()
    staging_dir = StagingDirectory(rows.sparkSession, parent)
    rows = rows.observe(
        observation,
        expr("count(*) AS rows"),
        expr(f"count_if({_DIVERTED_COLUMN if apart else 'false'}) AS diverted"),
        count_if(violates_not_null).alias("incomplete"),
    )
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_columns, *sort_by)
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    with session_setting(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        rows.write.options(**PARQUET_OPTIONS).parquet(
            staging_dir.path, partitionBy=partition_columns or None
        )
    metrics = observation.get
    if metrics["incomplete"]:
        staging_dir.discard()
        raise SchemaMismatch(
            f"{metrics['incomplete']} rows have a null in a required column"
        )
    if not metrics["rows"]:
        staging_dir.discard()
        return None, 0, 0
    return staging_dir.path, metrics["rows"], metrics["diverted"]
