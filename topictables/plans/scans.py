"""Ordered window functions for keys with too many rows for a single task.

`Window.partitionBy(key).orderBy(...)` sends all rows of a key to a single task. These prefix scans split
each key's rows into consecutive blocks, evaluate the window within each block, and carry a one-row
summary of each block into subsequent blocks. The result is the same as with a regular window.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from topictables.plans.workspace import checkpoint_dataframe
from topictables.settings import get_block_rows

_BLOCK_COLUMN = "_block"
_GLOBAL_KEY_COLUMN = "_everything"


@dataclass(frozen=True)
class ScanStep:
    """One output column of a scan, split into within-block and cross-block computations."""

    inside: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _running_aggregate(
    value: Column | str, aggregate: Callable, combine: Callable
) -> ScanStep:
    frame_start = Window.unboundedPreceding
    return ScanStep(
        inside=lambda rows: aggregate(value).over(
            rows.rowsBetween(frame_start, Window.currentRow)
        ),
        summarize=lambda _order: aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(frame_start, -1)
        ),
        combine=combine,
    )


def running_sum(value: Column | str) -> ScanStep:
    """Return a step that computes the cumulative sum, including the current row."""
    return _running_aggregate(value, F.sum, _null_safe_add)


def running_max(value: Column | str) -> ScanStep:
    """Return a step that computes the cumulative maximum, including the current row."""
    return _running_aggregate(value, F.max, greatest)


def running_min(value: Column | str) -> ScanStep:
    """Return a step that computes the cumulative minimum, including the current row."""
    return _running_aggregate(value, F.min, least)


def row_number() -> ScanStep:
    """Return a step that computes the 1-based row number as a 64-bit integer."""
    return running_sum(lit(1))


def total(value: Column | str) -> ScanStep:
    """Return a step that computes the sum over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return ScanStep(
        inside=lambda rows: F.sum(value).over(rows.rowsBetween(*unbounded_frame)),
        summarize=lambda _order: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=coalesce,
    )


def lag_struct(*columns: str) -> ScanStep:
    """Return a step that produces a struct of the previous row's `columns`, or null for a key's first row."""
    value = struct(*columns)
    return ScanStep(
        inside=lambda rows: lag(value).over(rows),
        summarize=lambda order: max_by(value, order),
        carry=lambda summary, window: lag(summary).over(window),
        combine=lambda carry_value, local_value: coalesce(local_value, carry_value),
    )


def scan_by_offset(
    rows: DataFrame, keys: list[str], offset: str, **steps: ScanStep
) -> DataFrame:
    """Add a column for each of `steps`, computed per key and ordered by a counter such as the Kafka offset.

    A fixed offset range holds a bounded number of rows, so blocks are assigned by integer division and
    the plan stays lazy. A key's block summaries still go to one task, but even a trillion offsets produce only
    sixty million of these narrow rows. Keys and offsets must not be null.
    """
    # Applying the join's null filter up front lets both consumers of `rows` reuse its last shuffle.
    non_null_df = rows.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in [*keys, offset])
    )
    blocks = non_null_df.withColumn(
        _BLOCK_COLUMN, expr(f"`{offset}` DIV {get_block_rows(rows.sparkSession)}")
    )
    carries = _compute_block_carries(blocks, keys, [offset], steps)
    return _apply_block_carries(
        _scan_within_blocks(blocks, keys, [offset], steps), carries, keys, steps
    ).drop(_BLOCK_COLUMN)


def scan_sorted(
    rows: DataFrame, keys: list[str], order: list[str], **steps: ScanStep
) -> DataFrame:
    """Add a column for each of `steps`, computed in ascending `order` per key, or globally if `keys` is empty.

    Blocks are range partitions, so they are balanced regardless of the data distribution. They are
    checkpointed because their boundaries are sampled and must be the same for every consumer.
    Keys must not be null, and `order` must have no ties within a key.
    """
    blocks = rows.repartitionByRange(*keys, *order).withColumn(
        _BLOCK_COLUMN, spark_partition_id()
    )
    if not keys:
        blocks = blocks.withColumn(_GLOBAL_KEY_COLUMN, lit(True))
        keys = [_GLOBAL_KEY_COLUMN]
    blocks = checkpoint_dataframe(blocks)
    n_blocks = blocks.rdd.getNumPartitions()
    # Use one task per block: hash partitioning would send several blocks of a hot key to the same task.
    scanned_df = _scan_within_blocks(
        blocks.repartitionById(max(n_blocks, 1), _BLOCK_COLUMN), keys, order, steps
    )
    if n_blocks > 1:
        # Only a block's last key can continue into the next block, so both broadcasts hold at most
        # two rows per shuffle partition.
        last_keys = (
            blocks.groupBy(_BLOCK_COLUMN)
            .agg(F.max(struct(*keys)).alias("key"))
            .select("key.*")
        )
        boundary_df = blocks.join(broadcast(last_keys), keys, "left_semi")
        scanned_df = _apply_block_carries(
            scanned_df,
            broadcast(_compute_block_carries(boundary_df, keys, order, steps)),
            keys,
            steps,
        )
    return scanned_df.select(*rows.columns, *steps)


def _scan_within_blocks(
    blocks: DataFrame, keys: list[str], order: list[str], steps: dict[str, ScanStep]
) -> DataFrame:
    window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order)
    return blocks.withColumns(
        {name: step.inside(window) for name, step in steps.items()}
    )


def _compute_block_carries(
    blocks: DataFrame, keys: list[str], order: list[str], steps: dict[str, ScanStep]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    summary_columns = [
        step.summarize(struct(*order)).alias(name) for name, step in steps.items()
    ]
    carry_columns = [
        step.carry(col(name), window).alias(f"_carried_{name}")
        for name, step in steps.items()
    ]
    # With only a max aggregate, the optimizer would remove an upstream `distinct` and recompute its input
    # instead of reusing the other consumer's shuffle. Adding a count preserves the `distinct`.
    block_summaries = (
        blocks.groupBy(*keys, _BLOCK_COLUMN)
        .agg(*summary_columns, count("*").alias("_rows"))
        .filter("_rows > 0")
    )
    return block_summaries.select(*keys, _BLOCK_COLUMN, *carry_columns)


def _apply_block_carries(
    scanned_df: DataFrame,
    carries: DataFrame,
    keys: list[str],
    steps: dict[str, ScanStep],
) -> DataFrame:
    combined_columns = {
        name: step.combine(col(f"_carried_{name}"), col(name))
        for name, step in steps.items()
    }
    return (
        scanned_df.join(carries, [*keys, _BLOCK_COLUMN], "left")
        .withColumns(combined_columns)
        .select(*scanned_df.columns)
    )
