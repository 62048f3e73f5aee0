"""Joins between a large, skewed fact table and a lookup table of unknown size."""

from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, LongType, StringType, StructType

from topictables.plans.workspace import checkpoint_dataframe, checkpoint_with_metrics
from topictables.settings import get_block_rows, broadcast_bytes

_BYTES_PER_COLUMN = 16


class Lookup:
    """The right side of a join, checkpointed once with a size estimate.

    A lookup within the broadcast threshold is broadcast, so the fact table is not shuffled.
    For a larger lookup, only the rows matching the fact table's skewed keys are broadcast, and the other
    keys use a shuffle join. If those rows also exceed the threshold, the skewed keys are salted.
    Additional aggregates in `metrics` are computed in the same pass and stored in `measured`.
    """

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        rows, self.measured = checkpoint_with_metrics(
            rows, n_bytes=F.sum(_estimate_row_bytes(rows.schema)), **metrics
        )
        n_bytes = self.measured["n_bytes"] or 0
        self.is_empty = n_bytes == 0
        self.is_small = n_bytes <= broadcast_bytes(rows.sparkSession)
        # A known-empty relation lets the optimizer eliminate the join, and often the other side's scan.
        self.rows = rows.limit(0) if self.is_empty else rows

    def join(
        self,
        facts: DataFrame,
        keys: list[str],
        how: str = "inner",
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Join `facts` to the lookup on `keys`. Supports inner, left, left_semi and left_anti joins.

        Detecting skewed keys requires a pass over `facts`. If it is expensive to compute, pass its
        upstream DataFrame as `origin` to count the keys there instead.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot take part in a {how} join")
        if self.is_small:
            return facts.join(broadcast(self.rows), keys, how)
        skewed_keys = _find_skewed_keys(facts if origin is None else origin, keys)
        if skewed_keys.isEmpty():
            return facts.join(self.rows, keys, how)
        skewed_lookup = Lookup(
            _join_skewed_keys(self.rows, skewed_keys, keys, "left_semi")
        )
        if not skewed_lookup.is_small:
            return _salted_join(facts, self.rows, keys, how, skewed_keys)
        non_skewed_df = _join_skewed_keys(facts, skewed_keys, keys, "left_anti").join(
            self.rows, keys, how
        )
        return skewed_lookup.join(
            _join_skewed_keys(facts, skewed_keys, keys, "left_semi"), keys, how
        ).union(non_skewed_df)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` with a lookup that is needed only once."""
    return Lookup(lookup).join(facts, keys, how)


def min_max_metrics(*columns: str) -> dict[str, Column]:
    """Return `Lookup` metrics that compute the minimum and maximum of each column."""
    return {name: array(F.min(name), F.max(name)) for name in columns}


def within_bounds(bounds: dict[str, Any], *columns: str) -> Column:
    """Return whether `columns` are within their `min_max_metrics` bounds. Unlike a join, this is pushed down to the scan."""
    return reduce(
        and_, (col(name).between(*bounds[name] or (None, None)) for name in columns)
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    row_bytes = lit(_BYTES_PER_COLUMN * len(schema))
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += zeroifnull(octet_length(to_json(field.name)))
    return row_bytes


def _find_skewed_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the skewed keys, each with a salt bucket count (`_parts`) proportional to its row count.

    The result is capped at the number of shuffle partitions, since no more keys than that can each exceed
    the average rows per task. All other keys are joined without splitting.
    """
    spark = facts.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint_dataframe(
        facts.groupBy(*keys)
        .agg(ceil(count("*") / get_block_rows(spark)).alias("_parts"))
        .filter("_parts > 1")
        .orderBy(desc("_parts"))
        .limit(n_partitions)
        .select(
            struct(*keys).alias("_heavy"),
            least("_parts", lit(n_partitions)).alias("_parts"),
        )
    )


def _join_skewed_keys(
    df: DataFrame, skewed_keys: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Broadcast join `skewed_keys` to `df`, comparing keys as structs so that skewed null keys also match."""
    return df.join(broadcast(skewed_keys), struct(*keys) == col("_heavy"), how)


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    skewed_keys: DataFrame,
) -> DataFrame:
    """Join with each skewed key's fact rows spread across salt buckets and its lookup rows replicated per bucket."""

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return _join_skewed_keys(df, skewed_keys, keys, "left").select(
            *df.columns, salt.alias("_salt")
        )

    # Hashing the input partition ID spreads exact duplicates. The salt is deterministic, so task retries reproduce it.
    hash_columns = [
        field.name for field in facts.schema if isinstance(field.dataType, LongType)
    ]
    n_buckets = coalesce("_parts", lit(1))
    salted_facts = add_salt(
        facts, pmod(xxhash64(spark_partition_id(), *hash_columns), n_buckets)
    )
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), n_buckets - 1)))
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
