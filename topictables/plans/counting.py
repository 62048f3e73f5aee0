"""Per-key row counts across multiple tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def count_rows_by_key(keys: list[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key, with one count column per named table. Uses a single shuffle and no join."""
    tagged_dfs = (
        df.select(*keys, lit(name).alias("_table")) for name, df in tables.items()
    )
    counts = (count_if(col("_table") == name).alias(name) for name in tables)
    return (
        reduce(lambda left, right: left.union(right), tagged_dfs)
        .groupBy(*keys)
        .agg(*counts)
    )
