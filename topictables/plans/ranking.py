"""Top-N row selection per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_column`.

    Spark applies the limit within each task before the shuffle (for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a large group is never sent to one task in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= limit)


def first_row_per_key(
    df: DataFrame, keys: list[str], order: list[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order`."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")
