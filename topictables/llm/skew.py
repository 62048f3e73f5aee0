"""Skew-aware window aggregation over hashed keys, where a few hot keys may overload a single task."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from topictables.plans.joins import Lookup
from topictables.plans.workspace import checkpoint_with_metrics

_BUCKETS_PER_TASK = 64
# Several frequent keys can hash to the same partition, so limit each to a fraction of a task's rows.
_KEYS_PER_TASK = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_skewed_rows(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (non-skewed, skewed) rows by key frequency relative to partition size. Scans `df` once.

    Keys are counted in a fixed number of hash buckets. Only a few buckets per task can each hold a large
    fraction of an average partition, so the collected list of skewed buckets is also bounded.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(key), lit(n_partitions * _BUCKETS_PER_TASK))
    counts_df, metrics = checkpoint_with_metrics(
        df.groupBy(bucket.alias("cell")).count(), n_rows=F.sum("count")
    )
    max_skewed_buckets = n_partitions * _KEYS_PER_TASK
    skewed_buckets_df = counts_df.filter(
        col("count") > (metrics["n_rows"] or 0) // max_skewed_buckets
    ).coalesce(1)
    is_skewed = bucket.isin([row.cell for row in skewed_buckets_df.collect()])
    return df.filter(~is_skewed), df.filter(is_skewed)


def with_key_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-key aggregate columns to each row. `df` is read more than once, so it should be cheap to rescan.

    Non-skewed keys need one shuffle. Skewed keys are pre-aggregated before the shuffle and joined back.
    """
    normal_df, skewed_df = split_skewed_rows(df, key)
    skewed_aggs = Lookup(
        skewed_df.groupBy(key).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
    )
    windowed_df = normal_df.withColumns(
        {name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()}
    )
    return windowed_df.unionByName(skewed_aggs.join(skewed_df, [key]))
