"""Helpers to limit Python worker memory. Worker memory and Arrow buffers are outside the Spark-managed heap."""

import ctypes
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from topictables.plans.workspace import checkpoint_dataframe, checkpoint_with_metrics
from topictables.settings import session_setting

_SMALL_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches sent to Python workers to a few megabytes."""
    return session_setting(spark, *_SMALL_ARROW_BATCH_CONF)


def checkpoint_small_batches(df: DataFrame) -> DataFrame:
    """Run `checkpoint_dataframe` with small Arrow batches, for plans that send text to Python workers."""
    with session_setting(df.sparkSession, *_SMALL_ARROW_BATCH_CONF):
        return checkpoint_dataframe(df)


def checkpoint_small_batches_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `checkpoint_with_metrics` with small Arrow batches, for plans that send text to Python workers."""
    with session_setting(df.sparkSession, *_SMALL_ARROW_BATCH_CONF):
        return checkpoint_with_metrics(df, **metrics)


def release_freed_memory() -> None:
    """Release freed memory to the OS. An idle worker would otherwise retain its peak memory footprint."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)
