"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from topictables.settings import is_local, session_setting
from topictables.sources.files import StagingDirectory

# Tuned for fast writes and low memory usage.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 2**24,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="topictables-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/topictables-{uuid.uuid4().hex}"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `checkpoint_dataframe` whose files are deleted when the context exits.

    Each context has its own staging directory. Any result needed afterwards must be materialized before exit.
    """
    staging_dir = StagingDirectory(spark, get_checkpoint_dir(spark))

    def materialize(rows: DataFrame) -> DataFrame:
        table_path = f"{staging_dir.path}/{uuid.uuid4().hex}"
        rows.write.options(**_SCRATCH_OPTIONS).parquet(table_path)
        return spark.read.schema(rows.schema).parquet(table_path)

    try:
        yield materialize
    finally:
        staging_dir.discard()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and return the result with aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        checkpoint_dataframe(rows.observe(observation, *metric_cols)),
        dict.fromkeys(metrics) | observation.get,
    )


def inherit_spark_thread_context(spark: SparkSession, func: Callable) -> Callable:
    """Wrap `func` to use this session and the calling thread's job group, so stopping a stream cancels it too."""

    def run_in_session(*args: object) -> object:
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            spark._jsparkSession
        )
        return func(*args)

    return inheritable_thread_target(spark)(run_in_session)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for the duration of the context; lost partitions are recomputed."""
    # Without this, a small batch would keep every shuffle partition and write one file for each.
    with session_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
