"""Time window aggregations and late-record detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topictables.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    micros_between,
)
from topictables.plans.scans import running_max, scan_by_offset
from topictables.schemas import PARTITION_KEY

_MIN_OFFSET_SENTINEL = -(2**62)


def aggregate_tumbling_windows(
    df: DataFrame,
    time_column: str,
    window_seconds: int,
    keys: list[str],
    aggregates: list[Column],
) -> DataFrame:
    """Compute `aggregates` per key and epoch-aligned window. Rows with a null timestamp are excluded."""
    window_start = floor_time(time_column, window_seconds).alias("window_start")
    return (
        df.filter(col(time_column).isNotNull())
        .groupBy(*keys, window_start)
        .agg(*aggregates)
    )


def aggregate_hopping_windows(
    panes: DataFrame,
    window_seconds: int,
    hop_seconds: int,
    keys: list[str],
    sum_columns: list[str],
) -> DataFrame:
    """Sum tumbling `panes`, each one hop long, into overlapping windows.

    Only the pre-aggregated panes are replicated across windows, not the underlying records.
    """
    if window_seconds % hop_seconds:
        raise ValueError("a window must be a whole number of hops long")
    window = F.window(
        "window_start", f"{window_seconds} seconds", f"{hop_seconds} seconds"
    )
    totals = panes.groupBy(*keys, window).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    return totals.select(*keys, col("window.start").alias("window_start"), *sum_columns)


def with_lateness(
    records: DataFrame,
    window_seconds: int = SECONDS_PER_MINUTE,
    initial_stream_times: DataFrame | None = None,
) -> DataFrame:
    """Add `window_start`, `stream_time` and `late_by_us` to deduplicated records.

    Stream time is the maximum timestamp seen so far in the record's Kafka partition. It advances
    with each record, so unlike a watermark it does not depend on how records are batched.
    `late_by_us` is stream time minus the window end, and is negative for on-time records.
    `initial_stream_times` provides each partition's `stream_time` before these records.
    """
    if initial_stream_times is not None:
        # Seed each partition's stream time with a sentinel record that sorts first, which avoids a join.
        sentinel_df = initial_stream_times.selectExpr(
            *PARTITION_KEY,
            f"{_MIN_OFFSET_SENTINEL} AS kafka_offset",
            "stream_time AS record_ts",
        )
        lateness_df = with_lateness(
            records.unionByName(sentinel_df, allowMissingColumns=True), window_seconds
        )
        return lateness_df.filter(col("kafka_offset") != _MIN_OFFSET_SENTINEL)
    stream_time_df = scan_by_offset(
        records, PARTITION_KEY, "kafka_offset", stream_time=running_max("record_ts")
    )
    windowed_df = stream_time_df.withColumn(
        "window_start", floor_time("record_ts", window_seconds)
    )
    return windowed_df.withColumn(
        "late_by_us",
        micros_between("window_start", "stream_time")
        - window_seconds * MICROS_PER_SECOND,
    )


def is_late(grace_seconds: int = 0) -> Column:
    """Return whether a row from `with_lateness` arrived after its window and grace period had ended."""
    return col("late_by_us") >= grace_seconds * MICROS_PER_SECOND
