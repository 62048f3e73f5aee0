"""Service metrics: write volume, latency and distinct customer counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from topictables.functions.columns import is_finite
from topictables.functions.times import micros_between, utc_date
from topictables.plans.scans import running_sum, scan_sorted, total

# Bucket upper bounds, in seconds, for the commit latency histogram.
LATENCY_BOUNDS = [0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0]

# A sketch of 2^14 registers has a standard error of 0.8% and takes at most 16 KB.
_SKETCH_PRECISION = 14

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def filter_timed_flushes(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with a measured, finite flush duration."""
    return snapshots.filter(is_finite("flush_seconds"))


def compute_running_counters(snapshots: DataFrame) -> DataFrame:
    """Compute running totals of records written per table and per worker after each flush."""
    flushes = snapshots.select(
        "snapshot_id", "table_name", "table_id", "committed_at", "added_records"
    )
    table_totals = scan_sorted(
        flushes,
        ["table_name"],
        ["snapshot_id"],
        table_total=running_sum("added_records"),
    )
    return scan_sorted(
        table_totals,
        ["table_id"],
        ["snapshot_id"],
        worker_total=running_sum("added_records"),
    )


def compute_latency_histogram(
    snapshots: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Compute a cumulative histogram of flush latency per table, with Prometheus-style `le` labels."""
    bounds_by_label = {str(float(bound)): bound for bound in bounds} | {
        "+Inf": float("inf")
    }
    buckets = [
        struct(
            lit(label).alias("le"),
            count_if(col("flush_seconds") <= bound).alias("bucket_count"),
        )
        for label, bound in bounds_by_label.items()
    ]
    return (
        filter_timed_flushes(snapshots)
        .groupBy("table_name")
        .agg(
            array(*buckets).alias("buckets"),
            count("*").alias("n_flushes"),
            F.sum("flush_seconds").alias("sum_seconds"),
        )
        .select("table_name", inline("buckets"), "n_flushes", "sum_seconds")
    )


def compute_ingestion_metrics(flushes: DataFrame) -> DataFrame:
    """Join each table's latency histogram with `records_total`, the number of records its flushes wrote."""
    totals = flushes.groupBy("table_name").agg(
        F.sum("added_records").alias("records_total")
    )
    metrics = compute_latency_histogram(flushes).join(totals, "table_name")
    return metrics.select(
        "table_name", "le", "records_total", "bucket_count", "n_flushes", "sum_seconds"
    )


def compute_freshness_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of the delay from `event_time` to `committed_at`, per table and day.

    Values are ranked with a sorted scan because Spark's exact percentile collects each group in a single task.
    """
    group_cols = ["table_name", "commit_date"]
    delay = col("delay")
    delay_counts = (
        orders.filter("event_time IS NOT NULL")
        .groupBy(
            "table_name",
            utc_date("committed_at").alias("commit_date"),
            micros_between("event_time", "committed_at").alias("delay"),
        )
        .agg(count("*").alias("n"))
    )
    percentile_exprs = [
        F.min(when(col("reached") * 100 >= col("overall") * pct, delay)).alias(
            f"p{pct}_us"
        )
        for pct in percentiles
    ]
    return (
        scan_sorted(
            delay_counts,
            group_cols,
            ["delay"],
            reached=running_sum("n"),
            overall=total("n"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_records"),
            expr("sum(if(delay < 0, n, 0)) AS n_negative"),
            *percentile_exprs,
            F.max(delay).alias("max_us"),
        )
    )


def estimate_send_delay_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the delay from `event_time` to `record_ts`, per topic."""
    delay = micros_between("event_time", "record_ts")
    estimates = percentile_approx(
        delay, [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        orders.filter("event_time IS NOT NULL")
        .groupBy("topic")
        .agg(
            count("*").alias("n_records"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("topic", "n_records", explode("estimates").alias("pct", "delay_us"))
        .select("topic", "pct", "n_records", "delay_us")
    )


def build_customer_sketches(rows: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customer IDs per table and day."""
    # Hash first: an empty string is a valid customer ID, but the sketch would skip it.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_PRECISION)
    return (
        rows.filter("customer_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("table_name", utc_date("event_time").alias("event_date"))
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
        # Self-union makes the estimate deterministic: an unmerged sketch's estimate depends on input order.
        .withColumn("sketch", hll_union("sketch", "sketch"))
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per table and day, plus a per-table rollup with a null `event_date`."""
    table_sketches = sketches.groupBy("table_name").agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(table_sketches, allowMissingColumns=True).select(
        "table_name",
        "event_date",
        "n_rows",
        hll_sketch_estimate("sketch").alias("approx_customers"),
    )
