"""Jobs that compute service metrics: worker health, flushes, latency and distinct customers."""

from pyspark.sql import DataFrame, SparkSession

from topictables.operators import exposition, metrics, workers
from topictables.operators.decoding import get_accepted_records, decode_orders
from topictables.operators.replays import deduplicate_replays
from topictables.operators.snapshots import with_commit_time
from topictables.plans.workspace import resolve_output_dir
from topictables.sources.datasets import read_records, read_table, get_table_source
from topictables.streaming.monitoring import WorkerProgressTracker
from topictables.tables.table import save


def worker_progress_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream worker reports to track each worker's latest status and its progress across counter resets."""
    job = WorkerProgressTracker(spark, resolve_output_dir(spark, output))
    return (
        job.drain(get_table_source(spark, data_dir, "worker_reports"))
        .states.read()
        .drop("first_polled_at")
    )


def worker_error_episodes(
    spark: SparkSession, data_dir: str, max_restarts: int = workers.MAX_RESTARTS
) -> DataFrame:
    """List each worker's outages and their outcomes, flagging those that exceed `max_restarts`."""
    return workers.find_error_episodes(
        read_table(spark, data_dir, "worker_reports"), max_restarts
    )


def active_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting, active and failed workers per minute."""
    return workers.summarize_worker_activity(
        read_table(spark, data_dir, "worker_reports")
    )


def records_written_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of records written per table and per worker after each flush."""
    return metrics.compute_running_counters(
        read_table(spark, data_dir, "table_snapshots")
    )


def commit_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative histogram of flush latency per table, including the count and sum."""
    return metrics.compute_latency_histogram(
        read_table(spark, data_dir, "table_snapshots")
    )


def export_service_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save rows written, flush latency and active workers as Prometheus samples for an exporter to serve."""
    snapshots = read_table(spark, data_dir, "table_snapshots")
    live_workers = read_table(spark, data_dir, "live_workers")
    return save(
        exposition.build_metric_samples(snapshots, live_workers),
        f"{resolve_output_dir(spark, output)}/samples",
    ).drop("line")


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of event-to-commit latency per table and day."""
    rows = read_table(spark, data_dir, "order_rows")
    snapshots = read_table(spark, data_dir, "table_snapshots")
    return metrics.compute_freshness_percentiles(
        deduplicate_replays(with_commit_time(rows, snapshots))
    )


def approx_send_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of producer send delay per topic."""
    decoded_df = decode_orders(read_records(spark, data_dir))
    return metrics.estimate_send_delay_percentiles(
        get_accepted_records(decoded_df, "event_time", "record_ts")
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a customer sketch per table and day, and return daily and overall distinct count estimates."""
    sketches = metrics.build_customer_sketches(
        read_table(spark, data_dir, "order_rows")
    )
    return metrics.estimate_distinct_customers(
        save(sketches, f"{resolve_output_dir(spark, output)}/customer_sketches")
    )
