"""Worker health and progress metrics derived from polled status reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from topictables.functions.times import SECONDS_PER_MINUTE, floor_time
from topictables.plans.scans import lag_struct, row_number, running_sum, scan_sorted
from topictables.schemas import ACTIVE_STATUSES

# A worker's error episodes beyond this count are flagged as `over_limit`.
MAX_RESTARTS = 5

COUNTER_COLUMNS = ["n_reports", "n_resets", "rows_gained"]


def summarize_worker_activity(reports: DataFrame) -> DataFrame:
    """Count the workers that reported in each minute, and those whose latest status was active or failed."""
    status = col("status")
    return (
        reports.groupBy(
            floor_time("polled_at", SECONDS_PER_MINUTE).alias("minute_start"),
            "table_id",
        )
        .agg(
            max_by(status.isin(ACTIVE_STATUSES), "polled_at").alias("is_active"),
            max_by(status == "error", "polled_at").alias("has_failed"),
        )
        .groupBy("minute_start")
        .agg(
            count("*").alias("n_workers"),
            count_if("is_active").alias("n_active"),
            count_if("has_failed").alias("n_failed"),
        )
    )


def find_error_episodes(
    reports: DataFrame, max_restarts: int = MAX_RESTARTS
) -> DataFrame:
    """Return each worker's runs of consecutive error reports, with the report that ended each run."""
    distinct_reports = reports.select(
        "table_id", "polled_at", "status", "error_text"
    ).distinct()
    healthy_flag = (col("status") != "error").cast("int")
    failed_at = expr("if(status = 'error', polled_at, NULL)")
    # Gaps and islands: an episode and the report that ends it share a count of preceding healthy reports.
    episodes = (
        scan_sorted(
            distinct_reports,
            ["table_id"],
            ["polled_at"],
            n_healthy=running_sum(healthy_flag),
        )
        .groupBy("table_id", (col("n_healthy") - healthy_flag).alias("stretch"))
        .agg(
            F.min(failed_at).alias("started_at"),
            count(failed_at).alias("n_reports"),
            min_by("error_text", failed_at).alias("error_text"),
            expr("max(polled_at) FILTER (WHERE status != 'error') AS ended_at"),
            expr("max(status) FILTER (WHERE status != 'error') AS next_status"),
        )
        .filter("n_reports > 0")
    )
    return scan_sorted(episodes, ["table_id"], ["stretch"], number=row_number()).select(
        "table_id",
        col("number").cast("int").alias("episode_no"),
        *episodes.drop("table_id", "stretch").columns,
        (col("number") > max_restarts).alias("over_limit"),
    )


def progress(reports: DataFrame) -> DataFrame:
    """Summarize deduplicated reports per worker: polling time range, latest report and `COUNTER_COLUMNS`.

    A decrease in `records_written` is treated as a counter reset, so the full new value counts as the increment.
    """
    current_count = col("records_written")
    previous_count = col("before.records_written")
    increment = when(current_count < previous_count, current_count).otherwise(
        zeroifnull(current_count - previous_count)
    )
    latest_report = F.max(
        struct(
            col("polled_at").alias("last_polled_at"),
            "status",
            "records_written",
            "error_text",
        )
    )
    return (
        scan_sorted(
            reports, ["table_id"], ["polled_at"], before=lag_struct("records_written")
        )
        .groupBy("table_id")
        .agg(
            count("*").alias("n_reports"),
            F.min("polled_at").alias("first_polled_at"),
            latest_report.alias("latest"),
            count_if(current_count < previous_count).alias("n_resets"),
            F.sum(increment).alias("rows_gained"),
        )
        .select(
            "table_id",
            "n_reports",
            "first_polled_at",
            "latest.*",
            "n_resets",
            "rows_gained",
        )
    )
