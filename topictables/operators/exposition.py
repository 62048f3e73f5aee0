"""Render the service's counters, histograms and gauges in the Prometheus text exposition format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    replace,
    when,
)

from topictables.operators.metrics import compute_latency_histogram
from topictables.operators.registry import filter_active

_RECORDS_METRIC = "topictables_records_written_total"
_LATENCY_METRIC = "topictables_commit_latency_seconds"
_WORKERS_METRIC = "topictables_active_workers"


def build_metric_samples(snapshots: DataFrame, workers: DataFrame) -> DataFrame:
    """Return one row per sample with its `metric`, `table_name` and `le` labels, `value` and formatted `line`."""
    records_written = snapshots.groupBy("table_name").agg(
        F.sum("added_records").alias("n")
    )
    latency = compute_latency_histogram(snapshots).selectExpr(
        "table_name",
        f"""stack(3, '{_LATENCY_METRIC}_bucket', le, double(bucket_count),
                     '{_LATENCY_METRIC}_count', NULL, if(le = '+Inf', double(n_flushes), NULL),
                     '{_LATENCY_METRIC}_sum', NULL, if(le = '+Inf', sum_seconds, NULL)) AS (metric, le, value)""",
    )
    return (
        latency.filter("value IS NOT NULL")
        .union(
            records_written.selectExpr(
                "table_name", f"'{_RECORDS_METRIC}'", "NULL", "double(n)"
            )
        )
        .union(
            filter_active(workers).selectExpr(
                "NULL", f"'{_WORKERS_METRIC}'", "NULL", "double(count(*))"
            )
        )
        .select(
            "metric", "table_name", "le", "value", _format_sample_line().alias("line")
        )
    )


def _format_sample_line() -> Column:
    labels = concat_ws(
        ",", _format_label("table", "table_name"), _format_label("le", "le")
    )
    label_set = when(labels != "", format_string("{%s}", labels)).otherwise("")
    return concat("metric", label_set, lit(" "), col("value").cast("string"))


def _format_label(name: str, column: str) -> Column:
    """Format a label as `name="value"`, escaping backslashes, quotes and newlines. Return null for a null value."""
    escaped = replace(
        regexp_replace(column, r'(["\\])', r"\\$1"), lit("\n"), lit(r"\n")
    )
    return concat(lit(f'{name}="'), escaped, lit('"'))
