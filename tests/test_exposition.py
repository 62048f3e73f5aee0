from tests.support import timestamp_at, create_df, collect_sorted_values
from topictables.operators.exposition import build_metric_samples
from topictables.schemas import SNAPSHOTS_SCHEMA, WORKERS_SCHEMA


def test_samples_use_prometheus_format_with_escaped_labels(spark):
    snapshot = {
        "snapshot_id": 1,
        "table_name": 'a"\\\n',
        "committed_at": timestamp_at(0),
        "added_records": 7,
        "flush_seconds": 0.1,
    }
    lines = collect_sorted_values(
        build_metric_samples(
            create_df(spark, [snapshot], SNAPSHOTS_SCHEMA),
            create_df(spark, [{"status": "running"}], WORKERS_SCHEMA),
        ),
        "line",
    )

    assert len(lines) == 13
    assert set(lines) >= {
        "topictables_active_workers 1.0",
        r'topictables_records_written_total{table="a\"\\\n"} 7.0',
        r'topictables_commit_latency_seconds_bucket{table="a\"\\\n",le="0.05"} 0.0',
        r'topictables_commit_latency_seconds_bucket{table="a\"\\\n",le="0.1"} 1.0',
        r'topictables_commit_latency_seconds_sum{table="a\"\\\n"} 0.1',
    }
