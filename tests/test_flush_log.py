"""Test that ingestion logs each flush exactly once and derives its metrics from the flush log."""

import time
from collections import Counter

import pytest

from tests.support import make_order_json, record, collect_rows, run_sql
from topictables.jobs.ingestion import own_ingestion_metrics
from topictables.jobs.sql import load_equivalent_sql


def make_order_records(*offsets):
    return [record(offset, make_order_json()) for offset in offsets]


def test_metrics_report_row_count_per_registered_table(spark, data_dir):
    expected = Counter(
        run_sql(data_dir, load_equivalent_sql("materialize_registered_topics"))[
            "table_name"
        ].to_pylist()
    )
    metrics = collect_rows(own_ingestion_metrics(spark, data_dir))
    assert Counter(
        (row["table_name"], row["records_total"]) for row in metrics
    ) == dict.fromkeys(expected.items(), 9)
    for row in metrics:
        assert row["bucket_count"] == (row["sum_seconds"] <= float(row["le"]))
        assert row["n_flushes"] == 1 and row["sum_seconds"] > 0
