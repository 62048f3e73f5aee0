"""Test streaming failures, restarts, checkpoints and late data. Malformed payloads are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FileStreamFeeder,
    assert_matches_sql,
    timestamp_at,
    make_order_json,
    record,
    collect_sorted_values,
)
from topictables.jobs.ingestion import ingest_progress_log
from topictables.jobs.sql import with_shared_views
from topictables.settings import BROADCAST_BYTES_CONF, FlushPolicy, session_setting
from topictables.sources.folders import TopicFolder
from topictables.sources.outputs import TableMessageSink
from topictables.streaming.app import build_metrics_application
from topictables.streaming.job import ForeignCheckpoint
from topictables.streaming.materialize import (
    Deduplicator,
    RoutedMaterializer,
    TopicMaterializer,
)
from topictables.streaming.orders import ConfirmationMatcher, CustomerSessionizer
from topictables.streaming.progress import ProgressLog
from topictables.streaming.revenue import TumblingRevenue
from topictables.tables.warehouse import Warehouse

NOON_MS = int(timestamp_at(0).timestamp() * 1000)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamFeeder(spark, tmp_path / "feed")


@pytest.fixture
def ingest(spark, tmp_path):
    """Return a factory that creates a new job instance on each call to simulate a process restart."""
    return lambda table="orders", topic="orders": TopicMaterializer(
        topic, table, Warehouse(spark, f"{tmp_path}/lake")
    )


def make_sale_record(offset, seconds, price, **envelope):
    return record(offset, make_order_json(price=price), seconds, **envelope)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_deduplicates_within_and_across_batches(spark, feed, tmp_path, broadcast_bytes):
    batches = [
        [1, 2, 64],
        [2, 3, 3, 63, 63, 65, 65, 65, 66, 200],
        [0, 1, 1, 200, 2**40],
    ]
    feed.send(
        *(
            [record(offset, None, -offset % 999) for offset in offsets]
            for offsets in batches
        )
    )
    with session_setting(spark, BROADCAST_BYTES_CONF, broadcast_bytes):
        job = Deduplicator(spark, f"{tmp_path}/job").drain(feed.source)
    assert collect_sorted_values(job.table.read(), "kafka_offset") == [
        0,
        1,
        2,
        3,
        63,
        64,
        65,
        66,
        200,
        2**40,
    ]


def test_routes_records_to_all_tables_registered_for_topic(spark, feed, tmp_path):
    routes_df = spark.sql(
        "SELECT 'orders' AS topic, stack(2, 'a', 'one', 'b', 'two') AS (table_id, table_name)"
    )
    feed.send(
        [
            make_sale_record(0, 0, 1),
            record(1, "{cut"),
            record(1, "{cut"),
            record(1, "{cut", topic="unrouted"),
        ]
    )
    catch_up = (
        RoutedMaterializer(routes_df, Warehouse(spark, f"{tmp_path}/lake"), feed.source)
        .drain(feed.source)
        .catch_up
    )
    assert dict(catch_up.tables.row_counts().collect()) == {"one": 1, "two": 1}
    assert collect_sorted_values(
        catch_up.quarantine.read(), "table_name", "kafka_offset"
    ) == [("one", 1), ("two", 1)]


def test_stream_commits_at_row_threshold_before_flush_interval(feed, ingest):
    job = ingest()
    query = job.start(feed.source, flush=FlushPolicy(rows=1, seconds=3600))
    try:
        for offset in range(2):
            feed.send(
                [
                    make_sale_record(offset, 0, 1),
                    make_sale_record(offset, 0, 1, topic="Orders"),
                ]
            )
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.table.row_count() == offset + 1
    finally:
        query.stop()


def test_reads_late_file_with_old_modification_time(spark, feed, tmp_path):
    job = Deduplicator(spark, f"{tmp_path}/job")
    feed.send([record(0, None)])
    (tmp_path / "feed" / "1.parquet").touch()
    job.drain(feed.source).drain(feed.send([record(1, None)]))
    assert job.table.row_count() == 2


def test_rejects_checkpoint_that_does_not_match_table_and_topic(feed, ingest, tmp_path):
    checkpoint = f"{tmp_path}/checkpoint"
    ingest().drain(feed.send([make_sale_record(0, 0, 1)]), checkpoint)
    mismatches = [
        (ingest("other"), checkpoint),
        (ingest(topic="other"), checkpoint),
        (ingest(), f"{tmp_path}/fresh"),
    ]
    for job, job_checkpoint in mismatches:
        with pytest.raises(ForeignCheckpoint):
            job.drain(feed.source, job_checkpoint)


@pytest.mark.parametrize(
    ("n_files", "path"),
    [(1, "feed/1.parquet"), (1, "feed"), (2, "feed"), (4, "feed"), (9, "feed")],
)
def test_splits_backlog_into_at_least_requested_batch_count(
    spark, feed, tmp_path, n_files, path
):
    feed.send(
        *(
            [record(offset, None) for offset in range(file_index, 36, n_files)]
            for file_index in range(n_files)
        )
    )
    backlog = TopicFolder(spark, f"{tmp_path}/{path}").in_batches(
        3, f"{tmp_path}/scratch"
    )
    assert len(backlog.read().inputFiles()) > 2 * backlog.files_per_batch
    assert collect_sorted_values(backlog.read(), "kafka_offset") == list(range(36))
    assert (tmp_path / "scratch").exists() == (n_files < 3)


class FlakyOutput:
    """Fake sink that fails the first `failures` publish calls, then succeeds."""

    def __init__(self, failures):
        self.failures = failures

    def publish(self, messages, order, batch):
        self.failures -= 1
        if self.failures >= 0:
            raise ConnectionError("broker away")
        return messages.count()


def test_branch_failure_reports_branch_name_and_is_logged(spark, feed, tmp_path):
    progress = ProgressLog(spark, f"{tmp_path}/progress")
    application = build_metrics_application(
        spark, f"{tmp_path}/state", FlakyOutput(1), FlakyOutput(0)
    )
    with pytest.raises(
        StreamingQueryException, match="branch orders-placed failed in batch 0"
    ):
        application.drain(feed.send([make_sale_record(0, 0, 1)]), progress=progress)
    [attempt] = progress.read().collect()
    assert (attempt.status, attempt.rows_read, attempt.rows_written) == (
        "failed",
        1,
        None,
    )
    assert "broker away" in attempt.error_text


def test_closes_windows_per_partition_and_publishes_updates(spark, feed, tmp_path):
    sink = TableMessageSink(spark, f"{tmp_path}/out")
    feed.send(
        [make_sale_record(0, 59, 0.125), make_sale_record(1, 60, 1)],
        [make_sale_record(2, 59, 100), make_sale_record(0, 0, 2, kafka_partition=1)],
    )
    TumblingRevenue(spark, f"{tmp_path}/job", sink).drain(feed.source)

    def format_message(window_start_ms, revenue):
        return f'{{"product":"p1","window_start_ms":{window_start_ms},"revenue_usd":{revenue}}}'

    assert collect_sorted_values(
        sink.read(), "batch_no", "record_key", "record_value"
    ) == [
        (0, "p1", format_message(NOON_MS, "0.13")),
        (0, "p1", format_message(NOON_MS + 60_000, "1.00")),
        (1, "p1", format_message(NOON_MS, "2.13")),
    ]


def test_publishes_all_products_in_window(spark, feed, tmp_path):
    sink = TableMessageSink(spark, f"{tmp_path}/out", partitions=1)
    feed.send([record(n, make_order_json(product_id=f"p{n}")) for n in range(3)])
    TumblingRevenue(spark, f"{tmp_path}/job", sink).drain(feed.source)
    assert collect_sorted_values(sink.read(), "record_key") == ["p0", "p1", "p2"]


def test_late_purchase_merges_two_sessions(spark, feed, tmp_path):
    job = CustomerSessionizer(spark, f"{tmp_path}/job").drain(
        feed.send([make_sale_record(0, 0, 1), make_sale_record(1, 3600, 2)])
    )
    assert collect_sorted_values(job.sessions.read(), "amount") == [1, 2]
    job.drain(feed.send([make_sale_record(2, 1800, 4)]))
    assert collect_sorted_values(
        job.sessions.read(), "n_records", "n_orders", "amount"
    ) == [(3, 1, 7)]


def test_waiting_order_becomes_overdue_then_confirmed_by_late_event(
    spark, feed, tmp_path
):
    job = ConfirmationMatcher(spark, f"{tmp_path}/job")
    events = [
        make_sale_record(0, 0, 1),
        record(1, json.dumps("ping"), 901),
        record(2, make_order_json(status="CONFIRMED"), 900),
    ]
    outcomes = [
        collect_sorted_values(job.drain(feed.send([event])).outcomes(), "outcome")
        for event in events
    ]
    assert outcomes == [["waiting"], ["overdue"], ["confirmed"]]


def test_progress_log_totals_match_rows_read_and_written(spark, sample_dir):
    log_df = ingest_progress_log(spark, sample_dir)
    assert collect_sorted_values(log_df, "batch_id", "status") == [
        (0, "committed"),
        (1, "committed"),
    ]
    expected_sql = "SELECT (SELECT count(*) FROM topic_records) AS n_read, count(*) AS n_written FROM strict_orders"
    totals_df = log_df.selectExpr(
        "sum(rows_read) AS n_read", "sum(rows_written) AS n_written"
    )
    assert_matches_sql(totals_df, sample_dir, with_shared_views(expected_sql))
