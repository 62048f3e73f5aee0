"""Small test cases with expected results computed by hand, independently of the jobs and their SQL."""

from datetime import date

import pytest

from tests.support import (
    timestamp_at,
    make_order_json,
    record,
    collect_rows,
    write_dataset,
)
from topictables.jobs.catalog import discover_jobs

SECONDS_PER_DAY = 86_400
MIDNIGHT = -SECONDS_PER_DAY // 2
TODAY = date(2025, 3, 10)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, columns, **tables):
        result = collect_rows(
            discover_jobs()[job_name](spark, write_dataset(tmp_path, **tables))
        )
        return sorted(tuple(row[name] for name in columns.split()) for row in result)

    return run_job


def stored(snapshot_id, *offsets, **overrides):
    defaults = {
        "table_name": "t",
        "order_id": "o",
        "quantity": 1,
        "price": 1.0,
        "kafka_partition": 0,
    }
    return [
        defaults | {"snapshot_id": snapshot_id, "kafka_offset": offset} | overrides
        for offset in offsets
    ]


def snapshot(snapshot_id, seconds=0, parent_id=None):
    defaults = {
        "table_name": "t",
        "table_id": "a",
        "added_records": 1,
        "file_bytes": 100,
    }
    return defaults | {
        "snapshot_id": snapshot_id,
        "committed_at": timestamp_at(seconds),
        "parent_id": parent_id,
    }


def test_consumer_lag(run):
    registry_defaults = {
        "topic": "orders",
        "table_name": "t",
        "status": "running",
        "records_written": 0,
        "created_at": timestamp_at(0),
    }
    committed_offsets = [("b", 9), ("c", 16), ("c", 11), ("d", 16), ("e", 17)]
    commit_defaults = {
        "topic": "orders",
        "kafka_partition": 0,
        "committed_at": timestamp_at(0),
    }
    assert run(
        "consumer_lag",
        "table_id saved_offset end_offset n_pending oldest_pending_ts lag_state",
        topic_records=[
            record(10, None, 1),
            record(12, None, 9),
            record(12, None, 9),
            record(15, None, 5),
        ],
        table_registry=[
            registry_defaults | {"table_id": table_id} for table_id in "abcde"
        ],
        offset_commits=[
            commit_defaults | {"commit_id": n, "table_id": c[0], "next_offset": c[1]}
            for n, c in enumerate(committed_offsets)
        ],
    ) == [
        ("a", None, 16, 3, timestamp_at(1), "new"),
        ("b", 9, 16, 3, timestamp_at(1), "expired"),
        ("c", 11, 16, 2, timestamp_at(5), "behind"),
        ("d", 16, 16, 0, None, "caught_up"),
        ("e", 17, 16, 0, None, "ahead"),
    ]


def test_revenue_spikes(run):
    # Minute 4 has too short a baseline, minute 5 only equals the threshold, and minute 61's baseline excludes minute 0.
    prices = {0: 1, 1: 1, 2: 1, 3: 1, 4: 6, 5: 6, 61: 9.01}
    records = [
        record(minute, make_order_json(price=price), 60 * minute)
        for minute, price in prices.items()
    ]
    columns = "window_start revenue_cents n_baseline baseline_cents"
    assert run("revenue_spikes", columns, topic_records=records) == [
        (timestamp_at(3660), 901, 5, 1500)
    ]


def test_revenue_changelog(run):
    sales = [
        (0, 0, 30, 1),
        (0, 1, 10, 2),
        (0, 2, 60, 4),
        (0, 3, 59, 8),
        (1, 0, 10, 16),
        (1, 0, 10, 16),
    ]
    records = [
        record(offset, make_order_json(price=price), seconds, kafka_partition=partition)
        for partition, offset, seconds, price in sales
    ]
    updates = run(
        "revenue_changelog",
        "kafka_partition kafka_offset update_no revenue",
        topic_records=records,
    )
    assert updates == [(0, 0, 3, 19), (0, 1, 1, 2), (0, 2, 1, 4), (1, 0, 2, 18)]


def test_table_freshness(run):
    rows = [
        row
        for delay in range(-1, 19)
        for row in stored(1, delay + 1, event_time=timestamp_at(-delay))
    ]
    rows += (
        stored(1, 50)
        + stored(2, 0, 50, event_time=timestamp_at(-999))
        + stored(3, 60, event_time=timestamp_at(-999))
    )
    columns = "commit_date n_records n_negative p50_us p95_us p99_us max_us"
    actual = run(
        "table_freshness",
        columns,
        order_rows=rows,
        table_snapshots=[snapshot(1), snapshot(2)],
    )
    assert actual == [(TODAY, 20, 1, 8_000_000, 17_000_000, 18_000_000, 18_000_000)]


def test_worker_error_episodes(run):
    defaults = {"table_id": "a", "topic": "t", "table_name": "t", "records_written": 0}
    reports = [
        defaults
        | {
            "polled_at": timestamp_at(n),
            "status": "error" if flag == "x" else "running",
            "error_text": str(n),
        }
        for n, flag in enumerate(".xx.x.x.x.x..xxx")
    ]
    columns = "episode_no n_reports error_text ended_at over_limit"
    actual = run("worker_error_episodes", columns, worker_reports=reports * 2)
    assert actual[:1] + actual[4:] == [
        (1, 2, "1", timestamp_at(3), False),
        (5, 1, "10", timestamp_at(11), False),
        (6, 3, "13", None, True),
    ]


def test_incremental_table_read(run):
    commit_times = [
        MIDNIGHT - 2 * SECONDS_PER_DAY,
        MIDNIGHT - 2 * SECONDS_PER_DAY + 1,
        MIDNIGHT,
        MIDNIGHT + 1,
    ]
    assert run(
        "incremental_table_read",
        "kafka_offset snapshot_id",
        order_rows=stored(0, 3)
        + stored(1, 1)
        + stored(2, 1, 2)
        + stored(3, 2, 3)
        + stored(4, 4),
        table_snapshots=[
            snapshot(snapshot_id, seconds)
            for snapshot_id, seconds in enumerate(commit_times, 1)
        ],
    ) == [(2, 2), (3, 3)]


def test_rollback_tables(run):
    branched_snapshots = [
        snapshot(1, -SECONDS_PER_DAY),
        snapshot(2, -SECONDS_PER_DAY, 1),
        snapshot(3, MIDNIGHT, 1),
        snapshot(4, MIDNIGHT + 1, 3),
    ]
    other_snapshots = [snapshot(5, -SECONDS_PER_DAY, 99), snapshot(6, 0)]
    rows = [row for snapshot_id in range(1, 8) for row in stored(snapshot_id, 0)]
    assert run(
        "rollback_tables",
        "snapshot_id",
        order_rows=rows,
        table_snapshots=branched_snapshots + other_snapshots,
    ) == [(1,), (3,), (5,)]


def test_unreachable_files(run):
    assert run(
        "unreachable_files",
        "snapshot_id reason file_bytes n_rows n_only_copies",
        order_rows=stored(1, 0) + stored(2, 1, 2, 3) + stored(4, 1) + stored(5, 0, 3),
        table_snapshots=[
            snapshot(1),
            *(snapshot(snapshot_id, parent_id=1) for snapshot_id in (2, 3, 4)),
        ],
    ) == [(2, "rolled_back", 100, 3, 2), (5, "uncommitted", None, 2, 1)]


def test_latest_rows_reads_older_files_when_latest_row_count_is_overstated(run):
    snapshots = [snapshot(1), snapshot(2), snapshot(3) | {"added_records": 500}]
    rows = stored(1, *range(30)) + stored(3, 40, 41) + stored(4, 50)
    actual = run(
        "latest_rows", "row_no kafka_offset", order_rows=rows, table_snapshots=snapshots
    )
    assert actual == list(enumerate([41, 40, *range(29, 11, -1)], 1))


def test_order_funnel(run):
    events = [
        ("a", "PLACED", timestamp_at(0)),
        ("a", "PLACED", timestamp_at(SECONDS_PER_DAY)),
        ("a", "DELIVERED", None),
        ("a", "DELIVERED", timestamp_at(9)),
    ]
    events += [
        ("b", "PLACED", timestamp_at(MIDNIGHT)),
        ("b", "CONFIRMED", timestamp_at(-SECONDS_PER_DAY)),
        ("b", "cancelled", timestamp_at(1)),
    ]
    events += [
        ("c", "PLACED", None),
        ("c", "SHIPPED", timestamp_at(0)),
        ("", "PLACED", timestamp_at(0)),
    ]
    rows = [
        stored(1, offset, order_id=e[0], status=e[1], event_time=e[2])[0]
        for offset, e in enumerate(events)
    ]
    columns = (
        "placed_date n_placed n_confirmed n_shipped n_delivered n_cancelled n_open"
    )
    assert run("order_funnel", columns, order_rows=rows) == [(TODAY, 2, 1, 0, 1, 0, 1)]


def test_top_products_ranks_amounts_that_overflow_int64(run):
    first_hour_sales = [
        ("a", 5.0),
        ("b", 1e17),
        ("c", 1e18),
        ("d", 1e308),
        ("d", 1e308),
        ("e", 1.5e308),
        ("e", 1e308),
    ]
    sales = [(0, *sale) for sale in first_hour_sales] + [
        (3600, "a", 5e16),
        (3600, "b", 6e16),
        (7200, "a", 5.0),
    ]
    records = [
        record(offset, make_order_json(product_id=product_id, price=price), seconds)
        for offset, (seconds, product_id, price) in enumerate(sales)
    ]
    columns = "hour_start place product_id revenue_cents hour_cents"
    assert run("top_products_per_hour", columns, topic_records=records) == [
        *(
            (timestamp_at(0), rank, product_id, None, None)
            for rank, product_id in enumerate("edcb", 1)
        ),
        (timestamp_at(0), 5, "a", 500, None),
        (timestamp_at(3600), 1, "b", 6 * 10**18, None),
        (timestamp_at(3600), 2, "a", 5 * 10**18, None),
        (timestamp_at(7200), 1, "a", 500, 500),
    ]
