"""Test that snapshot expiry removes snapshots and data files without affecting retained snapshots."""

import pytest

from tests.support import (
    timestamp_at,
    collect_rows,
    collect_sorted_values,
    write_dataset,
)
from topictables.workflows.expiry import WorkingCopy

# Snapshot ID -> (parent ID, commit time). 3 and 4 form an old abandoned branch; 6 is a recent branch
# based on old snapshot 5. 8 is the head of that lineage; 10 is the head of a second with only old snapshots.
SNAPSHOT_HISTORY = {
    1: (None, -9),
    2: (1, -8),
    3: (2, -7),
    4: (3, -6),
    5: (2, -5),
    6: (5, 0),
    7: (2, -1),
    8: (7, 2),
}
SNAPSHOT_HISTORY |= {9: (None, -9), 10: (9, -8)}
# The data file for snapshot 4 is missing, and file 11 was never committed.
FILES = [1, 2, 3, 5, 6, 7, 8, 9, 10, 11]
EXPECTED_REPORT = {
    "table_name": "t",
    "n_kept": 3,
    "n_expired": 7,
    "n_files_deleted": 1,
    "bytes_freed": 300,
    "n_rows_left": 9,
}


@pytest.fixture
def open_copy(spark, tmp_path):
    base_snapshot = {"table_name": "t", "table_id": "a", "added_records": 1}
    base_order = {
        "table_name": "t",
        "order_id": "o",
        "quantity": 1,
        "price": 1.0,
        "kafka_partition": 0,
    }
    data_dir = write_dataset(
        tmp_path / "data",
        table_snapshots=[
            base_snapshot
            | {
                "snapshot_id": n,
                "parent_id": parent_id,
                "committed_at": timestamp_at(seconds),
                "file_bytes": 100 * n,
            }
            for n, (parent_id, seconds) in SNAPSHOT_HISTORY.items()
        ],
        order_rows=[base_order | {"snapshot_id": n, "kafka_offset": n} for n in FILES],
    )
    source_paths = (
        f"{data_dir}/table_snapshots.parquet",
        f"{data_dir}/order_rows.parquet",
    )
    return lambda: WorkingCopy(spark, f"{tmp_path}/copy", *source_paths)


def test_expiry_preserves_retained_snapshots_and_is_idempotent(open_copy):
    assert collect_rows(open_copy().expire(timestamp_at(0))) == [EXPECTED_REPORT]
    working_copy = open_copy()
    assert collect_rows(working_copy.expire(timestamp_at(0))) == [
        EXPECTED_REPORT | {"n_expired": 0, "n_files_deleted": 0, "bytes_freed": 0}
    ]
    offsets_by_snapshot = {
        n: collect_sorted_values(working_copy.read(n), "kafka_offset")
        for n in (5, 6, 8, 10)
    }
    assert offsets_by_snapshot == {5: [], 6: [1, 2, 5, 6], 8: [1, 2, 7, 8], 10: [9, 10]}


def test_later_cutoff_deletes_newly_unreferenced_files(open_copy):
    open_copy().expire(timestamp_at(0))
    report_overrides = {
        "n_kept": 2,
        "n_expired": 1,
        "n_files_deleted": 2,
        "bytes_freed": 1100,
        "n_rows_left": 7,
    }
    assert collect_rows(open_copy().expire(timestamp_at(1))) == [
        EXPECTED_REPORT | report_overrides
    ]
