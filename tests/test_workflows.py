"""Tests for workflows that modify stored tables: results, idempotency and recovery from interruption."""

import hashlib
import re
from operator import itemgetter

import pytest

from tests.plain import leading_object
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    stored_rows,
    collect_sorted_values,
    write_dataset,
)
from topictables.jobs.ingestion import materialize_from_saved_offsets, stop_and_drain
from topictables.jobs.sql import load_equivalent_sql, with_shared_views
from topictables.jobs.tables import compact_small_files
from topictables.schemas import REGISTRY_SCHEMA
from topictables.sources.datasets import read_table
from topictables.tables.table import Table
from topictables.tables.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def reference_register_responses(data_dir, new_ids):
    registrations = sorted(
        stored_rows(data_dir, "table_registry"),
        key=itemgetter("created_at", "table_id"),
        reverse=True,
    )
    table_by_topic = {
        row["topic"]: (row["table_name"], row["table_id"]) for row in registrations
    }
    for request in sorted(
        stored_rows(data_dir, "register_requests"), key=itemgetter("request_id")
    ):
        body = leading_object(request["request_body"]) or {}
        topic = body.get("topic")
        table_name = body.get("table_name")
        if not (
            topic and isinstance(topic, str) and isinstance(table_name, str | None)
        ):
            yield request["request_id"], 400, None, None, None
        elif topic in table_by_topic:
            yield request["request_id"], 409, topic, *table_by_topic[topic]
        else:
            table_by_topic[topic] = (
                table_name or re.sub("[.-]", "_", topic),
                new_ids[topic],
            )
            yield request["request_id"], 201, topic, *table_by_topic[topic]


@pytest.mark.parametrize("job", [materialize_from_saved_offsets, stop_and_drain])
def test_second_run_is_noop(spark, awkward_dir, tmp_path, job):
    assert not job(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert job(spark, awkward_dir, str(tmp_path)).isEmpty()


def test_compaction_preserves_committed_rows_without_increasing_file_count(
    spark, data_dir
):
    expected_sql = """SELECT table_name, count(DISTINCT snapshot_id) AS n_source_files, count(*) AS n_rows,
                        count(DISTINCT (kafka_partition, kafka_offset)) AS n_records,
                        sum(quantity)::BIGINT AS total_quantity,
                        min(event_time) AS min_event_time, max(event_time) AS max_event_time
                 FROM committed_rows GROUP BY ALL"""
    summary_df = compact_small_files(spark, data_dir, target_bytes=4000)
    assert_matches_sql(
        summary_df.drop("n_files"), data_dir, with_shared_views(expected_sql)
    )
    file_counts = collect_sorted_values(summary_df, "n_files", "n_source_files")
    assert all(1 <= after <= before for after, before in file_counts)
    assert 1 < max(file_counts)[0] < max(file_counts)[1]


def test_compacting_empty_dataset_returns_no_tables(spark, tmp_path):
    assert compact_small_files(spark, write_dataset(tmp_path)).isEmpty()
