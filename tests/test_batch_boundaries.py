"""Test that streaming results are unchanged when input is split into batches, with a restart after each."""

from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from tests.support import FileStreamFeeder, assert_matches_sql, stored_rows
from topictables.jobs.catalog import discover_jobs
from topictables.jobs.sql import load_equivalent_sql
from topictables.settings import PARTITION_BYTES_CONF, session_setting
from topictables.sources.datasets import TABLE_SCHEMAS

N_BATCHES = 3


def scattered(rows):
    """Split rows into batches in random order, so duplicates can span batches."""
    rows = Random(5).sample(rows, len(rows))
    return [rows[batch_index::N_BATCHES] for batch_index in range(N_BATCHES)]


def in_offset_order(records):
    """Split records into batches in per-partition offset order; later batches redeliver some earlier records."""
    partitions = defaultdict(list)
    batches = [[] for _ in range(N_BATCHES)]
    for record in sorted(records, key=lambda record: record["kafka_offset"]):
        partitions[record["topic"], record["kafka_partition"]].append(record)
    for partition in partitions.values():
        for index, record in enumerate(partition):
            batches[index * N_BATCHES // len(partition)].append(record)
    return [batches[0], *(batch + batches[0][::9] for batch in batches[1:])]


def in_time_order(rows):
    rows = sorted(rows, key=lambda row: row.get("record_ts") or row["polled_at"])
    batch_size = len(rows) // N_BATCHES + 1
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


@pytest.mark.parametrize(
    ("name", "streamed", "cut"),
    [
        ("materialize_orders_topic", "topic_records", scattered),
        ("materialize_registered_topics", "topic_records", scattered),
        ("dedupe_records_stream", "topic_records", scattered),
        ("broker_to_catalog_ingest", "topic_records", scattered),
        ("product_revenue_stream", "topic_records", in_offset_order),
        ("revenue_state_lookup", "topic_records", in_offset_order),
        ("revenue_hopping_stream", "topic_records", scattered),
        ("order_state_upsert_stream", "topic_records", scattered),
        ("order_confirmation_stream", "topic_records", scattered),
        ("order_confirmation_stream", "topic_records", in_time_order),
        ("customer_sessions_stream", "topic_records", scattered),
        ("customer_sessions_stream", "topic_records", in_time_order),
        ("price_check_stream", "topic_records", scattered),
        ("upsert_saved_offsets", "offset_commits", scattered),
        ("worker_progress_stream", "worker_reports", scattered),
        ("worker_progress_stream", "worker_reports", in_time_order),
    ],
)
def test_incremental_result_matches_sql_over_full_input(
    spark, awkward_dir, tmp_path, name, streamed, cut
):
    feed = FileStreamFeeder(
        spark, tmp_path / "data" / f"{streamed}.parquet", TABLE_SCHEMAS[streamed]
    )
    for table in TABLE_SCHEMAS.keys() - {streamed}:
        (tmp_path / "data" / f"{table}.parquet").symlink_to(
            Path(awkward_dir, f"{table}.parquet")
        )

    # Use a small partition size so later batches see split state buckets, as in a long-running stream.
    with session_setting(spark, PARTITION_BYTES_CONF, "2500"):
        for batch in cut(stored_rows(awkward_dir, streamed)):
            feed.send(batch)
            result_df = discover_jobs()[name](
                spark, f"{tmp_path}/data", output=f"{tmp_path}/output"
            )

    assert_matches_sql(result_df, awkward_dir, load_equivalent_sql(name))
