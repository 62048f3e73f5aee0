"""Tests for topic jobs with no SQL equivalent, checked against plain Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    collect_rows,
    run_sql,
    stored_rows,
    collect_sorted_values,
)
from topictables.jobs import topics
from topictables.jobs.sql import with_shared_views
from topictables.schemas import ORDER_COLUMNS, PARTITION_KEY, POSITION_KEY
from topictables.settings import DEFAULT_FLUSH_POLICY, FlushPolicy
from topictables.sources.outputs import TableMessageSink

FIELDS = ", ".join(ORDER_COLUMNS)


def reference_flush_batches(data_dir, policy):
    records = run_sql(
        data_dir, "SELECT DISTINCT * FROM topic_records ORDER BY ALL"
    ).to_pylist()
    for partition, partition_records in groupby(records, itemgetter(*PARTITION_KEY)):
        partition_records, batches = list(partition_records), []
        for record, stream_time in zip(
            partition_records,
            accumulate((row["record_ts"] for row in partition_records), max),
            strict=True,
        ):
            if (
                not batches
                or len(batches[-1][1]) == policy.rows
                or stream_time >= batches[-1][0]
            ):
                batches.append((stream_time + timedelta(seconds=policy.seconds), []))
            batches[-1][1].append(record["kafka_offset"])
        for batch_no, (_, offsets) in enumerate(batches, 1):
            yield dict(zip(PARTITION_KEY, partition, strict=True)) | {
                "batch_no": batch_no,
                "first_offset": offsets[0],
                "next_offset": offsets[-1] + 1,
                "n_records": len(offsets),
                "closed_by": (
                    "size"
                    if len(offsets) == policy.rows
                    else "drain" if batch_no == len(batches) else "time"
                ),
            }


def assert_partitioned_by_key(messages_df, num_partitions, *key_columns):
    assignments = collect_sorted_values(
        messages_df.filter("record_key IS NOT NULL"), *key_columns, "out_partition"
    )
    assert len(set(assignments)) == len({assignment[:-1] for assignment in assignments})
    assert set(collect_sorted_values(messages_df, "out_partition")) <= set(
        range(num_partitions)
    )


@pytest.mark.parametrize(
    "policy",
    [DEFAULT_FLUSH_POLICY, FlushPolicy(rows=3, seconds=60)],
    ids=["default", "small"],
)
def test_flush_batches_match_reference_implementation(spark, data_dir, policy):
    assert_same_rows(
        collect_rows(topics.flush_batches(spark, data_dir, policy)),
        reference_flush_batches(data_dir, policy),
    )


def test_hot_key_counts_are_within_error_bounds(spark, data_dir):
    partition_counts = defaultdict(Counter)
    for record in stored_rows(data_dir, "topic_records"):
        if record["record_key"] is not None:
            partition_counts[record["topic"], record["kafka_partition"]][
                record["record_key"]
            ] += 1
    exact_counts = {
        (*partition, key): (n, counts.total())
        for partition, counts in partition_counts.items()
        for key, n in counts.items()
    }
    hot_keys = {
        tuple(row[:3]): row for row in topics.approx_hot_keys(spark, data_dir).collect()
    }

    assert (
        hot_keys.keys()
        >= {
            key
            for key, (n, total) in exact_counts.items()
            if total >= 100 and n >= 0.05 * total
        }
        != set()
    )
    for key, row in hot_keys.items():
        n, total = exact_counts[key]
        assert row.n_deliveries == total >= 100
        assert n >= 0.04 * total
        assert abs(row.approx_count - n) <= 0.01 * total


def test_published_orders_decode_to_stored_orders(spark, data_dir, tmp_path):
    topics.publish_orders(spark, data_dir, str(tmp_path), partitions=2)
    retried_df = topics.publish_orders(spark, data_dir, str(tmp_path), partitions=2)
    expected_sql = f"""SELECT table_name AS topic, kafka_partition AS source_partition, kafka_offset AS source_offset,
                        customer_id AS record_key, {FIELDS} FROM first_copies"""

    assert_matches_sql(
        retried_df.drop("out_partition", "record_value"),
        data_dir,
        with_shared_views(expected_sql),
    )
    assert_partitioned_by_key(retried_df, 2, "topic", "record_key")
    files = sorted(TableMessageSink(spark, str(tmp_path)).read().inputFiles())
    sort_key = itemgetter("topic", "out_partition", "source_partition", "source_offset")
    write_order = [
        sort_key(message)
        for file in files
        for message in pq.read_table(file).to_pylist()
    ]
    assert write_order == sorted(write_order)


def test_forwarded_orders_decode_to_source_orders(spark, data_dir):
    expected_sql = f"""SELECT kafka_partition, kafka_offset, record_key, {FIELDS} FROM readable_orders
                 WHERE topic = 'orders' AND status = 'PLACED'"""
    forwarded_df = topics.forward_placed_orders(spark, data_dir)
    assert_matches_sql(
        forwarded_df.drop("record_value"), data_dir, with_shared_views(expected_sql)
    )


def test_rekey_preserves_payloads_and_assigns_sequence_numbers_per_product(
    spark, data_dir, tmp_path
):
    sequence_sql = """SELECT topic, kafka_partition, kafka_offset, product_id AS record_key, record_ts, price,
                         row_number() OVER (PARTITION BY topic, product_id
                                            ORDER BY record_ts, kafka_partition, kafka_offset) AS key_seq
                  FROM sales"""
    payloads_sql = """SELECT DISTINCT topic, kafka_partition, kafka_offset, record_value
                  FROM topic_records SEMI JOIN sales USING (topic, kafka_partition, kafka_offset)"""
    rekeyed_df = topics.rekey_by_product(spark, data_dir, str(tmp_path))

    assert_matches_sql(
        rekeyed_df.drop("out_partition"), data_dir, with_shared_views(sequence_sql)
    )
    assert_partitioned_by_key(rekeyed_df, 3, "record_key")
    written_df = (
        TableMessageSink(spark, str(tmp_path))
        .read()
        .select(*POSITION_KEY, "record_value")
    )
    assert_matches_sql(written_df, data_dir, with_shared_views(payloads_sql))


def test_adjacent_time_range_scans_have_no_overlap_or_gap(spark, awkward_dir):
    def scan_positions(start, end):
        return collect_sorted_values(
            topics.topic_range_scan(
                spark, awkward_dir, timestamp_at(start), timestamp_at(end)
            ),
            *POSITION_KEY,
        )

    early = scan_positions(-9000, 0)
    late = scan_positions(0, 9000)
    assert early and late
    assert sorted(early + late) == scan_positions(-9000, 9000)


def test_range_scan_accepts_offset_bounds(spark, awkward_dir):
    ranges_df = spark.sql(
        "SELECT 'orders' AS topic, 7 AS kafka_partition, 2L AS start_offset, 5L AS end_offset"
    )
    assert collect_sorted_values(
        topics.topic_range_scan(spark, awkward_dir, ranges=ranges_df), "kafka_offset"
    ) == [2, 3, 4]
