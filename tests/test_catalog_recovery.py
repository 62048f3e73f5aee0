"""Test that a restart completes an interrupted catalog table batch, decoding it again only if records are missing.

The malformed payloads are synthetic test data.
"""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql.functions import assert_true, isnull

from tests.support import (
    FileStreamFeeder,
    make_order_json,
    record,
    collect_sorted_values,
)
from topictables.operators.codecs import JSON
from topictables.schemas import MULTI_TOPIC_ORDERS_SCHEMA, ORDER_SCHEMA
from topictables.streaming.drills import InterruptedMaterializer
from topictables.streaming.materialize import Materializer
from topictables.tables.catalog import CatalogTable


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamFeeder(spark, tmp_path / "feed")


@pytest.fixture
def ingest(spark, tmp_path):
    """Provide a factory for new job and table instances to simulate restarts. Only records matching `predicate` are decoded."""
    table_name = f"recovery_{uuid.uuid4().hex}.orders"

    def create_job(
        job_class=Materializer, predicate="true", schema=MULTI_TOPIC_ORDERS_SCHEMA
    ):
        table = CatalogTable(
            spark, table_name, schema, namespace_location=f"{tmp_path}/catalog"
        )
        return job_class(
            spark,
            f"{tmp_path}/job",
            table,
            replace(JSON, decode=lambda df: JSON.decode(df.filter(predicate))),
        )

    return create_job


def make_order_records(*offsets, **overrides):
    return [
        record(offset, make_order_json(f"o{offset}"), **overrides) for offset in offsets
    ]


def test_fully_written_batch_is_not_decoded_again(feed, ingest):
    ingest().drain(feed.send(make_order_records(0)))
    edge_case_records = [
        record(2, "{cut"),
        record(3, None),
        record(4, make_order_json("", status=None), record_key=None),
    ]
    ingest(InterruptedMaterializer).crash(
        feed.send(make_order_records(0, 1, 1, 63, 64) + edge_case_records)
    )

    job = ingest(
        predicate=assert_true(isnull("record_value"), "decoded again").isNull()
    ).drain(feed.source)
    assert collect_sorted_values(job.table.read(), "kafka_offset") == [0, 1, 4, 63, 64]
    assert collect_sorted_values(job.quarantine.read(), "kafka_offset") == [2, 3]
    job = ingest().drain(feed.send(make_order_records(1, 64, 65) + edge_case_records))
    assert collect_sorted_values(
        job.audit(), "n_rows", "n_offsets", "n_rejected", "next_offset"
    ) == [(6, 6, 2, 66)]


@pytest.mark.parametrize(
    "position",
    [
        {"kafka_offset": 63},
        {"kafka_partition": 1},
        {"topic": "Orders"},
        {"topic": None},
        {"kafka_partition": None},
    ],
)
def test_restart_recovers_record_missing_after_crash(feed, ingest, position):
    feed.send(
        [
            *make_order_records(0, 1, 1),
            record(2, "{cut"),
            record(0, make_order_json("left out"), record_key="c2", **position),
        ]
    )
    ingest(InterruptedMaterializer, predicate="record_key = 'c1'").crash(feed.source)
    job = ingest().drain(feed.source)
    assert collect_sorted_values(job.table.read(), "order_id") == [
        "left out",
        "o0",
        "o1",
    ]
    assert collect_sorted_values(job.quarantine.read(), "kafka_offset") == [2]


def test_null_offset_record_is_not_stored_before_or_after_restart(feed, ingest):
    ingest(InterruptedMaterializer).crash(feed.send(make_order_records(0, None)))
    assert collect_sorted_values(
        ingest().drain(feed.source).table.read(), "order_id"
    ) == ["o0"]


def test_batch_replay_is_idempotent_without_offset_columns(feed, ingest):
    ingest(InterruptedMaterializer, schema=ORDER_SCHEMA).crash(
        feed.send(make_order_records(0) + make_order_records(0, kafka_partition=1))
    )
    assert collect_sorted_values(
        ingest(schema=ORDER_SCHEMA).drain(feed.source).table.read(), "order_id"
    ) == ["o0", "o0"]
