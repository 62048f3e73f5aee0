"""Test the Kafka adapters against a fake with the connector's columns. The host and records are synthetic."""

import json
import uuid
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from tests.support import collect_sorted_values
from topictables.jobs.ingestion import broker_to_catalog_ingest
from topictables.plans.shipping import register_module_by_value
from topictables.settings import DEFAULT_FLUSH_POLICY
from topictables.sources import broker
from topictables.sources.broker import KafkaSource

register_module_by_value(__name__)

PAYLOADS = [
    b'{"order_id":"a","status":"PLACED"}',
    b"\xff",
    b'{"order_id":"b"}',
    b'{"order_id":"c","status":"PLACED"}',
]


class FakeKafkaReader(DataSourceReader):
    def __init__(self, options):
        self.topics = options["subscribe"].split(",")

    def partitions(self, *_bounds):
        return [InputPartition(0)]

    def read(self, partition):
        for topic, (offset, value) in product(self.topics, enumerate(PAYLOADS)):
            yield b"c1", value, topic, partition.value, offset, datetime(
                2025, 3, 10, tzinfo=UTC
            )


class FakeKafkaStreamReader(FakeKafkaReader, DataSourceStreamReader):
    def initialOffset(self):
        return {"offset": 0}

    def latestOffset(self):
        return {"offset": len(PAYLOADS)}


class FakeKafkaWriter(DataSourceWriter):
    """Writes messages as JSON to the directory given as `kafka.bootstrap.servers`."""

    def __init__(self, options):
        self.options = dict(options)

    def write(self, rows):
        messages = [
            {
                "topic": row.topic,
                "key": row.key,
                "value": json.loads(row.value),
                "acks": self.options["kafka.acks"],
            }
            | {header.key: bytes(header.value).decode() for header in row.headers}
            for row in rows
        ]
        Path(
            self.options["kafka.bootstrap.servers"], f"{uuid.uuid4().hex}.json"
        ).write_text(json.dumps(messages))
        return WriterCommitMessage()


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema):
        Path(self.options["kafka.bootstrap.servers"], "last-read").write_text(
            json.dumps(dict(self.options))
        )
        return FakeKafkaReader(self.options)

    def streamReader(self, schema):
        return FakeKafkaStreamReader(self.options)

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(self.options)


@pytest.fixture
def connector(spark, monkeypatch):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(broker, "CONNECTOR", FakeKafkaDataSource.name())


def test_ingests_topic_into_catalog_table_and_publishes_to_kafka(
    spark, connector, tmp_path
):
    totals_df = broker_to_catalog_ingest(
        spark, "unused", f"{tmp_path}/job", servers=str(tmp_path)
    )
    assert collect_sorted_values(
        totals_df, "topic", "next_offset", "n_stored", "n_rejected"
    ) == [("orders", 4, 3, 1)]

    messages = [
        message
        for file in tmp_path.glob("*.json")
        for message in json.loads(file.read_text())
    ]
    assert [
        (message["source_offset"], message["value"]["order_id"]) for message in messages
    ] == [("0", "a"), ("3", "c")]
    assert {
        (message["topic"], message["key"], message["acks"]) for message in messages
    } == {("orders-placed", "c1", "all")}


def test_batch_read_has_envelope_schema(spark, connector):
    source = KafkaSource(spark, "broker.invalid:9092").subscribe("orders")
    assert source.read().schema == source.schema.toNullable()
    assert source.range_options({"orders": {0: 5}}, None).items() >= {
        ("startingOffsets", '{"orders": {"0": 5}}'),
        ("endingOffsets", "latest"),
    }


def test_flush_policy_delays_trigger_without_limiting_batch_size(spark):
    options = (
        KafkaSource(spark, "broker.invalid:9092")
        .subscribe("a", "b")
        .stream_options(DEFAULT_FLUSH_POLICY)
    )
    assert (options["minOffsetsPerTrigger"], options["maxTriggerDelay"]) == (
        "100",
        "5000ms",
    )
    assert (options["subscribe"], options["startingOffsets"]) == ("a,b", "earliest")
    assert "maxOffsetsPerTrigger" not in options
