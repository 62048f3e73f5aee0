"""Test the CLI commands in-process against local directories. The malformed payload is synthetic test data."""

import re
import shlex

import pytest

from tests.support import (
    FileStreamFeeder,
    make_order_json,
    record,
    collect_sorted_values,
)
from topictables import cli
from topictables.jobs.catalog import discover_jobs
from topictables.sources.outputs import TableMessageSink

TOPIC = "shop.orders-v2"


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line):
        cli.main(shlex.split(command_line))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def send(spark, tmp_path):
    feed = FileStreamFeeder(spark, tmp_path / "feed")
    return lambda *offsets: feed.send(
        [
            record(n, make_order_json(f"o{n}") if n else "{cut", topic=TOPIC)
            for n in offsets
        ]
    )


def test_materialized_table_can_be_queried_maintained_and_published(
    spark, run, send, tmp_path
):
    table_args = f"shop_orders_v2 --warehouse {tmp_path}"
    for offsets in [(0, 1), (2, 3)]:
        send(*offsets)
        run(
            f"materialize --source {tmp_path}/feed --topic {TOPIC} --warehouse {tmp_path} --drain"
        )

    assert run(f"query {table_args} --limit 1").startswith("shop_orders_v2: 3 rows")
    assert re.findall(r"\bo\d", run(f"query {table_args} --as-of 1")) == ["o1"]
    assert run(f"publish {table_args} --to {tmp_path}/out") == "published 3 orders\n"
    assert collect_sorted_values(
        TableMessageSink(spark, f"{tmp_path}/out/orders").read(), "source_offset"
    ) == [1, 2, 3]
    run(f"compact {table_args}")
    run(f"restore {table_args} 1")
    operations = re.findall(
        "create|append|compact|restore", run(f"history {table_args}")
    )
    assert operations == ["restore", "compact", "append", "append", "create"]


@pytest.mark.parametrize(
    ("payloads", "shown"),
    [
        ("--decoder lenient", r"\| +\| +\| +\|0 "),
        ("--schema 'id bigint, tags array<string>'", r"\|7 +\|\[a\] "),
    ],
)
def test_materializes_topic_with_custom_decoder_or_schema(
    spark, run, tmp_path, payloads, shown
):
    FileStreamFeeder(spark, tmp_path / "feed").send(
        [record(0, '{"id":7,"tags":["a"]}'), record(1, "{cut")] * 2
    )
    run(
        f"materialize --source {tmp_path}/feed --warehouse {tmp_path} --drain {payloads}"
    )
    output = run(f"query orders --warehouse {tmp_path}")
    assert output.startswith("orders: 1 rows")
    assert re.search(shown, output)


def test_registered_topic_can_be_followed_synced_and_stopped(run, send, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}"
    source_arg = f"--source {tmp_path}/feed"
    table_id = run(f"register {TOPIC} {warehouse_arg}").strip()
    with pytest.raises(SystemExit, match=f"already registered as {table_id}"):
        run(f"register {TOPIC} {warehouse_arg}")

    send(0, 1)
    run(f"follow {source_arg} {warehouse_arg} --drain")
    assert re.search(r"running *\|1 ", run(f"list {warehouse_arg}"))

    send(2)
    assert re.search(r"running *\|2 ", run(f"sync {source_arg} {warehouse_arg}"))
    assert "stopping" in run(f"stop {table_id} {warehouse_arg}")
    assert re.search(
        r"stopped *\|2 ", run(f"stop {table_id} {source_arg} {warehouse_arg}")
    )
    assert run(f"query shop_orders_v2 {warehouse_arg}").startswith(
        "shop_orders_v2: 2 rows"
    )
    assert run(f"query shop_orders_v2 {warehouse_arg} --as-of 1").startswith(
        "shop_orders_v2: 1 rows"
    )
    assert 'topictables_records_written_total{table="shop_orders_v2"} 2' in run(
        f"stats {warehouse_arg}"
    )
    run(f"compact shop_orders_v2 {warehouse_arg}")
    run(f"restore shop_orders_v2 1 {warehouse_arg}")
    assert re.findall(
        r"\d rows|\bo\d", run(f"query shop_orders_v2 {warehouse_arg}")
    ) == ["1 rows", "o1"]


def test_metrics_command_publishes_to_both_output_topics(spark, run, send, tmp_path):
    send(0, 1, 2)
    run(
        f"metrics --source {tmp_path}/feed --topic {TOPIC} --state {tmp_path}/state --to {tmp_path}/out --drain"
    )
    assert collect_sorted_values(
        TableMessageSink(spark, f"{tmp_path}/out/orders-placed").read(), "source_offset"
    ) == [1, 2]
    [message] = collect_sorted_values(
        TableMessageSink(spark, f"{tmp_path}/out/product-revenue-metrics").read(),
        "record_value",
    )
    assert message.endswith('"revenue_usd":20.00}')


def test_runs_job_by_name_with_parameters(spark, run, awkward_dir, tmp_path):
    run(f"run latest_rows --data {awkward_dir} --set limit=2 --save {tmp_path}/newest")
    assert set(
        collect_sorted_values(spark.read.parquet(f"{tmp_path}/newest"), "row_no")
    ) == {1, 2}
    assert "orders" not in run(
        f"run table_as_of --data {awkward_dir} --set point=2020-01-01"
    )
    run(f"run dead_letters --data {awkward_dir} --set output={tmp_path}/kept")
    assert (tmp_path / "kept" / "quarantine").exists()


@pytest.mark.parametrize(
    ("assignment", "message"),
    [("output=x", "no parameter 'output'"), ("limit=x", "cannot read")],
)
def test_invalid_job_parameter_exits_with_error(run, assignment, message):
    with pytest.raises(SystemExit, match=message):
        run(f"run latest_rows --data unused --set {assignment}")


def test_lists_all_jobs(run):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(
        discover_jobs()
    )


def test_missing_table_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="no table 'orders'"):
        run(f"query orders --warehouse {tmp_path}")
