"""Check the core jobs' physical plans for scan, parse and shuffle costs that timing small inputs would miss."""

import re

import pytest

from topictables.jobs.catalog import discover_jobs
from topictables.settings import session_setting


@pytest.fixture
def final_plan(spark, sample_dir, capsys):
    def explain_job(job_name):
        with session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
            result_df = discover_jobs()[job_name](spark, sample_dir)
            result_df.collect()
            result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain_job


@pytest.mark.parametrize("name", ["late_records", "grace_period_losses"])
def test_payloads_are_scanned_once_and_not_shuffled(final_plan, name):
    plan = final_plan(name)
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange .*record_value", plan)


@pytest.mark.parametrize("name", ["decode_orders_strict", "topic_range_scan"])
def test_deduplication_runs_in_jvm_with_one_shuffle_on_position_key(final_plan, name):
    plan = re.sub(r"#\d+L?", "", final_plan(name))
    assert "Python" not in plan
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) == [
        "kafka_offset, kafka_partition, topic"
    ]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("topic_range_scan", "kafka_offset"),
        ("table_as_of", "snapshot_id"),
        ("incremental_table_read", "snapshot_id"),
    ],
)
def test_range_predicates_are_pushed_down(final_plan, name, column):
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\({column},.*LessThanOrEqual\({column},",
        final_plan(name),
    )


@pytest.mark.parametrize(
    "name", ["next_offsets", "keys_split_over_partitions", "approx_hot_keys"]
)
def test_offset_and_key_jobs_prune_payload_column(final_plan, name):
    assert "record_value" not in final_plan(name)


def test_latest_rows_applies_limit_before_shuffle(final_plan):
    assert re.search(r"WindowGroupLimit .* 20, Partial", final_plan("latest_rows"))
