"""Test that skew-safe plans match their reference implementations and spread hot keys across partitions."""

from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lit, row_number, spark_partition_id, struct

from tests.support import assert_same_rows, collect_rows, collect_sorted_values
from topictables.plans import scans
from topictables.plans.forest import Forest
from topictables.plans.joins import Lookup
from topictables.plans.workspace import get_checkpoint_dir
from topictables.settings import BROADCAST_BYTES_CONF, session_setting


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about half its rows on key 0, gaps in `place` and nulls in `value`."""
    rng = Random(7)
    offsets = rng.sample(range(-300, 900), 400)
    rows = [
        (rng.choice([0, rng.randrange(30)]), offset, rng.choice([None, *range(-5, 9)]))
        for offset in offsets
    ]
    return spark.createDataFrame(rows, "key int, place bigint, value bigint")


def build_scan_steps():
    return {
        "number": scans.row_number(),
        "sum": scans.running_sum("value"),
        "max": scans.running_max("value"),
        "min": scans.running_min("value"),
        "total": scans.total("value"),
        "before": scans.lag_struct("value"),
    }


def apply_reference_window(df, partition_keys):
    ordered_window = Window.partitionBy(*partition_keys).orderBy("place")
    return df.withColumns(
        {
            "number": row_number().over(ordered_window),
            "sum": F.sum("value").over(ordered_window),
            "max": F.max("value").over(ordered_window),
            "min": F.min("value").over(ordered_window),
            "total": F.sum("value").over(Window.partitionBy(*partition_keys)),
            "before": lag(struct("value")).over(ordered_window),
        }
    )


def test_scan_by_offset_matches_reference_window(skewed, as_if_huge):
    result_df = scans.scan_by_offset(skewed, ["key"], "place", **build_scan_steps())
    assert_same_rows(
        collect_rows(result_df), collect_rows(apply_reference_window(skewed, ["key"]))
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_sorted_matches_reference_window(skewed, as_if_huge, keys):
    result_df = scans.scan_sorted(skewed, keys, ["place"], **build_scan_steps())
    assert_same_rows(
        collect_rows(result_df), collect_rows(apply_reference_window(skewed, keys))
    )


def test_scan_sorted_handles_empty_input(skewed):
    assert scans.scan_sorted(
        skewed.filter("key < 0"), ["key"], ["place"], **build_scan_steps()
    ).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["0", "1000"], ids=["salted", "partly_broadcast"])
def test_lookup_above_broadcast_threshold_matches_standard_join(
    spark, skewed, as_if_huge, how, limit
):
    facts_df = skewed.withColumn("key", expr("if(key > 20, NULL, key)"))
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e" * 1000)]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, name string")
    with session_setting(spark, BROADCAST_BYTES_CONF, limit):
        joined_df = Lookup(lookup_df).join(facts_df, ["key"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(facts_df.join(lookup_df, "key", how))
    )


def test_lookup_above_broadcast_threshold_spreads_hot_key_across_partitions(
    spark, skewed, as_if_huge
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = Lookup(spark.range(30).selectExpr("int(id) AS key")).join(
            skewed.coalesce(1), ["key"]
        )
        partition_ids = {
            partition_id
            for key, partition_id in joined_df.select(
                "key", spark_partition_id()
            ).collect()
            if key == 0
        }
    assert len(partition_ids) > 1


def test_lookup_broadcast_size_estimate_includes_string_length(spark):
    with session_setting(spark, BROADCAST_BYTES_CONF, "1000"):
        small_lookup, large_lookup = (
            Lookup(spark.range(5).withColumn("text", lit("x" * size)))
            for size in (10, 500)
        )
    assert (small_lookup.is_small, large_lookup.is_small) == (True, False)


def test_lookup_rejects_joins_that_would_duplicate_unmatched_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        Lookup(skewed).join(skewed, ["key"], "full")


def test_forest_matches_recursive_parent_traversal(spark, as_if_huge):
    rng = Random(3)
    nodes = {}
    for node in range(300):
        parent = rng.choice(
            [node - 2] * 40 + [node - 6, node - 40, node - 1, node + 2, None]
        )
        nodes[node] = ("ab"[node % 2], node, parent, rng.randrange(9))

    def get_path_from_root(node):
        scope, _, parent, _ = nodes[node]
        has_valid_parent = (
            parent in nodes and parent < node and nodes[parent][0] == scope
        )
        return [*get_path_from_root(parent), node] if has_valid_parent else [node]

    paths = {node: get_path_from_root(node) for node in nodes}
    head_by_root = {path[0]: node for node, path in paths.items()}
    forest = Forest(
        spark.createDataFrame(
            nodes.values(), "scope string, node bigint, parent bigint, weight bigint"
        )
    )
    paths_df = forest.paths_to(
        spark.createDataFrame(
            [(head,) for head in head_by_root.values()], "node bigint"
        )
    )

    assert collect_sorted_values(
        paths_df, "node", "root", "depth", "path_sum", "on_path"
    ) == [
        (
            node,
            path[0],
            len(path) - 1,
            sum(nodes[path_node][3] for path_node in path),
            node in paths[head_by_root[path[0]]],
        )
        for node, path in paths.items()
    ]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
