"""Compute roots, depths, path sums and ancestors in a forest of arbitrary depth.

A naive traversal needs one self-join per level. Instead, each Arrow batch of adjacent nodes is
first collapsed into connected subtrees within its task. Spark then resolves only the links between
subtrees by pointer jumping, where each join doubles the distance a link spans.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lit

from topictables.plans.workspace import checkpoint_dataframe, checkpoint_with_metrics

_SUBTREE_COLUMNS = ["_piece", "_depth", "_sum", "_enter", "_size"]


class Forest:
    """A set of trees defined by the columns `scope`, `node`, `parent` and `weight`.

    `node` must be unique. A `parent` is valid only if it is a node with a lower ID in the same `scope`;
    nodes without a valid parent are roots. Additional columns are passed through.
    """

    def __init__(self, nodes: DataFrame) -> None:
        self._nodes = checkpoint_dataframe(_collapse_subtrees(nodes))
        self._jumps = list(_iter_pointer_jumps(_find_subtree_links(self._nodes)))

    def traced(self) -> DataFrame:
        """Return every node with its `root`, `depth` and `path_sum` of weights from the root."""
        return self._traced().drop(*_SUBTREE_COLUMNS)

    def paths_to(self, target_nodes: DataFrame) -> DataFrame:
        """Return `traced` with an `on_path` flag marking any number of `target_nodes` and their ancestors."""
        entry_points = self._nodes.join(target_nodes, "node", "left_semi").selectExpr(
            "_piece", "_enter AS _entered_at"
        )
        for links in self._jumps:
            entry_points = (
                entry_points.join(links, "_piece", "left")
                .selectExpr(
                    "stack(2, _piece, _entered_at, _target, _via) AS (_piece, _entered_at)"
                )
                .filter("_piece IS NOT NULL")
                .distinct()
            )
        # A subtree is no larger than an Arrow batch, and a node's descendants follow it in preorder (`_enter`).
        next_entry = F.min("_entered_at").over(
            Window.partitionBy("_piece").orderBy(desc("_enter"))
        )
        is_on_path = coalesce(next_entry < col("_enter") + col("_size"), lit(False))
        return (
            self._traced()
            .join(
                entry_points.withColumn("_enter", col("_entered_at")),
                ["_piece", "_enter"],
                "left",
            )
            .withColumn("on_path", is_on_path)
            .drop("_entered_at", *_SUBTREE_COLUMNS)
        )

    def _traced(self) -> DataFrame:
        if not self._jumps:
            return self._nodes.selectExpr(
                "*", "_piece AS root", "_depth AS depth", "_sum AS path_sum"
            )
        return self._nodes.join(self._jumps[-1], "_piece", "left").selectExpr(
            *self._nodes.columns,
            "coalesce(_target, _piece) AS root",
            "_depth + coalesce(_depth_above, 0) AS depth",
            "_sum + coalesce(_sum_above, 0) AS path_sum",
        )


def _collapse_subtrees(nodes: DataFrame) -> DataFrame:
    """Assign each node to a batch-local subtree, identified by the subtree's root in `_piece`.

    `_enter` is the preorder index within the subtree, so a node and its descendants occupy `[_enter, _enter + _size)`.
    """

    def label_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scopes, subtree_ids, parents, path_sums = (
                batch[c].to_pylist() for c in ("scope", "node", "parent", "weight")
            )
            index_by_node = {
                node: idx
                for idx, node in enumerate(zip(scopes, subtree_ids, strict=True))
            }
            parent_indices = (
                index_by_node.get(parent, len(batch))
                for parent in zip(scopes, parents, strict=True)
            )
            edges = [
                (idx, parent_idx)
                for idx, parent_idx in enumerate(parent_indices)
                if parent_idx < idx
            ]
            depths = [0] * len(batch)
            preorder_indices = [0] * len(batch)
            sizes = [1] * len(batch)
            for idx, parent_idx in reversed(edges):
                preorder_indices[idx] = sizes[parent_idx]
                sizes[parent_idx] += sizes[idx]
            for idx, parent_idx in edges:
                subtree_ids[idx], depths[idx] = (
                    subtree_ids[parent_idx],
                    depths[parent_idx] + 1,
                )
                path_sums[idx] += path_sums[parent_idx]
                preorder_indices[idx] += preorder_indices[parent_idx]
            for name, values in zip(
                _SUBTREE_COLUMNS,
                (subtree_ids, depths, path_sums, preorder_indices, sizes),
                strict=True,
            ):
                batch = batch.append_column(name, pa.array(values, pa.int64()))
            yield batch

    schema = ", ".join(
        [
            nodes.schema.toNullable().toDDL(),
            *(f"{name} bigint" for name in _SUBTREE_COLUMNS),
        ]
    )
    sorted_nodes = nodes.repartitionByRange("scope", "node").sortWithinPartitions(
        "scope", "node"
    )
    return sorted_nodes.mapInArrow(label_subtrees, schema)


def _find_subtree_links(nodes: DataFrame) -> DataFrame:
    """Link each non-root subtree to its parent subtree (`_target`) and its parent node's preorder index (`_via`)."""
    subtree_roots = nodes.filter("node = _piece AND parent < node").select(
        "_piece", "scope", "parent"
    )
    parent_nodes = nodes.selectExpr(
        "scope",
        "node AS parent",
        "_piece AS _target",
        "_enter AS _via",
        "_depth + 1 AS _depth_above",
        "_sum AS _sum_above",
        "true AS _moved",
    )
    return subtree_roots.join(parent_nodes, ["scope", "parent"]).drop("scope", "parent")


def _iter_pointer_jumps(links: DataFrame) -> Iterator[DataFrame]:
    """Yield links spanning 1, 2, 4, ... subtrees, capped at the root. In the last round, all links reach the root."""
    while True:
        links, metrics = checkpoint_with_metrics(links, n_moved=count_if("_moved"))
        if not metrics["n_moved"]:
            return
        yield links
        extended_links = (
            links.filter("_moved")
            .alias("near")
            .join(links.alias("far"), expr("near._target = far._piece"), "left")
            .selectExpr(
                "near._piece",
                "coalesce(far._target, near._target) AS _target",
                "coalesce(far._via, near._via) AS _via",
                "near._depth_above + coalesce(far._depth_above, 0) AS _depth_above",
                "near._sum_above + coalesce(far._sum_above, 0) AS _sum_above",
                "far._piece IS NOT NULL AS _moved",
            )
        )
        links = extended_links.unionByName(links.filter("NOT _moved")).hint("rebalance")
