"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from topictables.plans.joins import Lookup
from topictables.plans.workspace import checkpoint_dataframe, checkpoint_with_metrics


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, map each node to the smallest node in its component, omitting self-mappings.

    Edges are directed from the larger node to the smaller. In each iteration, a node keeps only its
    smallest neighbor, reconnects its other neighbors to that one, and advances to that neighbor's
    parent (pointer jumping). Path lengths halve, so the iteration count is logarithmic in component size.
    """
    directed_df = edges_df.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges_df = checkpoint_dataframe(directed_df.filter("node != root").distinct())
    while True:
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
        parent_lookup = Lookup(parents_df)
        with_parent_df = parent_lookup.join(edges_df.select("node", "root"), ["node"])
        by_target_df = with_parent_df.select(
            col("node").alias("start"),
            col("root").alias("node"),
            col("smallest").alias("own"),
        )
        two_hop_df = parent_lookup.join(by_target_df, ["node"], "left")
        should_reconnect = col("node") != col("own")
        updated_df = two_hop_df.select(
            when(should_reconnect, col("node")).otherwise(col("start")).alias("node"),
            when(should_reconnect, col("own"))
            .otherwise(coalesce("smallest", "node"))
            .alias("root"),
            (should_reconnect | isnotnull("smallest")).alias("moved"),
        )
        deduplicated_df = updated_df.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        edges_df, metrics = checkpoint_with_metrics(
            deduplicated_df, any_moved=F.max("moved")
        )
        if not metrics["any_moved"]:
            return edges_df.select("node", "root")
