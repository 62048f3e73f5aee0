"""Near-duplicate detection using an exact Jaccard similarity join on word shingles and connected components.

1. Exact duplicates are collapsed into a single node.
2. Signatures partition the inverted index so that every similar pair shares a candidate group. Nodes
   with no possible match are pruned, so their shingles are never shuffled.
3. Groups are split into tiles of bounded size, and DivideSkip finds the similar pairs in each tile.
4. Nodes in split groups are regrouped by their rarest shingles, and those outside the group's largest
   component query all of its tiles. This keeps the cost roughly linear for large clusters of near
   duplicates without missing any matches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from topictables.llm.components import find_connected_components
from topictables.llm.divide_skip import InvertedIndex
from topictables.llm.documents import (
    ROW_KEY,
    join_results,
    build_row_key,
    sanitize_text,
    drop_rejected,
)
from topictables.llm.memory import checkpoint_small_batches
from topictables.llm.shingles import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from topictables.llm.skew import with_key_aggregates
from topictables.llm.words import to_list_array, sizes_to_offsets, iter_chunk_slices
from topictables.plans.joins import Lookup, join_lookup
from topictables.plans.workspace import checkpoint_dataframe

DEFAULT_SIMILARITY = SimilarityConfig()
TILE_DOCS = 512

# When sizing tiles, this many shingles count as one additional document.
_SHINGLES_PER_DOC = 1000
_INITIAL_ATTEMPTS = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_docs: int = TILE_DOCS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (minimum id in its group) and `n_members` (group size).

    Text is split on ASCII whitespace, and A-Z is lowercased. `tile_docs` limits the index size per task
    and does not affect the result.

    Null texts and texts without words have no shingles and never match. Texts are never truncated, and
    the similarity threshold is inclusive. Matching uses only the text, so repeated rows are duplicates
    of each other. `component_id` ignores null ids and is null only if every id in the group is null.
    Empty input returns no rows, and extra columns are ignored.
    """
    return _assign_groups(docs, similarity, tile_docs).select(
        "doc_id", "n_shingles", "component_id", "n_members"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row with the minimum id per group from `find_near_duplicate_groups`, preserving all columns."""
    duplicates = _assign_groups(docs, similarity, TILE_DOCS).filter("n_members > 1")
    decisions = checkpoint_dataframe(duplicates.groupBy(*ROW_KEY, "stays").count())
    # Rows with the same id and text share a row key, so these few need a shuffle to deduplicate.
    is_tied = col("stays") & (col("count") > 1)
    deduplicated = (
        join_results(docs, decisions.filter(is_tied), "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("doc.*")
    )
    return drop_rejected(docs, decisions.filter(~col("stays") | is_tied)).union(
        deduplicated
    )


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, tile_docs: int
) -> DataFrame:
    digest = substring(unhex(sha2(sanitize_text(), 256)), 1, 16)
    texts = docs.select(
        "doc_id",
        *build_row_key(),
        digest.alias("digest"),
        sanitize_text().alias("text"),
    )
    rows = _compute_signatures(texts, similarity)
    roots = _find_component_roots(
        texts, rows.filter("node = row_id"), similarity, tile_docs
    )
    rows = join_lookup(
        rows.select("doc_id", *ROW_KEY, "n_shingles", "node"), roots, ["node"], "left"
    )
    rows = rows.withColumn("root", coalesce("root", "node"))
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_key")
    groups = rows.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("n_members")
    )
    return join_lookup(
        rows, groups.filter("n_members > 1"), ["root"], "left"
    ).withColumns(
        {
            "component_id": coalesce("first.doc_id", "doc_id"),
            "n_members": coalesce("n_members", lit(1)),
            "stays": coalesce("first", sort_key) == sort_key,
        }
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each text with its `n_shingles`, `signatures` and `node` (minimum `row_id` among exact duplicates)."""

    @arrow_udf(
        "n_shingles long, signatures array<struct<spare: int, tokens: array<long>>>"
    )
    def compute_profile(text: pa.Array) -> pa.Array:
        sizes, signatures = [], []
        for shingles in compute_shingle_sets(text, similarity.width):
            sizes.append(len(shingles))
            signatures.append(list(compute_signatures(shingles, similarity.percent)))
        spares = pa.array(
            [spare for classes in signatures for spare, _ in classes], pa.int32()
        )
        tokens = to_list_array(
            [tokens for classes in signatures for _, tokens in classes], np.int64
        )
        classes = pa.StructArray.from_arrays([spares, tokens], ["spare", "tokens"])
        per_doc = pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, signatures))).astype(np.int32), classes
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), per_doc], ["n_shingles", "signatures"]
        )

    rows = texts.withColumn("profile", compute_profile("text")).select(
        "doc_id", *ROW_KEY, "digest", "profile.*"
    )
    rows = checkpoint_small_batches(
        rows.withColumn("row_id", monotonically_increasing_id())
    )
    digests = (
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row_id").alias("node"), count("*").alias("n"))
    )
    rows = join_lookup(rows, digests.filter("n > 1").drop("n"), ["digest"], "left")
    return rows.withColumn("node", coalesce("node", "row_id"))


def _find_component_roots(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, tile_docs: int
) -> DataFrame:
    """Map each matched `node` to the `root` of its connected component."""
    tokens = nodes.select("node", inline("signatures")).select(
        "node", "spare", explode("tokens").alias("token")
    )
    node_sizes = nodes.select("node", "digest", "n_shingles")
    members, has_split_groups = _build_candidate_groups(tokens, node_sizes, tile_docs)
    shingle_sets = _build_shingle_sets(
        texts, members.select("node", "digest").distinct(), similarity.width
    )

    # Assign each member of a split group to two tiles, so that the overlap connects the tiles.
    salts = when(col("n_tiles") > 1, array(lit(0), lit(1))).otherwise(array(lit(0)))
    tile = col("deal") * col("n_tiles") + _salted_bucket("n_tiles", "deal")
    assignments = members.withColumn("deal", explode(salts))
    assignments = assignments.withColumns(
        {"tile": tile, "root": col("node"), "is_indexed": lit(True)}
    )
    roots = find_connected_components(
        _find_similarity_edges(assignments, shingle_sets, similarity.percent)
    )
    if not has_split_groups:
        return roots

    split_nodes = members.filter("n_tiles > 1").select(*node_sizes.columns).distinct()
    suffix_length = expr(
        f"int((size(shingles) * {similarity.percent}L + 99) div 100) - 1"
    )
    shingle_sets = join_lookup(
        shingle_sets, split_nodes.select("node"), ["node"], "left_semi"
    )
    tokens = shingle_sets.withColumn("spare", suffix_length).select(
        "node", "spare", explode("shingles").alias("token")
    )
    members, _ = _build_candidate_groups(tokens, split_nodes, tile_docs)
    edges = _find_similarity_edges(
        _pair_across_tiles(members, roots), shingle_sets, similarity.percent
    )
    return find_connected_components(edges.union(roots))


def _build_candidate_groups(
    tokens: DataFrame, node_sizes: DataFrame, tile_docs: int
) -> tuple[DataFrame, bool]:
    """Return group memberships (`group`, `node`, `n_tiles`) and whether any group spans multiple tiles.

    Uses prefix filtering: similar nodes share more than `spare` tokens, so they still share one after
    each drops its `spare` most frequent tokens. Each token is represented by its anchor, the minimum
    node containing it. Each anchor is then mapped to the minimum node it shares many tokens with, so
    a cluster of near duplicates mostly ends up in one group.
    """
    shared = with_key_aggregates(
        tokens, "token", n_holders=count("*"), anchor=F.min("node")
    ).filter("n_holders > 1")
    counts = (
        shared.repartition("node")
        .groupBy("node", "spare", "n_holders", "anchor")
        .count()
    )
    frequency_window = Window.partitionBy("node", "spare").orderBy(
        desc("n_holders"), desc("anchor")
    )
    flagged = counts.withColumns(
        {
            "is_rare": F.sum("count").over(frequency_window) > col("spare"),
            "is_close": 2
            * F.sum("count").over(Window.partitionBy("node", "spare", "anchor"))
            > col("spare"),
        }
    )
    node_anchors = flagged.groupBy("node").agg(
        collect_set(when(col("is_rare"), col("anchor"))).alias("anchors"),
        F.min(when(col("is_close"), col("anchor"))).alias("leader"),
    )
    node_anchors = checkpoint_dataframe(
        node_anchors.filter(size("anchors") > 0).join(node_sizes, "node")
    )
    leaders = node_anchors.filter("leader < node").select(
        col("node").alias("anchor"), "leader"
    )
    anchors = node_anchors.select(
        *node_sizes.columns, explode("anchors").alias("anchor")
    )
    joined = join_lookup(anchors, leaders, ["anchor"], "left")
    members = checkpoint_dataframe(
        joined.select(
            *node_sizes.columns, coalesce("leader", "anchor").alias("group")
        ).distinct()
    )

    weighted_size = F.sum(
        least(1 + col("n_shingles") / _SHINGLES_PER_DOC, lit(tile_docs / 2))
    )
    groups = members.groupBy("group").agg(
        ceil(weighted_size / tile_docs).alias("n_tiles"), count("*").alias("n")
    )
    lookup = Lookup(groups.filter("n > 1").drop("n"), most_tiles=F.max("n_tiles"))
    return lookup.join(members, ["group"]), (lookup.measured["most_tiles"] or 0) > 1


def _salted_bucket(count_col: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("node", *salt_cols), col(count_col))


def _pair_across_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Bucket the members outside each group's largest component and pair every bucket with every tile of the group."""
    members = checkpoint_dataframe(
        join_lookup(members, roots, ["node"], "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    components = members.groupBy("group", "n_tiles", "root").count()
    query_fraction = 1 - F.max("count") / F.sum("count")
    largest_components = components.groupBy("group").agg(
        F.max(struct("count", "root")).root.alias("main"),
        ceil(query_fraction * F.max("n_tiles")).alias("n_portions"),
    )
    members = join_lookup(
        members, largest_components.filter("n_portions > 0"), ["group"]
    )

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    indexed = members.withColumns(
        {"tile": _salted_bucket("n_tiles"), "is_indexed": lit(True)}
    )
    indexed = indexed.withColumn("portion", explode_range("n_portions"))
    queries = members.filter("root != main").withColumn(
        "tile", explode_range("n_tiles")
    )
    queries = queries.withColumns(
        {"portion": _salted_bucket("n_portions"), "is_indexed": lit(False)}
    )
    return indexed.unionByName(queries).withColumn(
        "tile", col("portion") * col("n_tiles") + col("tile")
    )


def _build_shingle_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"])
        ):
            shingle_sets = to_list_array(
                list(compute_shingle_sets(chunk["text"], width)), np.int64
            )
            yield pa.record_batch({"node": chunk["node"], "shingles": shingle_sets})

    node_texts = join_lookup(texts.select("digest", "text"), nodes, ["digest"]).select(
        "node", "text"
    )
    return checkpoint_small_batches(
        node_texts.dropDuplicates(["node"]).mapInArrow(
            shingle_batches, "node long, shingles array<long>"
        )
    )


def _find_similarity_edges(
    assignments: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return just enough edges between `root` values to connect all similar nodes in each tile.

    Non-indexed nodes query the indexed nodes. If all nodes are indexed, each queries the preceding ones.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_indexed", "descending"), ("node", "ascending")])
        index = InvertedIndex(
            [shingles.values.to_numpy() for shingles in tile["shingles"]]
        )
        n_indexed = int(tile["is_indexed"].to_numpy().sum())
        initial_roots = tile["root"].to_numpy()
        roots = initial_roots.copy()
        for query in range(n_indexed % len(tile), len(tile)):
            # Try a few candidates first: an early match lets us skip the rest of its component.
            candidates = index.within_reach(
                query, np.arange(min(query, n_indexed)), percent
            )
            for batch in np.split(candidates, [_INITIAL_ATTEMPTS]):
                if len(batch := batch[roots[batch] != roots[query]]):
                    roots_to_merge = np.append(
                        roots[index.search(query, batch, percent)], roots[query]
                    )
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table(
            {
                "node": initial_roots[roots != initial_roots],
                "root": roots[roots != initial_roots],
            }
        )

    rows = join_lookup(
        shingle_sets,
        assignments.select("group", "tile", "node", "root", "is_indexed"),
        ["node"],
    )
    return rows.groupBy("group", "tile").applyInArrow(
        search_tile, "node long, root long"
    )
