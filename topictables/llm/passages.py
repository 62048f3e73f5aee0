"""Detect exact and near-duplicate passages that a document shares with a document with a smaller id.

1. Join each seed to its first occurrence in the corpus, so work is linear in its occurrence count (`occurrences`).
2. Chain the seeds that a document shares with each source document (`chaining.chains`).
3. Fetch and align only the words around each chain (`chaining.align`).
4. Chaining can miss a passage whose seeds first occur in several different documents, so join
   uncovered regions with many shared seeds again, this time on full-window hashes.
5. These steps find most duplicates cheaply, but can miss edited ones. Match each remaining uncovered seed
   against all its earlier occurrences and extend it into a passage where possible (`extension.extend`).
   These seeds start at every word and are short enough that every passage contains one. Occurrences (`anchors`)
   and candidate pairs (`excerpts`) are pruned only when a count filter proves they cannot form a passage.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    asc,
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from topictables.llm.anchors import STREAK, promising_seeds
from topictables.llm.chaining import PassageRule, Run, align, chains
from topictables.llm.documents import (
    join_results,
    deduplicate_by_id,
    build_row_key,
    sanitize_text,
    unpack_with_text,
)
from topictables.llm.excerpts import LINKS, links
from topictables.llm.extension import extend_each, narrowed
from topictables.llm.memory import use_small_arrow_batches
from topictables.llm.occurrences import Seeds, first_occurrences
from topictables.llm.skew import get_shuffle_partitions
from topictables.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    expand_runs,
    get_bytes_and_offsets,
    hash_words_per_text,
    to_list_array,
    mix64,
    sizes_to_offsets,
    iter_chunk_slices,
    find_run_starts,
    split_words,
    hash_ngrams,
)
from topictables.plans.joins import Lookup, join_lookup
from topictables.plans.workspace import checkpoint_dataframe, scratch_tables
from topictables.settings import session_setting

DEFAULT_RULE = PassageRule()

_DOC_PAIR_FIELDS = dict.fromkeys(["doc_id", "source_doc_id"], pa.int64())
_ALIGNMENT_COLUMNS = [
    "start_word",
    "end_word",
    "source_start_word",
    "source_end_word",
    "n_equal",
]
_PASSAGES_SCHEMA = pa.schema(
    _DOC_PAIR_FIELDS | dict.fromkeys(_ALIGNMENT_COLUMNS, pa.int32())
)
_CHAINS_SCHEMA = pa.schema(
    _DOC_PAIR_FIELDS
    | {"runs": pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int32())))}
)
_POSTINGS_SCHEMA = "doc_id long, seed long, before int, place long"
_CANDIDATE_DOCS_SCHEMA = "doc_id long, streaks binary, spans binary, words binary"
_SPAN_DTYPE = np.dtype([("first", "<i4"), ("size", "<i4")])
_EXCERPTS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "tile", "holds", "asks"], pa.int64())
    | dict.fromkeys(["block", "other", "x", "start"], pa.int32())
    | {"is_first": pa.bool_(), "words": pa.binary()}
)
_WORD_BYTES = 6
_PAGE_WORDS = 128
_DOCS_PER_BLOCK = 4096
_EXCERPTS_PER_GROUP = 4096
_MIN_WORDS_PER_PART = 2**24
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)


def find_passages(docs: DataFrame, rule: PassageRule = DEFAULT_RULE) -> DataFrame:
    """Return one row per passage that `doc_id` duplicates from a smaller `source_doc_id`.

    A passage spans [`start_word`, `end_word`) in the document and [`source_start_word`, `source_end_word`)
    in the source, with `n_equal` matching words. Words are runs of letters and digits, with A to Z
    lowercased, indexed from 0. Passages start and end with a matching word and may overlap. No passage
    from an earlier document remains outside them, regardless of how its edits are distributed. Each is
    trimmed to its highest-scoring span of at least `min_words`. Repeats within a document are not reported.

    Null, empty and short texts yield no passages, and long texts are never truncated. Rows with a null
    id cannot be referenced and are skipped. Rows that share an id are deduplicated by keeping the
    maximum text. Empty input returns no rows, and other columns are ignored.
    """
    # Each step materializes its output, so its shuffle files can be cleaned up before the final step completes.
    with session_setting(
        docs.sparkSession, *_SHUFFLE_CLEANUP_CONF
    ), use_small_arrow_batches(docs.sparkSession):
        texts = deduplicate_by_id(docs)
        # Approximate word count, used only to size the shuffles.
        n_words = (
            docs.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
        ) // _WORD_BYTES
        n_minimizers = 2 * n_words // (rule.seed_window + 1)
        with scratch_tables(docs.sparkSession) as materialize:
            matches = materialize(
                first_occurrences(
                    texts, partial(_compute_minimizers, rule=rule), n_minimizers
                )
            )
            aligned = _find_chained_passages(texts, matches, rule)
            passages = checkpoint_dataframe(
                aligned.union(
                    _find_uncovered_exact_passages(texts, matches, aligned, rule)
                )
            )
        return _drop_nested_passages(
            passages.union(_find_remaining_passages(texts, n_words, passages, rule)),
            *_DOC_PAIR_FIELDS,
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages returned by `find_passages` from each text, preserving all rows and columns."""
    cuts = sort_array(collect_list(F.array("start_word", "end_word")))
    ranges = passages.groupBy("doc_id").agg(cuts.alias("cuts"))
    row_keys = deduplicate_by_id(docs).select("doc_id", *build_row_key())
    joined = join_results(docs, ranges.join(row_keys, "doc_id"))
    remove_ranges_udf = arrow_udf(_remove_ranges, "string")
    return unpack_with_text(
        joined,
        remove_ranges_udf(when(isnotnull("cuts"), sanitize_text("doc.text")), "cuts"),
    )


def _find_chained_passages(
    texts: DataFrame, matches: DataFrame, rule: PassageRule
) -> DataFrame:
    meets_min_length = (
        array_max("x") - array_min("x") + rule.seed_words >= rule.min_chain_words
    )
    chained = matches.where("doc_id != source_doc_id").where(meets_min_length)
    chained = chained.mapInArrow(
        partial(_chain_seeds, rule=rule), from_arrow_schema(_CHAINS_SCHEMA)
    )
    with scratch_tables(texts.sparkSession) as materialize:
        excerpts = _with_pages(
            materialize(chained.withColumn("chain_id", monotonically_increasing_id())),
            texts,
            rule,
        )
        return checkpoint_dataframe(
            excerpts.mapInArrow(
                partial(_align_chains, rule=rule), from_arrow_schema(_PASSAGES_SCHEMA)
            )
        )


def _with_pages(chained: DataFrame, texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Add a `pages` column with the word hashes surrounding each chain in both documents."""

    def build_page_request(id_column: str, axis: str) -> Column:
        first = element_at("runs", 1)
        last = element_at("runs", -1)
        start = greatest(first[axis] - rule.max_gap, lit(0))
        end = last[axis] + last.size + rule.max_gap
        pages = sequence(floor(start / _PAGE_WORDS), floor((end - 1) / _PAGE_WORDS))
        return struct(col(id_column).alias("doc_id"), pages.alias("pages"))

    request_pair = F.array(
        build_page_request("doc_id", "x"), build_page_request("source_doc_id", "y")
    )
    doc_requests = chained.select("chain_id", inline(request_pair))
    requests = doc_requests.select("chain_id", "doc_id", explode("pages").alias("page"))
    requested_docs = join_lookup(
        texts,
        requests.groupBy("doc_id").agg(collect_set("page").alias("pages")),
        ["doc_id"],
    )
    pages = requested_docs.mapInArrow(
        _build_hash_pages, "doc_id long, page long, words binary"
    )
    # Both join sides scale with the corpus. AQE splits the skewed partitions caused by frequently copied pages.
    chain_pages = requests.join(pages, ["doc_id", "page"]).groupBy("chain_id")
    chain_pages = chain_pages.agg(
        sort_array(collect_list(struct("doc_id", "page", "words"))).alias("pages")
    )
    return chained.join(chain_pages, "chain_id")


def _find_uncovered_exact_passages(
    texts: DataFrame, matches: DataFrame, aligned: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find exact duplicates among the windows of `min_words` words not covered by an aligned passage."""
    shared_seeds = matches.groupBy("doc_id").agg(
        flatten(collect_list("x")).alias("shared")
    )
    covered = aligned.groupBy("doc_id").agg(
        collect_list(F.array("start_word", "end_word")).alias("covered")
    )
    eligible_docs = shared_seeds.where(
        size("shared") >= _count_seed_windows(rule)
    ).join(covered, "doc_id", "left")
    candidates = eligible_docs.mapInArrow(
        partial(_find_uncovered_window_ranges, rule=rule),
        "doc_id long, edges array<int>, n_windows long",
    )
    candidates = Lookup(candidates.where("n_windows > 0"), n_windows=F.sum("n_windows"))
    n_windows = candidates.measured["n_windows"] or 0
    duplicates = first_occurrences(
        candidates.join(texts, ["doc_id"]),
        partial(_compute_full_window_seeds, rule=rule),
        n_windows,
    )

    duplicates = duplicates.where("doc_id != source_doc_id").repartition("doc_id")
    duplicates = duplicates.select(*_DOC_PAIR_FIELDS, inline(arrays_zip("x", "y")))
    diagonal_window = Window.partitionBy(
        *_DOC_PAIR_FIELDS, col("x") - col("y")
    ).orderBy("x")
    islands = duplicates.withColumn(
        "island", col("x") - row_number().over(diagonal_window)
    )
    agg_exprs = [
        F.min("x"),
        F.max("x") + rule.min_words,
        F.min("y"),
        F.max("y") + rule.min_words,
    ]
    agg_exprs = [
        expr.alias(name)
        for expr, name in zip(
            [*agg_exprs, agg_exprs[1] - agg_exprs[0]], _ALIGNMENT_COLUMNS, strict=True
        )
    ]
    passages = (
        islands.groupBy(*_DOC_PAIR_FIELDS, col("x") - col("y"), "island")
        .agg(*agg_exprs)
        .select(*_PASSAGES_SCHEMA.names)
    )

    # Periodic text matches at every shift. In each bucket, the first passage to start and the last to end cover the rest.
    bucket_window = Window.partitionBy(
        "doc_id", floor(col("start_word") / rule.min_words)
    )
    sort_orders = asc("start_word"), desc("end_word")
    ranks = [
        row_number().over(bucket_window.orderBy(order, "start_word"))
        for order in sort_orders
    ]
    return passages.withColumn("rank", least(*ranks)).where("rank = 1").drop("rank")


def _find_remaining_passages(
    texts: DataFrame, n_words: int, known_passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find passages duplicated from any earlier document by extending seeds outside `known_passages`."""
    covered = known_passages.groupBy("doc_id").agg(
        collect_list(F.array("start_word", "end_word")).alias("covered")
    )
    streaks = promising_seeds(
        join_lookup(texts, covered, ["doc_id"], "left"), n_words, rule
    )
    rank_window = Window.partitionBy("doc_id", "x").orderBy(
        desc("size"), desc("score"), "source_doc_id", "y"
    )
    best_links = _find_tile_links(
        streaks.join(texts, ["doc_id"]), n_words, rule
    ).withColumn("rank", row_number().over(rank_window))
    best_links = best_links.where(f"rank = 1 OR size = {rule.core_words}")
    pairs = checkpoint_dataframe(
        best_links.groupBy(*_DOC_PAIR_FIELDS).agg(
            sort_array(collect_list(F.array("x", "y"))).alias("seeds")
        )
    )

    sources = texts.toDF("source_doc_id", "source_text")
    sources = join_lookup(
        sources,
        pairs.select("source_doc_id").distinct(),
        ["source_doc_id"],
        "left_semi",
    )
    text_pairs = join_lookup(texts, pairs, ["doc_id"]).join(sources, "source_doc_id")
    return _drop_nested_passages(
        text_pairs.mapInArrow(
            partial(_extend_seeds, rule=rule), from_arrow_schema(_PASSAGES_SCHEMA)
        ),
        "doc_id",
    )


def _drop_nested_passages(passages: DataFrame, *keys: str) -> DataFrame:
    """Drop passages contained in another with the same `keys`, and deduplicate identical word ranges."""
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_previous_end = F.max("end_word").over(
        preceding_window.orderBy(
            "start_word", desc("end_word"), *_PASSAGES_SCHEMA.names
        )
    )
    return (
        passages.withColumn("reached", zeroifnull(max_previous_end))
        .where("end_word > reached")
        .drop("reached")
    )


def _find_tile_links(texts: DataFrame, n_words: int, rule: PassageRule) -> DataFrame:
    """Compute `excerpts.links` for all tiles. `texts` must include a `streaks` column."""
    spark = texts.sparkSession
    link_dfs = []
    observation = Observation()
    with scratch_tables(spark) as materialize:
        with scratch_tables(spark) as materialize_postings:
            seed_matches = _find_seed_matches(
                materialize_postings(
                    texts.mapInArrow(partial(_holders, rule=rule), _POSTINGS_SCHEMA)
                )
            )
            candidates = texts.mapInArrow(
                _extract_context_words, _CANDIDATE_DOCS_SCHEMA
            ).join(seed_matches, "doc_id")
            n_tiles = aggregate(
                "meetings.n_blocks", lit(0).cast("long"), lambda acc, x: acc + x
            )
            candidates = materialize(
                candidates.observe(observation, F.sum(n_tiles).alias("n_excerpts"))
            )
        n_excerpts = observation.get.get("n_excerpts") or 0
        n_groups = max(n_excerpts // _EXCERPTS_PER_GROUP, get_shuffle_partitions(spark))
        # Excerpts overlap, so shuffle them in parts, each about half the size of the input texts.
        n_parts = max(
            round(
                n_excerpts * rule.core_words / max(n_words // 2, _MIN_WORDS_PER_PART)
            ),
            1,
        )
        for part in range(n_parts):
            excerpts = candidates.mapInArrow(
                partial(_build_tile_excerpts, part=part, n_parts=n_parts),
                from_arrow_schema(_EXCERPTS_SCHEMA),
            )
            groups = excerpts.withColumn(
                "group", pmod(xxhash64("tile"), lit(-(-n_groups // n_parts)))
            )
            part_links = groups.groupBy("group").applyInArrow(
                lambda tiles: links(tiles, rule), from_arrow_schema(LINKS)
            )
            link_dfs.append(checkpoint_dataframe(part_links))
    return reduce(DataFrame.union, link_dfs)


def _find_seed_matches(postings: DataFrame) -> DataFrame:
    """Collect, per `doc_id`, its streaks' blocking keys for shared seeds that can start a run of uncovered text.

    The blocking key `home` is the minimum hash of the streaks containing the seed. Seeds in the same line
    usually share a key, so one excerpt serves all seeds in the `holds` bitmask. Documents after the last
    one that queries a seed cannot be a source and are filtered out.
    """
    postings = postings.withColumn("streak", shiftright("place", 7))
    seeds = postings.groupBy("seed").agg(
        (F.min("before") != F.max("before")).alias("starts_run"),
        F.min("doc_id").alias("first_holder"),
        F.max(when(col("place") % 2 == 1, col("doc_id"))).alias("last_asker"),
        ceil(count("*") / _DOCS_PER_BLOCK).alias("n_blocks"),
        F.min(xxhash64("doc_id", "streak")).alias("home"),
    )
    seeds = seeds.where("starts_run AND first_holder < last_asker").select(
        "seed", "home", "n_blocks", "last_asker"
    )
    matches = join_lookup(postings, seeds, ["seed"]).where("doc_id <= last_asker")
    matches = matches.repartition("doc_id").groupBy(
        "doc_id", "streak", "home", "n_blocks"
    )
    matches = matches.agg(
        bit_or(F.expr("shiftleft(1L, int(shiftright(place, 1) % 64))")).alias("holds")
    )
    match_struct = struct("streak", "home", "n_blocks", "holds")
    return matches.groupBy("doc_id").agg(collect_list(match_struct).alias("meetings"))


def _count_seed_windows(rule: PassageRule) -> int:
    """Count the non-overlapping seed windows in a minimum-length passage. Each contains a seed."""
    return (rule.min_words - rule.seed_words + 1) // rule.seed_window


def _iter_word_hashes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        yield chunk, hash_words_per_text(chunk["text"], NOT_ALPHANUMERIC, lower=True)


def _iter_split_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        yield chunk, split_words(chunk["text"], NOT_ALPHANUMERIC, lower=True)


def _compute_minimizers(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[Seeds]:
    """Yield the leftmost minimum hash in each window, vectorized across texts by doubling the window size."""
    for chunk, words in _iter_split_words(batches):
        min_hashes = hashes = hash_ngrams(words.hashes(), rule.seed_words)
        positions = np.arange(len(hashes), dtype=np.int32)
        window_size = 1
        while step := min(window_size, rule.seed_window - window_size):
            positions = np.maximum(
                positions[:-step],
                positions[step:] * (min_hashes[step:] < min_hashes[:-step]),
            )
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_size = window_size + step
        positions = positions[words.has_window(rule.seed_words + rule.seed_window - 1)]
        positions = positions[find_run_starts(positions)]
        row_idx = words.owners(positions)
        yield Seeds(
            chunk["doc_id"].to_numpy()[row_idx],
            positions - words.bounds[row_idx],
            hashes[positions],
        )


def _filter_clustered_seeds(
    batch: pa.RecordBatch, column: str, max_step: int, min_span: int
) -> pa.RecordBatch:
    """Keep rows where `column` has a cluster of positions spanning at least `min_span` words, with gaps up to `max_step`."""
    row_idx = expand_runs(batch[column].value_lengths().to_numpy())[0]
    positions = np.sort(row_idx << 32 | batch[column].flatten().to_numpy())
    cluster_starts = np.flatnonzero(
        np.diff(positions, prepend=-max_step - 1) > max_step
    )
    spans = np.maximum.reduceat(positions, cluster_starts) - positions[cluster_starts]
    return batch.take(np.unique(row_idx[cluster_starts[spans >= min_span]]))


def _find_uncovered_window_ranges(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield alternating start and end offsets for ranges of uncovered windows with shared seeds throughout."""

    def find_boundaries(
        seed_positions: np.ndarray, covered: list[list[int]] | None
    ) -> np.ndarray:
        n_starts = seed_positions.max() + 1
        cumulative_counts = sizes_to_offsets(
            np.bincount(seed_positions, minlength=n_starts + rule.min_words)
        )
        has_seed = (
            cumulative_counts[rule.seed_window :]
            > cumulative_counts[: -rule.seed_window]
        )
        is_candidate = np.all(
            [
                has_seed[n * rule.seed_window :][:n_starts]
                for n in range(_count_seed_windows(rule))
            ],
            axis=0,
        )
        for start, end in covered or []:
            is_candidate[start : end - rule.min_words + 1] = False
        return np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))

    for batch in batches:
        batch = _filter_clustered_seeds(
            batch,
            "shared",
            2 * rule.seed_window,
            (_count_seed_windows(rule) - 2) * rule.seed_window,
        )
        rows = zip(batch["shared"], batch["covered"].to_pylist(), strict=True)
        boundaries = [
            find_boundaries(seed_positions.values.to_numpy(), covered)
            for seed_positions, covered in rows
        ]
        n_windows = np.array(
            [(doc_bounds[1::2] - doc_bounds[::2]).sum() for doc_bounds in boundaries],
            np.int64,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "edges": to_list_array(boundaries, np.int32),
                "n_windows": n_windows,
            }
        )


def _compute_full_window_seeds(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[Seeds]:
    for chunk, words in _iter_split_words(batches):
        starts, ends = chunk["edges"].flatten().to_numpy().reshape(-1, 2).T
        row_idx = expand_runs(chunk["edges"].value_lengths().to_numpy() // 2)[0]
        sizes = (
            np.minimum(ends + rule.min_words - 1, np.diff(words.bounds)[row_idx])
            - starts
        )
        range_idx, offsets = expand_runs(sizes)
        row_idx = row_idx[range_idx]
        positions = starts[range_idx] + offsets
        hashes = hash_ngrams(
            words.hashes()[words.bounds[row_idx] + positions], rule.min_words
        )
        full_window_idx = np.flatnonzero(offsets + rule.min_words <= sizes[range_idx])
        yield Seeds(
            chunk["doc_id"].to_numpy()[row_idx[full_window_idx]],
            positions[full_window_idx],
            hashes[full_window_idx],
        )


def _chain_seeds(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = _filter_clustered_seeds(
            batch,
            "x",
            rule.max_gap + rule.seed_words,
            rule.min_chain_words - rule.seed_words,
        )
        rows = zip(
            batch.select(list(_DOC_PAIR_FIELDS)).to_pylist(),
            batch["x"],
            batch["y"],
            strict=True,
        )
        chain_rows = [
            pair | {"runs": chain}
            for pair, x, y in rows
            for chain in chains(x.values.to_numpy(), y.values.to_numpy(), rule)
        ]
        yield pa.RecordBatch.from_pylist(chain_rows, _CHAINS_SCHEMA)


def _build_hash_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in _iter_word_hashes(batches):
        rows = [
            {
                "doc_id": doc_id,
                "page": page,
                "words": words[page * _PAGE_WORDS :][:_PAGE_WORDS]
                .astype("<u4")
                .tobytes(),
            }
            for doc_id, pages, words in zip(
                chunk["doc_id"].to_pylist(),
                chunk["pages"].to_pylist(),
                texts,
                strict=True,
            )
            for page in pages
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _align_chains(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    def extract_excerpt(
        pages: list[dict], doc_id: int, start: int, end: int
    ) -> tuple[int, np.ndarray]:
        words = np.frombuffer(
            b"".join(page["words"] for page in pages if page["doc_id"] == doc_id), "<u4"
        )
        start = max(start - rule.max_gap, 0)
        return start, words[start % _PAGE_WORDS :][: end + rule.max_gap - start]

    def align_chain(
        doc_id: int, source_doc_id: int, runs: list[dict], pages: list[dict]
    ) -> Iterator[dict]:
        first, last = Run(**runs[0]), Run(**runs[-1])
        x, text = extract_excerpt(pages, doc_id, first.x, last.x + last.size)
        y, source = extract_excerpt(pages, source_doc_id, first.y, last.y + last.size)
        for alignment in align(
            text,
            source,
            [Run(run["x"] - x, run["y"] - y, run["size"]) for run in runs],
            rule,
        ):
            doc_alignment = [
                value + offset
                for value, offset in zip(alignment, (x, x, y, y, 0), strict=True)
            ]
            yield dict(
                zip(
                    _PASSAGES_SCHEMA.names,
                    [doc_id, source_doc_id, *doc_alignment],
                    strict=True,
                )
            )

    for batch in batches:
        rows = (row.as_py() for row in batch.drop_columns("chain_id").to_struct_array())
        yield pa.RecordBatch.from_pylist(
            [passage for row in rows for passage in align_chain(**row)],
            _PASSAGES_SCHEMA,
        )


def _holders(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Emit a posting for each seed in a document's streaks, with the preceding word's hash in `before`.

    At the start of a text or uncovered range, a hash of the document id is used as a sentinel so a run starts there.
    """
    for chunk, texts in _iter_split_words(batches):
        streaks, streak_offsets = _binary_to_numpy(chunk["streaks"], STREAK)
        row_idx, streak_ids = expand_runs(np.diff(streak_offsets))
        streak_idx, bit_idx = expand_runs(
            streaks["size"].astype(np.int64) + rule.anchor_words
        )
        words = texts.hashes_at(
            (texts.bounds[row_idx] + streaks["x"] - 1)[streak_idx] + bit_idx
        )
        positions = np.flatnonzero(bit_idx < streaks["size"][streak_idx])
        streak_idx = streak_idx[positions]
        bit_idx = bit_idx[positions]
        doc_ids = chunk["doc_id"].to_numpy()[row_idx[streak_idx]]
        previous_hashes = np.where(
            streaks["is_first"][streak_idx] & (bit_idx == 0),
            mix64(doc_ids),
            words[positions],
        )
        postings = {
            "doc_id": doc_ids,
            "seed": hash_ngrams(words, rule.anchor_words)[positions + 1].view(np.int64),
            "before": previous_hashes.astype(np.int32),
            "place": streak_ids[streak_idx] << 7
            | bit_idx << 1
            | streaks["asks"][streak_idx] >> bit_idx & 1,
        }
        yield pa.record_batch(postings)


def _extract_context_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract each document's context `words` and the per-streak `spans` into them, including one preceding word."""
    for chunk, texts in _iter_split_words(batches):
        doc_offsets, (streaks, streak_offsets) = texts.bounds, _binary_to_numpy(
            chunk["streaks"], STREAK
        )
        row_idx = expand_runs(np.diff(streak_offsets))[0]
        starts = doc_offsets[row_idx] + np.maximum(streaks["start"] - 1, 0)
        ends = np.minimum(
            doc_offsets[row_idx] + streaks["end"], doc_offsets[row_idx + 1]
        )
        coverage = np.cumsum(
            np.subtract(
                *(
                    np.bincount(edges, minlength=doc_offsets[-1] + 1)
                    for edges in (starts, ends)
                )
            )
        )
        context_positions = np.flatnonzero(coverage > 0)
        spans = np.empty(len(streaks), _SPAN_DTYPE)
        context_offsets = np.searchsorted(context_positions, doc_offsets)
        spans["first"], spans["size"] = (
            np.searchsorted(context_positions, starts) - context_offsets[row_idx],
            ends - starts,
        )
        rows = chunk.select(["doc_id", "streaks"]).append_column(
            "spans", _numpy_to_binary(spans, streak_offsets)
        )
        yield rows.append_column(
            "words",
            _numpy_to_binary(
                narrowed(texts.hashes_at(context_positions)), context_offsets
            ),
        )


def _build_tile_excerpts(
    batches: Iterable[pa.RecordBatch], part: int, n_parts: int
) -> Iterator[pa.RecordBatch]:
    """Emit a streak's context words once for each of its tiles in this `part`.

    The postings of a frequent seed are hash-partitioned into blocks, and each pair of blocks forms one tile.
    """
    for batch in batches:
        (streaks, streak_offsets), (words, doc_offsets) = _binary_to_numpy(
            batch["streaks"], STREAK
        ), _binary_to_numpy(batch["words"], np.dtype("<u4"))
        spans = _binary_to_numpy(batch["spans"], _SPAN_DTYPE)[0]
        streak_ids, blocking_keys, n_blocks, seed_masks = (
            column.to_numpy() for column in batch["meetings"].flatten().flatten()
        )
        doc_ids = batch["doc_id"].to_numpy()
        match_rows = expand_runs(batch["meetings"].value_lengths().to_numpy())[0]
        blocks = (
            mix64(mix64(doc_ids)[match_rows].view(np.int64) + streak_ids).view(np.int64)
            % n_blocks
        )
        tile_matches, other_blocks = expand_runs(n_blocks)
        low = np.minimum(blocks[tile_matches], other_blocks)
        high = np.maximum(blocks[tile_matches], other_blocks)
        tiles = mix64(
            mix64(blocking_keys + n_blocks)[tile_matches].view(np.int64)
            + (low << 32 | high)
        ).view(np.int64)
        selected_idx = np.flatnonzero(tiles % n_parts == part)
        for start in range(0, len(selected_idx), _EXCERPTS_PER_GROUP):
            tile_idx = selected_idx[start : start + _EXCERPTS_PER_GROUP]
            match_idx, row_idx = (
                tile_matches[tile_idx],
                match_rows[tile_matches[tile_idx]],
            )
            streak, span = (
                array[streak_offsets[row_idx] + streak_ids[match_idx]]
                for array in (streaks, spans)
            )
            columns = [
                doc_ids[row_idx],
                tiles[tile_idx],
                seed_masks[match_idx],
                streak["asks"],
                blocks[match_idx],
                other_blocks[tile_idx],
            ]
            columns += [
                streak["x"],
                np.maximum(streak["start"] - 1, 0),
                streak["is_first"],
            ]
            offsets = sizes_to_offsets(span["size"])
            positions = np.repeat(
                doc_offsets[row_idx] + span["first"] - offsets[:-1], span["size"]
            )
            positions += np.arange(len(positions))
            yield pa.record_batch(
                [*columns, _numpy_to_binary(words[positions], offsets)],
                schema=_EXCERPTS_SCHEMA,
            )


def _binary_to_numpy(
    column: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(
        pa.concat_arrays([column.cast(pa.large_binary())])
    )
    return np.frombuffer(data, dtype), offsets // dtype.itemsize


def _numpy_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _extend_seeds(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Extend the next seed of every document pair in lockstep, skipping seeds made redundant by its last passage."""

    def get_next_seed(
        text: np.ndarray, source: np.ndarray, seeds: Iterator[list[int]], end: int
    ) -> tuple | None:
        for x, y in seeds:
            if x >= end or (
                end < len(text)
                and np.array_equal(text[x : end + 1], source[y : y + end + 1 - x])
            ):
                return text, source, x, y
        return None

    for chunk, texts in _iter_word_hashes(batches):
        sources = hash_words_per_text(
            chunk["source_text"], NOT_ALPHANUMERIC, lower=True
        )
        seeds = map(iter, chunk["seeds"].to_pylist())
        pairs = list(
            zip(map(narrowed, texts), map(narrowed, sources), seeds, strict=True)
        )
        passage_ends = dict.fromkeys(range(len(pairs)), 0)
        while active_seeds := {
            row: seed
            for row, end in passage_ends.items()
            if (seed := get_next_seed(*pairs[row], end))
        }:
            offsets = [(x, x, y, y, 0) for _, _, x, y in active_seeds.values()]
            alignment_columns = (
                extend_each(list(active_seeds.values()), rule)[:, 1:] + offsets
            ).T.tolist()
            passage_ends = dict(zip(active_seeds, alignment_columns[1], strict=True))
            yield pa.record_batch(
                [
                    *chunk.select(list(_DOC_PAIR_FIELDS))
                    .take(list(active_seeds))
                    .columns,
                    *alignment_columns,
                ],
                schema=_PASSAGES_SCHEMA,
            )


def _remove_ranges(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    def remove_from_text(text: pa.Array, ranges: list[list[int]]) -> bytes:
        words = split_words(text, NOT_ALPHANUMERIC)
        data = b" " + text[0].as_buffer().to_pybytes()
        segments, position = [], 1
        for start, end in ranges:
            segments.append(data[position : words.starts[start]])
            position = max(position, words.ends[end - 1])
        return b"".join([*segments, data[position:]])

    rows = enumerate(cuts.to_pylist())
    return pa.array(
        [
            ranges and remove_from_text(texts[row : row + 1], ranges)
            for row, ranges in rows
        ],
        pa.string(),
    )
