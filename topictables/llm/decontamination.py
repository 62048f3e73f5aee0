"""Detect benchmark contamination in training documents, tolerating word substitutions, using only Spark built-ins.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. Document
seeds are joined to benchmark seeds, and each match is verified by comparing the surrounding words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bit_or,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from topictables.functions.columns import evaluate_once
from topictables.llm.documents import (
    ROW_KEY,
    build_row_key,
    sanitize_text,
    drop_rejected,
)
from topictables.plans.joins import Lookup, join_lookup

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_BLOOM_WORD_INDEX_BITS = 21


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps a benchmark item if, once aligned, `min_equal` of `window` consecutive words match.

    Items shorter than `min_equal` words must match in full. Items shorter than `min_item_words` may not
    fit any mask, so the whole item is used as a seed, even if it is a single word. For any four
    substitutions in sixteen words, at least one default mask still matches, so there are no false
    negatives. Custom settings need masks that provide the same guarantee.
    """

    window: int = 16
    min_equal: int = 12
    min_item_words: int = 8
    masks: tuple[str, ...] = (
        "111111",
        "11101011",
        "1001100111",
        "1110010101",
        "101100001011",
        "110001010011",
    )


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per overlap between a document and an item in `benchmark_df` (`item_id`, `text`).

    The output has `doc_id`, `item_id`, the document's word range from `start_word` to `end_word` (exclusive),
    and its counts of matching (`n_equal`) and substituted (`n_substituted`) words. Case and punctuation
    are ignored.

    Null and empty texts on either side never match, and texts are never truncated. Null IDs are
    preserved, and duplicate rows are reported once. The result is empty if either input is empty.
    Other columns are ignored.
    """
    return _compute_overlaps(docs_df, benchmark_df, rule).drop(*ROW_KEY).distinct()


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the documents flagged by `find_overlaps`, preserving all columns."""
    return drop_rejected(docs_df, _compute_overlaps(docs_df, benchmark_df, rule))


def _compute_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    texts_df = docs_df.select("doc_id", *build_row_key(), sanitize_text().alias("text"))
    n_words = F.size("item_words")
    item_lookup = Lookup(
        benchmark_df.select(
            "item_id",
            xxhash64("item_id", sanitize_text()).alias("item_key"),
            _tokenize_words().alias("item_words"),
        )
        .filter(n_words > 0)
        .dropDuplicates(["item_key"]),
        short_sizes=collect_set(when(n_words < rule.min_item_words, n_words)),
    )
    match_lookup = Lookup(
        _find_seed_matches(
            texts_df,
            item_lookup.rows,
            sorted(item_lookup.measured["short_sizes"] or []),
            rule,
        )
    )
    candidates_df = join_lookup(
        texts_df, match_lookup.rows.select(*ROW_KEY).distinct(), ROW_KEY, "left_semi"
    )
    candidates_df = candidates_df.select(
        "doc_id", *ROW_KEY, _tokenize_words().alias("words")
    )

    excerpt_start = greatest(col("first_hit") - rule.window, col("shift"), lit(0))
    excerpt = F.slice(
        "words", excerpt_start + 1, col("last_hit") + rule.window - excerpt_start
    )
    excerpts_df = match_lookup.join(candidates_df, ROW_KEY, origin=texts_df).select(
        "doc_id",
        *ROW_KEY,
        "item_key",
        "shift",
        excerpt_start.alias("first"),
        excerpt.alias("excerpt"),
    )
    return _verify_overlaps(
        item_lookup.join(excerpts_df, ["item_key"], origin=match_lookup.rows), rule
    )


def _tokenize_words() -> Column:
    return evaluate_once(
        regexp_extract_all(lower(sanitize_text()), lit(_WORD_PATTERN), 0)
    )


def _find_seed_matches(
    texts_df: DataFrame, items_df: DataFrame, short_sizes: list[int], rule: OverlapRule
) -> DataFrame:
    """Return the first and last matching seed positions per document, item and alignment offset (`shift`)."""
    masks = [*rule.masks, *("1" * size for size in short_sizes)]
    item_seeds_df = _generate_seeds(
        items_df.select("item_key", col("item_words").alias("words")),
        masks,
        len(rule.masks),
    )
    seed_lookup = Lookup(item_seeds_df.withColumnRenamed("position", "item_position"))
    doc_seeds_df = _apply_bloom_filter(
        _generate_seeds(
            texts_df.select(*ROW_KEY, _tokenize_words().alias("words")),
            masks,
            len(masks),
        ),
        seed_lookup.rows,
    )
    return (
        seed_lookup.join(doc_seeds_df, ["seed"])
        .groupBy(
            *ROW_KEY,
            "item_key",
            (col("position") - col("item_position")).alias("shift"),
        )
        .agg(F.min("position").alias("first_hit"), F.max("position").alias("last_hit"))
    )


def _generate_seeds(df: DataFrame, masks: list[str], n_sliding: int) -> DataFrame:
    """Explode `words` into one `seed` for each mask and each `position` where that mask fits.

    Masks after the first `n_sliding` apply only when they span the entire word array.
    """
    key_columns = [name for name in df.columns if name != "words"]
    position = col("position")

    def build_seed(mask_index: int, mask: str) -> Column:
        selected_hashes = [
            col("hashes")[position + offset]
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        mask_fits = position + len(mask) <= F.size("hashes")
        if mask_index >= n_sliding:
            mask_fits &= F.size("hashes") == len(mask)
        return when(mask_fits, xxhash64(lit(mask_index), *selected_hashes))

    hashed_df = df.select(
        *key_columns,
        evaluate_once(transform("words", lambda word: xxhash64(word))).alias("hashes"),
    )
    exploded_df = hashed_df.select(
        *key_columns, "hashes", posexplode("hashes").alias("position", "hash")
    )
    seeds = explode(
        array(*(build_seed(mask_index, mask) for mask_index, mask in enumerate(masks)))
    )
    return exploded_df.select(*key_columns, "position", seeds.alias("seed")).filter(
        "seed IS NOT NULL"
    )


def _apply_bloom_filter(doc_seeds_df: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    """Prefilter document seeds with a Bloom filter of item seeds, keeping the shuffle small even for large benchmarks.

    The filter has at most 2**21 64-bit words. Each seed sets three bits in a single word.
    """
    word_index = shiftrightunsigned("seed", 64 - _BLOOM_WORD_INDEX_BITS)
    seed_bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_df = item_seeds_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(seed_bits).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        col("filter_bits").bitwiseAND(seed_bits) == seed_bits
    )
    return doc_seeds_df.join(broadcast(bloom_df), might_contain, "left_semi")


def _verify_overlaps(excerpts_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare each excerpt with its item and return the span from the first to the last window with enough matches."""
    min_matches = least(F.size("item_words"), lit(rule.min_equal))
    match_positions = col("equal")

    def get_match_position(word: Column, offset: Column) -> Column:
        position = col("first") + offset
        return when(word == get("item_words", position - col("shift")), position)

    def get_dense_window_index(position: Column, index: Column) -> Column:
        return when(
            get(match_positions, index + min_matches - 1) - position < rule.window,
            index,
        )

    df = excerpts_df.withColumn(
        "equal", evaluate_once(array_compact(transform("excerpt", get_match_position)))
    )
    df = df.withColumn(
        "dense",
        evaluate_once(
            array_compact(transform(match_positions, get_dense_window_index))
        ),
    )
    first = array_min("dense")
    last = array_max("dense") + min_matches - 1
    return df.filter(F.size("dense") > 0).select(
        "doc_id",
        "item_id",
        match_positions[first].alias("start_word"),
        (match_positions[last] + 1).alias("end_word"),
        (last - first + 1).alias("n_equal"),
        (match_positions[last] - match_positions[first] - (last - first)).alias(
            "n_substituted"
        ),
        *ROW_KEY,
    )
