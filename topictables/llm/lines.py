"""Line-level deduplication across documents, using only Spark built-ins.

Lines are shuffled as hashes, range-partitioned and sorted by document and position, so each line's
first occurrence precedes its duplicates. The result is a per-document bitmap of the lines to keep.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_count,
    bit_or,
    bitwise_not,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    dense_rank,
    desc,
    flatten,
    getbit,
    isnull,
    length,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
    zeroifnull,
)

from topictables.functions.bitmaps import bit_mask, word_index
from topictables.functions.columns import bind, evaluate_once
from topictables.llm.documents import (
    ROW_KEY,
    ascii_lower,
    join_results,
    select_keyed_texts,
    sanitize_text,
    unpack_with_text,
)
from topictables.llm.skew import split_skewed_rows
from topictables.llm.words import WHITESPACE
from topictables.plans.joins import join_lookup
from topictables.plans.workspace import checkpoint_dataframe

MIN_CHARS = 40
MIN_DOCS = 5


def build_keep_bitmaps(
    docs_df: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Return `ROW_KEY`, `n_dropped` and a `keep` bitmap for each document that has lines to drop.

    Lines are normalized by trimming whitespace and lowercasing ASCII letters. A normalized line of at
    least `min_chars` characters found in at least `min_docs` documents is kept only in the document
    with the largest `doc_id`. `keep` maps each word index (line number // 64) to a 64-bit word whose
    set bits mark the lines to keep. Words with all bits set are omitted, as are unchanged documents.

    A null or empty text counts as one empty line, and texts are never truncated. Rows with the same
    ID count as one document, as do all rows with a null ID, which ranks lowest. Empty input produces
    an empty result. Other columns are ignored.
    """
    unskewed_df, skewed_df = split_skewed_rows(
        checkpoint_dataframe(_hash_lines(docs_df, min_chars)), "line_hash"
    )
    duplicates_df = _find_duplicates_by_window(unskewed_df, min_docs).union(
        _find_skewed_duplicates(skewed_df, min_docs)
    )
    bitmap_words_df = duplicates_df.groupBy(
        *ROW_KEY, word_index("position").alias("word")
    ).agg(bit_or(bit_mask("position")).alias("bits"))
    return bitmap_words_df.groupBy(*ROW_KEY).agg(
        F.sum(bit_count("bits")).alias("n_dropped"),
        map_from_entries(
            array_sort(collect_list(struct("word", bitwise_not("bits"))))
        ).alias("keep"),
    )


def apply_bitmaps(docs_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Filter each document's lines by its bitmap, returning the `doc` struct, `n_lines`, `n_dropped` and `kept_text`."""
    joined_df = join_results(docs_df, bitmaps_df).withColumn(
        "lines", evaluate_once(split(sanitize_text("doc.text"), "\n"))
    )
    kept_text = when(isnull("keep"), sanitize_text("doc.text")).otherwise(
        array_join(_select_kept_lines(), "\n")
    )
    return joined_df.select(
        "doc",
        size("lines").cast("long").alias("n_lines"),
        zeroifnull("n_dropped").alias("n_dropped"),
        kept_text.alias("kept_text"),
    )


def drop_repeated_lines(
    docs_df: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Remove the duplicate lines found by `build_keep_bitmaps`, preserving all rows and columns. Null texts stay null."""
    deduplicated_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, min_chars, min_docs)
    )
    return unpack_with_text(
        deduplicated_df, when(col("n_dropped") > 0, col("kept_text"))
    )


def _hash_lines(docs_df: DataFrame, min_chars: int) -> DataFrame:
    lines_df = select_keyed_texts(docs_df).select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed_df = lines_df.withColumn(
        "line", evaluate_once(btrim("line", lit(WHITESPACE.decode())))
    )
    line_hash = substring(unhex(sha2(ascii_lower(col("line")), 256)), 1, 16)
    return trimmed_df.filter(length("line") >= min_chars).select(
        line_hash.alias("line_hash"), *ROW_KEY, "position"
    )


def _find_duplicates_by_window(lines_df: DataFrame, min_docs: int) -> DataFrame:
    hash_window = Window.partitionBy("line_hash")
    return (
        lines_df.repartitionByRange("line_hash")
        .sortWithinPartitions("line_hash", desc("doc_key"), "position")
        .withColumn("doc_rank", dense_rank().over(hash_window.orderBy(desc("doc_key"))))
        .withColumn("n_docs", F.max("doc_rank").over(hash_window))
        .filter((col("doc_rank") > 1) & (col("n_docs") >= min_docs))
        .select(*ROW_KEY, "position")
    )


def _find_skewed_duplicates(lines_df: DataFrame, min_docs: int) -> DataFrame:
    """Find duplicates of lines too frequent for one range partition, using an aggregation instead of a window."""
    line_stats_df = lines_df.groupBy("line_hash").agg(
        F.max("doc_key").alias("first"), count_distinct("doc_key").alias("n_docs")
    )
    joined_df = join_lookup(
        lines_df, line_stats_df.filter(col("n_docs") >= min_docs), ["line_hash"]
    )
    return joined_df.filter(col("doc_key") != col("first")).select(*ROW_KEY, "position")


def _select_kept_lines() -> Column:
    def filter_block(block_index: Column) -> Column:
        lines = F.slice("lines", block_index * 64 + 1, 64)
        bits = coalesce(try_element_at("keep", block_index), lit(-1))
        return bind(
            bits,
            lambda keep_mask: F.filter(
                lines, lambda _, bit_index: getbit(keep_mask, bit_index) == 1
            ),
        )

    return flatten(
        transform(sequence(lit(0), shiftright(size("lines") - 1, 6)), filter_block)
    )
