"""Helpers for building document keys and joining operator results back to the source rows.

Operators read only the columns they reference, so extra columns can have any name. Rows are keyed by
`doc_id` and a hash of the text. This key requires no shuffle, is deterministic across task retries,
and handles null or duplicate IDs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from topictables.plans.joins import Lookup

ROW_KEY = ["doc_key", "text_key"]

_NULL_ID_SENTINEL = -(2**63)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def build_row_key() -> list[Column]:
    """Build the `ROW_KEY` columns. Null IDs sort first."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), xxhash64(sanitize_text()).alias("text_key")]


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` columns and the sanitized text."""
    return docs_df.select(*build_row_key(), sanitize_text().alias("text"))


def join_results(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack each document into a `doc` struct and join it to `results_df` on `ROW_KEY`."""
    return Lookup(results_df).join(
        docs_df.select(*build_row_key(), struct("*").alias("doc")), ROW_KEY, how
    )


def drop_rejected(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose `ROW_KEY` appears in `rejected_df`, preserving all columns."""
    return join_results(
        docs_df, rejected_df.select(*ROW_KEY).distinct(), "left_anti"
    ).select("doc.*")


def unpack_with_text(joined_df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack rows from `join_results`, updating `text` and `n_chars` (if present) where `new_text` is not null."""
    doc = col("doc").withField("text", coalesce("new_text", "doc.text"))
    if "n_chars" in joined_df.schema["doc"].dataType.names:
        doc = doc.withField("n_chars", coalesce(length("new_text"), "doc.n_chars"))
    return (
        joined_df.select("doc", new_text.alias("new_text"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `text`) row per non-null ID, keeping the lexicographically greatest text.

    Only texts with duplicate IDs are shuffled.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter("doc_id IS NOT NULL")
    duplicate_lookup = Lookup(
        texts_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    deduplicated_df = (
        duplicate_lookup.join(texts_df, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return duplicate_lookup.join(texts_df, ["doc_id"], "left_anti").union(
        deduplicated_df
    )
