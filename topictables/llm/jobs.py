"""Jobs that run each operator on a full table in a data directory and return a summary report.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`), `pages.parquet` (`page_id`, `url`, `html`)
and `benchmark.parquet` (`item_id`, `text`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    isnull,
    length,
    raise_error,
    sha1,
    sha2,
    size,
    when,
    zeroifnull,
)

from topictables.llm.decontamination import find_overlaps
from topictables.llm.licenses import scan_licenses
from topictables.llm.lines import apply_bitmaps, build_keep_bitmaps
from topictables.llm.near_duplicates import find_near_duplicate_groups
from topictables.llm.packing import tokenize_and_chunk, bucket_by_length
from topictables.llm.passages import find_passages
from topictables.llm.pii import fit_detector
from topictables.llm.pii_candidates import BASE_KINDS
from topictables.llm.pii_examples import generate_synthetic_examples
from topictables.llm.quality import assess_quality
from topictables.llm.secret_rules import BASE_RULES
from topictables.llm.secret_scan import BlobLedger
from topictables.llm.shingles import SimilarityConfig
from topictables.llm.spans import count_spans, format_spans
from topictables.llm.warc import read_archives, write_archives
from topictables.plans.workspace import resolve_output_dir
from topictables.sources.datasets import get_table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, perplexity and whether it passes the quality filter."""
    return assess_quality(read_corpus(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts, and the SHA-256 of its deduplicated text."""
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    deduplicated_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df))
    return deduplicated_df.select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license phrase mentions, all labels and best template match score (0 if none)."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").cast("long").alias("first_word"),
        array_max("mentions.start").cast("long").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "matches.label")).alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each record. Fails if any record is invalid."""
    records_df = read_archives(
        write_archives(
            read_corpus(spark, data_dir, "pages"), resolve_output_dir(spark, output)
        )
    )
    headers = when(isnull("error"), col("headers")).otherwise(
        raise_error(concat_ws(": ", "path", "error"))
    )
    is_revisit = headers["warc-type"] == "revisit"
    content_length = col("http_headers")["content-length"].cast("long")
    return records_df.select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, col("stated_sha1"))
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are duplicated from an earlier document, allowing for edits."""
    return find_passages(read_corpus(spark, data_dir))


def secret_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the secret spans in each document. Reruns with the same `output` scan only new texts and rules."""
    findings_df = BlobLedger(spark, resolve_output_dir(spark, output)).scan(
        read_corpus(spark, data_dir)
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        findings_df, F.filter("spans", lambda span: span.kind.isin(kinds)), kinds
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk with its assigned sequence and a checksum in place of its token IDs."""
    chunks_df = tokenize_and_chunk(read_corpus(spark, data_dir))
    return bucket_by_length(
        chunks_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all overlaps between documents and benchmark items."""
    return find_overlaps(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityConfig(width=3, percent=90)
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, using a detector trained on synthetic examples injected into the corpus."""
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    findings_df = (
        fit_detector(generate_synthetic_examples(docs_df))
        .find(docs_df)
        .select("doc.doc_id", "spans")
    )
    return _build_span_report(
        findings_df, F.filter("spans", lambda span: span.is_base), BASE_KINDS
    )


def _build_span_report(
    findings_df: DataFrame, base_spans: Column, base_kinds: list[str]
) -> DataFrame:
    return findings_df.withColumn("base", base_spans).select(
        "doc_id",
        *(count_spans(col("base"), kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
