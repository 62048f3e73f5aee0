"""Five-stage pipeline from raw documents to training sequences, materializing each stage as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from topictables.llm.decontamination import drop_contaminated
from topictables.llm.jobs import read_corpus
from topictables.llm.lines import drop_repeated_lines
from topictables.llm.near_duplicates import drop_near_duplicates
from topictables.llm.packing import tokenize_and_chunk, bucket_by_length
from topictables.llm.quality import filter_by_quality
from topictables.plans.workspace import resolve_output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their language's perplexity range."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in five or more documents, keeping each in only one document."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark dataset in `sf_dir`."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into power-of-two-length sequences and assign sequence IDs."""
    return bucket_by_length(tokenize_and_chunk(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to a new subdirectory of `output_dir`."""
    docs = read_corpus(spark, sf_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
