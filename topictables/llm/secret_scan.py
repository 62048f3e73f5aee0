"""Incremental secret scanning across all file versions, deduplicated by content.

Each text is identified by its SHA-256 hash (the blob id). A ledger records which rule versions have
been applied to each blob, along with their findings. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from topictables.llm.documents import sanitize_text
from topictables.llm.secret_rules import DEFAULT_RULES, SecretRule
from topictables.plans.joins import Lookup
from topictables.sources.files import HadoopFileSystem

_LEDGER_SCHEMA = "blob_id binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"


class BlobLedger:
    """An append-only Parquet table with one row per blob scan. Stores offsets, never the secrets themselves.

    A scan and its findings are recorded in the same row, so a partial write cannot lose findings
    and duplicate rows are harmless.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def read(self) -> DataFrame:
        """Return all recorded scans: `blob_id`, the versions of the `rules` applied, and their `findings`."""
        if not HadoopFileSystem(self._spark, self._folder).exists(self._folder):
            return self._spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def scan(
        self,
        versions: DataFrame,
        path: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Run any scans missing from the ledger and return the `path` columns, `blob_id` and `spans` for each row.

        `path` lists the columns that locate a `text`, such as repository, commit and file.
        Span offsets are in code points. Spans are sorted by start, then by the order of `rules`.

        Null text is treated as the empty blob and has no spans; long text is never truncated. Paths
        may be null or duplicated: each input row produces one output row. Empty input returns no rows,
        and extra columns are ignored.
        """
        blobs_df = versions.select(
            struct(*path).alias("path"),
            xxhash64(*path).alias("path_hash"),
            unhex(sha2(sanitize_text(), 256)).alias("blob_id"),
            sanitize_text().alias("text"),
        )
        pending = Lookup(self._pending(blobs_df, rules))
        if not pending.is_empty:
            _scan(pending.join(blobs_df, ["blob_id", "path_hash"]), rules).write.mode(
                "append"
            ).parquet(self._folder)
        joined_df = Lookup(self._spans(rules)).join(
            blobs_df.select("path", "blob_id"), ["blob_id"], "left"
        )
        spans = coalesce("spans", array())
        return joined_df.select(
            "path.*", lower(F.hex("blob_id")).alias("blob_id"), spans.alias("spans")
        )

    def _pending(self, blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return one path hash per blob with pending rules, plus the rule versions already applied (`seen`)."""
        scanned_df = (
            self.read()
            .groupBy("blob_id")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        return (
            blobs_df.groupBy("blob_id")
            .agg(F.min("path_hash").alias("path_hash"))
            .join(scanned_df, "blob_id", "left")
            .withColumn("seen", coalesce("seen", array()))
            .filter(size(_pending_rule_versions(rules)) > 0)
        )

    def _spans(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return sorted spans for each blob with findings from the current versions of `rules`."""
        rank = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
            "int"
        )
        kind = element_at(lit([rule.kind for rule in rules]), col("rank"))
        findings_df = (
            self.read()
            .select("blob_id", inline("findings"))
            .withColumn("rank", rank)
            .filter("rank > 0")
        )
        sorted_spans = array_sort(
            collect_set(struct("start", "rank", "end", kind.alias("kind")))
        )
        spans = transform(sorted_spans, lambda span: span.dropFields("rank"))
        return findings_df.groupBy("blob_id").agg(spans.alias("spans"))


def _pending_rule_versions(rules: Sequence[SecretRule]) -> Column:
    return array_except(lit([rule.version for rule in rules]), "seen")


def _scan(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs and return their ledger rows. End offsets are the running sum of gap and match lengths."""
    matched_df = blobs_df.select(
        "blob_id", "seen", concat(*map(_match_and_gap_lengths, rules)).alias("matches")
    )
    exploded_df = matched_df.dropDuplicates(["blob_id"]).select(
        "blob_id", "seen", inline_outer("matches")
    )
    window = Window.partitionBy("blob_id", "rule").orderBy("number")
    offsets_df = exploded_df.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window).cast("int")
    )
    finding = when(
        col("passes"),
        struct("rule", (col("end") - col("length")).alias("start"), "end"),
    )
    scans_df = offsets_df.groupBy("blob_id", "seen").agg(
        collect_list(finding).alias("findings")
    )
    return scans_df.select(
        "blob_id", _pending_rule_versions(rules).alias("rules"), "findings"
    )


def _match_and_gap_lengths(rule: SecretRule) -> Column:
    """Return the length of each match and its preceding gap, skipping blobs already scanned with this rule."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.value_group).alias("value"),
    )
    lengths = transform(
        F.filter(parts, lambda part: part.match.isNotNull()),
        lambda part, index: struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            length(part.gap).alias("gap"),
            length(part.match).alias("length"),
            (length(part.value) >= rule.min_chars).alias("passes"),
        ),
    )
    needs_scan = (
        ~array_contains("seen", rule.version)
        & text.contains(rule.keyword)
        & text.rlike(rule.pattern)
    )
    return when(needs_scan, lengths).otherwise(array())
