"""Quality filtering that rejects documents whose perplexity is an outlier for their language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    percentile,
    sqrt,
    struct,
    xxhash64,
)

from topictables.llm.documents import ROW_KEY, build_row_key, sanitize_text
from topictables.llm.ngram_model import fit_ngram_model
from topictables.llm.words import (
    WHITESPACE,
    NOT_ALPHANUMERIC,
    hash_words_per_text,
    hash_ngrams,
)
from topictables.plans.joins import join_lookup

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOLS = b"#*$%&|<>"
_WORD_MASK_TABLE = b"".join(
    b" " if code in NOT_ALPHANUMERIC else b"a" for code in range(256)
)
_REPEAT_NGRAM_SIZE = 5
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document length (`min_words`), repetition (`max_repeat_percent`) and perplexity.

    Each language has a band of accepted values around its median perplexity per alphanumeric run. The
    bounds are set on a log scale in robust standard deviations, each at least `min_deviation`. The lower
    bound is looser because widely duplicated good text has somewhat low perplexity. A mean over few words
    is noisy, so for shorter-than-typical documents the band widens by the square root of the length ratio.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    order: int = 5
    deviations_above: float = 5.0
    deviations_below: float = 8.0
    min_deviation: float = 0.3


DEFAULT_RULES = QualityRules()


def assess_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept`, and `perplexity` with its bounds for each row.

    The model and bands are fitted on all rows with the same `lang`. Words are split on ASCII whitespace.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words
    covered by 5-grams that occur more than once in the text.

    Null or empty text has no words and fails; long text is never truncated. A null `lang` is treated
    as a separate language. Null ids and duplicate rows are scored like any other row, and perplexity
    bounds are inclusive. Empty input returns no rows, and extra columns are ignored.
    """
    return _apply_quality_rules(docs, rules).drop(*ROW_KEY, "language")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all input columns."""
    join_keys = [*ROW_KEY, "language"]
    rejected_df = (
        _apply_quality_rules(docs, rules)
        .filter(~col("kept"))
        .select(*join_keys)
        .distinct()
    )
    keyed_df = docs.select(*build_row_key(), _language_hash(), struct("*").alias("doc"))
    return join_lookup(keyed_df, rejected_df, join_keys, "left_anti").select("doc.*")


def _language_hash() -> Column:
    return xxhash64("lang").alias("language")


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts_df = docs.select(
        "doc_id", *build_row_key(), _language_hash(), sanitize_text().alias("text")
    )
    counts_udf = arrow_udf(
        _compute_text_counts,
        ", ".join(f"{name} long" for name in [*COUNT_COLUMNS, "n_runs"]),
    )
    scored_df = fit_ngram_model(texts_df, rules.order).score(
        texts_df.withColumn("counts", counts_udf("text"))
    )
    # The model also predicts the end of the text, which counts as one extra run.
    entropy = -col("log_likelihood") / (col("counts.n_runs") + 1)
    scored_df = scored_df.select(
        "doc_id", *ROW_KEY, "language", "counts.*", entropy.alias("entropy")
    )

    n_words = col("n_words")
    median = col("centre")
    stddev = col("deviation") * sqrt(
        greatest(col("usual_words") / (n_words + 1), lit(1.0))
    )
    lower = median - rules.deviations_below * stddev
    upper = median + rules.deviations_above * stddev
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return join_lookup(
        scored_df, _compute_perplexity_bands(scored_df, rules), ["language"]
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & col("entropy").between(lower, upper)).alias("kept"),
        exp("entropy").alias("perplexity"),
        exp(lower).alias("min_perplexity"),
        exp(upper).alias("max_perplexity"),
        *ROW_KEY,
        "language",
    )


def _compute_perplexity_bands(scored_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's perplexity band from a histogram of all its documents, with bin width 0.001."""
    histogram_df = scored_df.groupBy(
        "language", F.round(log1p("entropy"), 3).alias("step")
    ).agg(
        count("*").alias("n_docs"),
        F.sum(log1p("n_words").cast("decimal(12, 6)")).alias("log_words"),
    )
    q1, median, q3 = (
        expm1(percentile("step", quantile, col("n_docs")))
        for quantile in (0.25, 0.5, 0.75)
    )
    return histogram_df.groupBy("language").agg(
        median.alias("centre"),
        greatest((q3 - q1) / _IQR_PER_STDDEV, lit(rules.min_deviation)).alias(
            "deviation"
        ),
        exp(F.sum("log_words") / F.sum("n_docs")).alias("usual_words"),
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    rows = []
    for text, n_chars, words in zip(
        texts,
        pc.utf8_length(texts).to_pylist(),
        hash_words_per_text(texts),
        strict=True,
    ):
        data = text.as_buffer().to_pybytes()
        lines = [line for line in data.split(b"\n") if line.strip()]
        n_whitespace, n_symbols = (
            len(data) - len(data.translate(None, chars))
            for chars in (WHITESPACE, _SYMBOLS)
        )
        n_dup_lines = len(lines) - len(set(lines))
        n_runs = (b" " + data).translate(_WORD_MASK_TABLE).count(b" a")
        rows.append(
            (
                len(words),
                n_chars - n_whitespace,
                n_symbols,
                n_dup_lines,
                _count_repeated_words(words),
                n_runs,
            )
        )
    return pa.array(
        rows, pa.struct(dict.fromkeys([*COUNT_COLUMNS, "n_runs"], pa.int64()))
    )


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    ngrams = hash_ngrams(word_hashes, _REPEAT_NGRAM_SIZE)
    sorted_ngrams = np.sort(ngrams)
    duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(ngrams, duplicates))
    return _REPEAT_NGRAM_SIZE + int(
        np.minimum(np.diff(starts), _REPEAT_NGRAM_SIZE).sum()
    )
