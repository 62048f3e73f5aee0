import math
import re
from collections import Counter, defaultdict
from operator import add

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    split_on_whitespace,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    generate_words,
)
from topictables.llm import jobs
from topictables.llm.ngram_model import fit_ngram_model
from topictables.llm.quality import COUNT_COLUMNS, assess_quality, filter_by_quality
from topictables.settings import BROADCAST_BYTES_CONF, session_setting


class ReferenceKneserNey:
    """Pure-Python reference implementation of recursive modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        self.counts = {
            order: Counter(gram for text in texts for gram in self.grams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(gram[1:] for gram in self.counts[size + 1])
        self.seen = {
            size: Counter(counts.values()) for size, counts in self.counts.items()
        }
        self.following = defaultdict(list)
        for gram, count in (
            entry for counts in self.counts.values() for entry in counts.items()
        ):
            self.following[gram[:-1]].append(count)

    def grams(self, text: str) -> list[bytes]:
        data = (
            b"\xff" * (self.order - 1)
            + re.sub(rb"\s", b" ", re.sub(rb"\d", b"0", text.encode().lower()))
            + b"\xfe"
        )
        return [
            data[start : start + self.order]
            for start in range(len(data) - self.order + 1)
        ]

    def discount(self, size: int, count: int) -> float:
        n, count_freqs = min(count, 3), self.seen[size]
        if not count_freqs[n] or not count_freqs[1] + count_freqs[2]:
            return n / 2
        estimate = (
            n
            - (n + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[n + 1]
            / count_freqs[n]
        )
        return estimate if 0 < estimate < n else n / 2

    def probability(self, gram: bytes) -> float:
        if not gram:
            return 1 / 255
        lower_order_prob = self.probability(gram[1:])
        context_counts = self.following[gram[:-1]]
        count = self.counts[len(gram)][gram]
        discount_mass = sum(
            self.discount(len(gram), gram_count) for gram_count in context_counts
        )
        return (
            (count - self.discount(len(gram), count) + discount_mass * lower_order_prob)
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )


def reference_quality_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.mark.parametrize("broadcast_bytes", ["100000000", "9000", "0"])
def test_log_likelihoods_match_reference_at_any_broadcast_threshold(
    spark, broadcast_bytes
):
    corpus = [(i % 2, generate_text(i, 60)) for i in range(12)] + [
        (0, ""),
        (1, "A1\tb2 😀"),
        (1, "A1\tb2 😀"),
    ]
    eval_rows = [*corpus, (0, "never seen: xyz"), (7, "an unknown language")]
    reference_models = {
        key: ReferenceKneserNey(
            [text for language, text in corpus if language == key], 4
        )
        for key in (0, 1, 7)
    }
    assert sum(
        reference_models[0].probability(b"the" + bytes([next_byte]))
        for next_byte in range(255)
    ) == pytest.approx(1)
    model = fit_ngram_model(
        spark.createDataFrame(corpus, "language long, text string"), order=4
    )
    with session_setting(spark, BROADCAST_BYTES_CONF, broadcast_bytes):
        eval_df = spark.createDataFrame(
            eval_rows, "language long, text string"
        ).withColumn("asked", col("text"))
        scored_rows = model.score(eval_df).collect()
    assert len(scored_rows) == len(eval_rows)
    for row in scored_rows:
        expected = sum(
            math.log(reference_models[row.language].probability(gram))
            for gram in reference_models[0].grams(row.asked)
        )
        assert row.log_likelihood == pytest.approx(expected, rel=1e-6)


def test_counts_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a b c d e f a b c d e <#>\n \n \nx\nx\nx "),
        (2, "la " * 30),
        (3, generate_text(3, 10)),
    ]
    rows += [
        (4, f"a b c d e {generate_text(4, 40)} a b c d e"),
        (5, f"a b c d e {generate_text(5, 39)} a b c d e"),
    ]
    result_df = assess_quality(create_documents_df(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows],
    )
    assert result_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_rejects_documents_outside_per_language_perplexity_bounds(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 200), "en") for doc_id in range(60)]
    clean_rows += [
        (
            100 + n,
            " ".join(map(add, generate_words(-n, 200), generate_words((n,), 200))),
            "de",
        )
        for n in range(1, 31)
    ]
    low_quality_rows = [
        (200, clean_rows[-1][1], "en"),
        (202, "too short", "en"),
        (203, " | ".join(generate_words("bars", 200)), "en"),
    ]
    low_quality_rows.append(
        (
            201,
            " ".join(word for word in generate_words("dull", 2000) if len(word) < 3),
            "en",
        )
    )
    docs_df = create_documents_df(spark, clean_rows + low_quality_rows)
    quality_by_id = {row.doc_id: row for row in assess_quality(docs_df).collect()}
    assert quality_by_id[200].perplexity > quality_by_id[200].max_perplexity
    assert quality_by_id[201].perplexity < quality_by_id[201].min_perplexity
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text", "lang"), clean_rows)


def test_quality_filter_agrees_with_held_out_labels(spark, sample_dir):
    labeled_df = jobs.perplexity_quality(spark, sample_dir).join(
        jobs.read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98
    assert keep_rate_by_label[0] < 0.1


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_documents_df(spark, [])).collect() == []
