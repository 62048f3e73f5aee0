"""Detect the licenses declared in documents, in a single pass with no shuffle.

Spark tokenizes the text, finds license phrases and selects candidate templates whose mandatory words
are all present. Only texts with a candidate are sent to Python, where the template's automaton verifies the match.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    arrow_udf,
    col,
    flatten,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from topictables.functions.columns import evaluate_once
from topictables.llm.documents import ascii_lower, sanitize_text
from topictables.llm.license_templates import TEMPLATES
from topictables.llm.token_automaton import TokenAutomaton

# Phrases that identify a license anywhere in a document, mapped to the license label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MENTIONS_TYPE = "array<struct<label: string, start: int>>"
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


def scan_licenses(
    docs_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, phrase `mentions` and template `matches` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    Word positions are zero-based. A mention has a `label` and a `start`. A match also has an `end` and
    a `score`: the fraction of the template text matched, including optional parts. Only the best
    match per template is reported, with ties broken by earliest position.

    Null and empty texts have no words or findings, and texts are never truncated. Null IDs and
    duplicate rows are processed like any other row. Empty input produces an empty result. Other
    columns are ignored.
    """
    automata = [
        (label, TokenAutomaton(template))
        for label, variants in templates.items()
        for template in variants
    ]
    phrase_words = (word for phrase in phrases for word in phrase.split())
    vocabulary = sorted(
        {
            *phrase_words,
            *(word for _, automaton in automata for word in automaton.mandatory),
        }
    )
    candidates = [
        when(_contains_all_words(automaton.mandatory), index)
        for index, (_, automaton) in enumerate(automata)
    ]
    mentions = [
        _find_mentions(phrase.split(), label) for phrase, label in phrases.items()
    ]
    return (
        docs_df.select("doc_id", evaluate_once(sanitize_text()).alias("text"))
        .withColumn(
            "words",
            evaluate_once(
                regexp_extract_all(ascii_lower(col("text")), lit(_WORD_PATTERN), 0)
            ),
        )
        .withColumn(
            "present",
            evaluate_once(array_intersect("words", _word_array_literal(vocabulary))),
        )
        .withColumn(
            "candidates",
            evaluate_once(array_compact(array(*candidates).cast("array<int>"))),
        )
        .select(
            "doc_id",
            "candidates",
            size("words").cast("long").alias("n_words"),
            flatten(
                array_compact(array(*mentions).cast(f"array<{_MENTIONS_TYPE}>"))
            ).alias("mentions"),
            evaluate_once(when(size("candidates") > 0, array_join("words", " "))).alias(
                "wording"
            ),
        )
        .select(
            "doc_id",
            "n_words",
            "mentions",
            _find_template_matches(automata).alias("matches"),
        )
    )


def _word_array_literal(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def _contains_all_words(words: set[str]) -> Column:
    """Check that all `words` are present, testing the longest first because it is likely the rarest."""
    longest_first = sorted(words, key=lambda word: (-len(word), word))
    missing = array_except(_word_array_literal(longest_first), "present")
    return array_contains("present", longest_first[0]) & (size(missing) == 0)


def _find_mentions(phrase: list[str], label: str) -> Column:
    def match_phrase_at(word: Column, start: Column) -> Column:
        is_match = (word == phrase[0]) & (
            F.slice("words", start + 1, len(phrase)) == _word_array_literal(phrase)
        )
        return when(is_match, struct(lit(label), start))

    return when(
        _contains_all_words(set(phrase)),
        array_compact(transform("words", match_phrase_at)).cast(_MENTIONS_TYPE),
    )


def _find_template_matches(automata: list[tuple[str, TokenAutomaton]]) -> Column:
    def find_best_matches(text: str, candidates: list[int]) -> list[tuple]:
        words, matches = text.split(" "), []
        for label, automaton in (automata[index] for index in candidates):
            if best := max(
                automaton.matches(words), key=lambda match: match.score, default=None
            ):
                matches.append((label, *best))
        return matches

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def match_templates(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        pairs = zip(texts, candidates.to_pylist(), strict=True)
        return pa.array(
            [
                find_best_matches(text.as_py(), indices) if indices else []
                for text, indices in pairs
            ],
            _MATCHES_TYPE,
        )

    return match_templates("wording", "candidates")
