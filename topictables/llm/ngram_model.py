"""Interpolated, modified Kneser-Ney language models (Chen and Goodman, 1998), one per language.

The models operate on UTF-8 bytes, with A-Z lowercased, digits mapped to 0 and whitespace to a space.
This gives a closed vocabulary, needs no language-specific tokenizer, and favors duplicated texts much
less than a word-level model would. Spark counts every n-gram of every text, with no pruning.

N-grams are encoded as little-endian integers. Input DataFrames have `text` and `language` (long) columns.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from topictables.llm.memory import (
    checkpoint_small_batches,
    checkpoint_small_batches_with_metrics,
)
from topictables.llm.words import (
    WHITESPACE,
    sliding_uint64_view,
    to_list_array,
    iter_chunk_slices,
    concat_padded_texts,
)
from topictables.plans.joins import join_lookup
from topictables.plans.workspace import checkpoint_dataframe
from topictables.settings import broadcast_bytes

# Neither byte occurs in UTF-8. Every byte except the start marker can be predicted.
_START, _END = 0xFF, 0xFE
_N_SYMBOLS = 255
_NORMALIZATION_TABLE = bytes.maketrans(
    b"123456789" + WHITESPACE, b"0" * 9 + b" " * len(WHITESPACE)
).lower()

# Prime constants of the XXH64 hash.
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)

_ENTRY_BYTES = 12
_SHARD_ENTRIES = 2**16


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. `shards` has one row per hash range, with arrays of sorted `keys`, `values` and `magnitudes`.

    The value is the discounted conditional probability for an n-gram, or the backoff weight for a
    context. The magnitude is the entry's log2 occurrence count, rounded down, and `n_entries` maps
    each magnitude to its number of entries.
    """

    shards: DataFrame
    order: int
    n_entries: dict[int, int]

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with `log_likelihood`, the natural log of the text's probability.

        The most frequent entries are broadcast, up to the broadcast limit, and looked up map-side.
        Only n-grams that need other entries are shuffled and joined with the shards.
        """
        scored = texts.withColumn("found", self._searched(texts.sparkSession)).drop(
            "text"
        )
        scored = scored.withColumn("row_id", monotonically_increasing_id())
        scored, metrics = checkpoint_small_batches_with_metrics(
            scored, most_left=F.max(F.size("found.left"))
        )
        total = col("found.total")
        if metrics["most_left"]:
            unscored = scored.select(
                "row_id", "language", explode("found.left").alias("gram")
            )
            scored = scored.join(self._joined(unscored), "row_id", "left")
            total = total + zeroifnull("rest")
        return scored.select(*texts.drop("text").columns, total.alias("log_likelihood"))

    def _searched(self, spark: SparkSession) -> Column:
        """Score by broadcast lookup, returning the partial log-likelihood (`total`) and unscored n-grams (`left`)."""
        max_entries = broadcast_bytes(spark) // _ENTRY_BYTES
        order = self.order
        magnitudes_desc = sorted(self.n_entries, reverse=True)
        n_included = bisect_right(
            list(accumulate(map(self.n_entries.get, magnitudes_desc))), max_entries
        )
        is_full_model = n_included == len(magnitudes_desc)
        cutoff = -1 if is_full_model else magnitudes_desc[n_included]
        frequent = F.filter(
            arrays_zip("keys", "values", "magnitudes"),
            lambda entry: entry.magnitudes > cutoff,
        )
        top_entries = self.shards.select("shard", frequent.alias("common")).select(
            "shard", "common.keys", "common.values"
        )
        arrays = [
            pc.list_flatten(column).to_numpy()
            for column in top_entries.toArrow().sort_by("shard").columns[1:]
        ]
        broadcast = spark.sparkContext.broadcast(arrays)

        @arrow_udf("total double, left array<long>")
        def score_batch(text: pa.Array, languages: pa.Array) -> pa.Array:
            totals = np.zeros(len(text))
            unscored = [np.empty(0, np.int64)] * len(text)
            for language, rows in _batch_by_language(text, languages):
                ngrams, starts = _extract_ngrams(text.take(rows), order)
                encoded = pa.array(ngrams).dictionary_encode()
                log_probs = _compute_log_probabilities(
                    encoded.dictionary.to_numpy(),
                    language,
                    order,
                    is_full_model,
                    *broadcast.value,
                )
                log_probs = log_probs[encoded.indices.to_numpy()]
                missing = np.flatnonzero(np.isnan(log_probs))
                log_probs[missing] = 0
                totals[rows] = np.add.reduceat(log_probs, starts)
                for row, row_ngrams in zip(
                    rows,
                    np.split(ngrams[missing], missing.searchsorted(starts[1:])),
                    strict=True,
                ):
                    unscored[row] = row_ngrams
            return pa.StructArray.from_arrays(
                [pa.array(totals), to_list_array(unscored, np.int64)], ["total", "left"]
            )

        return score_batch("text", "language")

    def _joined(self, unscored: DataFrame) -> DataFrame:
        """Score the remaining n-grams by joining with the shards, summing log probabilities per `row_id` as `rest`."""
        tags = _build_lookup_tags(
            col("gram"), self.order, shiftright, Column.bitwiseAND
        )
        ngrams = unscored.select("language", "gram").distinct()
        lookup_keys = ngrams.select(
            "*", posexplode(array(*map(_hash_key, tags))).alias("slot", "key")
        )
        entries = self.shards.select(
            inline(arrays_zip("keys", "values")).alias("key", "value")
        )
        joined = join_lookup(
            checkpoint_dataframe(lookup_keys), entries, ["key"], "left"
        )
        values = [
            F.max(when(col("slot") == slot, col("value").cast("double")))
            for slot in range(len(tags))
        ]
        probability = _interpolate_probability(
            lambda slot, default: coalesce(values[slot], lit(default)), self.order
        )
        log_probs = joined.groupBy("language", "gram").agg(
            log(probability).alias("log")
        )
        return (
            join_lookup(unscored, log_probs, ["language", "gram"])
            .groupBy("row_id")
            .agg(F.sum("log").alias("rest"))
        )


def fit_ngram_model(texts: DataFrame, order: int = 5) -> NgramModel:
    """Count all n-grams of up to `order` bytes and estimate the model."""
    if not 2 <= order <= 7:
        raise ValueError("the order must be from 2 to 7")
    entries = checkpoint_dataframe(
        _entries(checkpoint_dataframe(_compute_adjusted_counts(texts, order)))
    )
    n_entries = dict(entries.groupBy("magnitude").count().collect())
    shard = shiftright(
        "key", 63 - (sum(n_entries.values()) // _SHARD_ENTRIES).bit_length()
    )
    sharded = entries.groupBy(shard.alias("shard")).agg(
        sort_array(collect_list(struct("*"))).alias("entry")
    )
    arrays = (col("entry")[name].alias(f"{name}s") for name in entries.columns)
    return NgramModel(sharded.select("shard", *arrays), order, n_entries)


def _compute_adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Return each n-gram's `occurrences` and `n`: the raw count at the highest order, else the continuation count."""
    count_ngrams = partial(_count_ngrams_per_batch, order=order)
    partial_counts = texts.select("language", "text").mapInArrow(
        count_ngrams, "language long, gram long, occurrences long"
    )
    occurrences = F.sum("occurrences").alias("occurrences")
    highest_order = checkpoint_small_batches(
        partial_counts.groupBy("language", "gram").agg(occurrences)
    )
    lower_orders = (
        highest_order.withColumn("size", explode(sequence(lit(1), lit(order - 1))))
        .groupBy(
            "language",
            "size",
            expr(f"shiftright(gram, 8 * ({order} - size - 1)) AS extended"),
        )
        .agg(occurrences)
        .groupBy("language", "size", shiftright("extended", 8).alias("gram"))
        .agg(occurrences, count("*").alias("n"))
    )
    return lower_orders.unionByName(
        highest_order.withColumns({"size": lit(order), "n": col("occurrences")})
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3+, falling back to 0.5, 1 and 1.5 when data is too sparse."""
    count_of_counts = {n: count_if(col("n") == n) for n in range(1, 5)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = {
        n: n - (n + 1) * scale * try_divide(count_of_counts[n + 1], count_of_counts[n])
        for n in range(1, 4)
    }
    discounts = [
        when((value > 0) & (value < n), value).otherwise(n / 2)
        for n, value in estimates.items()
    ]
    return counts.groupBy("language", "size").agg(array(*discounts).alias("discounts"))


def _entries(counts: DataFrame) -> DataFrame:
    """Compute the `key`, `value` and `magnitude` of every n-gram and context. A context has at most 256 n-grams."""
    context_window = Window.partitionBy("language", "size", "context")
    rows = join_lookup(
        counts, _estimate_discounts(counts), ["language", "size"]
    ).withColumns(
        {
            "discount": element_at("discounts", least("n", lit(3)).cast("int")),
            "context": expr("gram & (shiftleft(1L, 8 * (size - 1)) - 1)"),
        }
    )
    weights = rows.withColumns(
        {
            "own": (col("n") - col("discount")) / F.sum("n").over(context_window),
            "left": F.sum("discount").over(context_window)
            / F.sum("n").over(context_window),
            "context_occurrences": F.sum("occurrences").over(context_window),
            "is_first": col("gram") == F.min("gram").over(context_window),
        }
    )

    def build_entry(
        slot: int, content_col: str, value_col: str, count_col: str
    ) -> Column:
        key = _hash_key(
            (2 * col("size").cast("long") + slot) * 2**56 + col(content_col)
        )
        magnitude = log2(count_col).cast("byte")
        return struct(
            key.alias("key"),
            col(value_col).cast("float").alias("value"),
            magnitude.alias("magnitude"),
        )

    ngram = build_entry(0, "gram", "own", "occurrences")
    context = build_entry(1, "context", "left", "context_occurrences")
    return weights.select(
        inline(when(col("is_first"), array(ngram, context)).otherwise(array(ngram)))
    )


def _build_lookup_tags(
    ngrams: Column | np.ndarray,
    order: int,
    shift_right: Callable,
    bitwise_and: Callable,
) -> list:
    """Build lookup tags for highest-order n-grams: each suffix, then its context, with size and type in the top byte."""
    tags = []
    for size in range(1, order + 1):
        suffix = shift_right(ngrams, 8 * (order - size))
        tags += [
            suffix + 2 * size * 2**56,
            bitwise_and(suffix, 256 ** (size - 1) - 1) + (2 * size + 1) * 2**56,
        ]
    return tags


def _interpolate_probability(get_value: Callable, order: int) -> Column | np.ndarray:
    """Compute a byte's probability, calling `get_value(slot, default)` for each tag index from `_build_lookup_tags`."""
    probability = 1 / _N_SYMBOLS
    for size in range(order):
        probability = (
            get_value(2 * size, 0.0) + get_value(2 * size + 1, 1.0) * probability
        )
    return probability


def _compute_log_probabilities(
    ngrams: np.ndarray,
    language: int,
    order: int,
    is_full_model: bool,
    keys: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Compute log probabilities by binary search in the sorted keys. With a partial model, a missing key gives NaN."""
    tags = _build_lookup_tags(ngrams, order, np.right_shift, np.bitwise_and)

    def get_value(slot: int, default: float) -> np.ndarray:
        encoded = pa.array(tags[slot]).dictionary_encode()
        lookup_keys = _hash_keys_numpy(encoded.dictionary.to_numpy(), language)
        positions = np.searchsorted(keys, lookup_keys)
        is_found = positions < len(keys)
        is_found[is_found] = keys[positions[is_found]] == lookup_keys[is_found]
        result = np.full(len(lookup_keys), default if is_full_model else np.nan)
        result[is_found] = values[positions[is_found]]
        return result[encoded.indices.to_numpy()]

    return np.where(
        _is_within_document(ngrams, order),
        np.log(_interpolate_probability(get_value, order)),
        0.0,
    )


def _hash_key(tag: Column) -> Column:
    return xxhash64("language", tag)


def _hash_keys_numpy(tags: np.ndarray, language: int) -> np.ndarray:
    """Compute `_hash_key` in NumPy. Spark seeds each argument's hash with the previous hash, starting from 42."""
    return _xxhash64(
        tags, _xxhash64(np.array([language]), np.array([42], np.uint64))
    ).view(np.int64)


def _xxhash64(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    lane = values.view(np.uint64) * _XXHASH_PRIMES[1]
    state = (lane << 31 | lane >> 33) * _XXHASH_PRIMES[0] ^ (
        seed + _XXHASH_PRIMES[4] + 8
    )
    state = (state << 27 | state >> 37) * _XXHASH_PRIMES[0] + _XXHASH_PRIMES[3]
    state = (state ^ state >> 33) * _XXHASH_PRIMES[1]
    state = (state ^ state >> 29) * _XXHASH_PRIMES[2]
    return state ^ state >> 32


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram at every byte position of the padded texts, and each text's start offset."""
    data, offsets = concat_padded_texts(
        texts, bytes([_START] * (order - 1)), bytes([_END])
    )
    ngrams = sliding_uint64_view(data.translate(_NORMALIZATION_TABLE), _START) & (
        256**order - 1
    )
    return ngrams.view(np.int64), offsets[:-1]


def _is_within_document(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return a mask that is False for n-grams that cross into the next text's padding."""
    return ngrams >> 8 * (order - 1) != _START


def _batch_by_language(
    texts: pa.Array, languages: pa.Array
) -> Iterator[tuple[int, np.ndarray]]:
    for language in pc.unique(languages).to_pylist():
        rows = np.flatnonzero(languages.to_numpy() == language)
        yield from (
            (language, rows[row_slice])
            for row_slice in iter_chunk_slices(texts.take(rows))
        )


def _count_ngrams_per_batch(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _batch_by_language(batch["text"], batch["language"]):
            counts = pc.value_counts(
                pa.array(_extract_ngrams(batch["text"].take(rows), order)[0])
            )
            ngrams, counts = counts.filter(
                _is_within_document(counts.field("values").to_numpy(), order)
            ).flatten()
            yield pa.record_batch(
                {
                    "language": np.full(len(ngrams), language),
                    "gram": ngrams,
                    "occurrences": counts,
                }
            )
