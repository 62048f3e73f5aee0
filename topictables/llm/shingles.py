"""Shingle sets and the signatures used to route similar sets to the same index shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from topictables.llm.words import (
    hash_words_per_text,
    mix64,
    sizes_to_offsets,
    find_run_starts,
    hash_ngrams,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: shingle `width` in words and minimum Jaccard similarity in `percent`."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be from 50 to 100 percent"
            )


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with fewer than `width` words has a single shingle, or none if it has no words.
    """
    for word_hashes in hash_words_per_text(texts, lower=True):
        shingles = np.sort(hash_ngrams(word_hashes, min(width, len(word_hashes)) or 1))
        yield shingles[find_run_starts(shingles)]


def compute_signatures(
    shingles: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(n_extra, tokens)` for each size class from the set's own to that of its largest possible match.

    Similar sets share more than `n_extra` tokens in the larger set's size class. Each token hashes all
    shingles in one hash-range bucket. Similar sets differ in at most `max_diff` shingles, and therefore
    in at most that many buckets. Unlike single shingles, combinations of shingles stay rare as the
    corpus grows, which is also why the largest buckets are preferred.
    """
    if not len(shingles):
        return
    max_diff = len(shingles) * (100 - percent) // percent
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(shingles))])
    for size_class in range(
        (len(shingles) - 1).bit_length(),
        (len(shingles) + max_diff - 1).bit_length() + 1,
    ):
        n_buckets = 2**size_class * (100 - percent) // percent * 3 // 2 + 1
        n_extra = n_buckets // 8
        sizes = np.bincount(
            ((shingles >> 32) * n_buckets >> 32).view(np.int64), minlength=n_buckets
        )
        largest = np.argsort(-sizes, kind="stable")[: max_diff + n_extra + 1]
        yield n_extra, np.diff(prefix_sums[sizes_to_offsets(sizes)])[largest] + mix64(
            largest + (size_class << 32)
        )
