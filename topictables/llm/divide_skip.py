"""DivideSkip T-occurrence search (Li, Lu and Lu, 2008) over the shingle sets of a single tile."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from topictables.llm.words import expand_runs, mix64, sizes_to_offsets, find_run_starts

# Probe-to-merge cost ratio from the paper. Determines how many posting lists are treated as long.
_PROBE_COST = 0.0085
_PROBE_BATCH_SIZE = 2**12


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the IDs of the sets that contain it.

    Shingles with identical postings share one list, weighted by the number of those shingles. List IDs
    are assigned in ascending order of length.
    """

    def __init__(self, shingle_sets: list[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles, kind="stable")
        all_set_ids = expand_runs(self._sizes)[0][order]
        starts = find_run_starts(shingles[order])
        lengths = np.diff(starts, append=len(order))
        list_hashes = np.add.reduceat(mix64(all_set_ids + 1), starts)
        _, unique_indices, weights = np.unique(
            list_hashes, return_index=True, return_counts=True
        )
        by_length = np.argsort(lengths[unique_indices], kind="stable")
        unique_indices = unique_indices[by_length]
        self._weights = weights[by_length]
        self._lengths = lengths[unique_indices]
        list_ids, offsets = expand_runs(self._lengths)
        set_ids = all_set_ids[starts[unique_indices][list_ids] + offsets]
        self._holders, self._bounds = (
            set_ids.tolist(),
            sizes_to_offsets(self._lengths).tolist(),
        )
        self._postings = list_ids * len(shingle_sets) + set_ids
        self._lists_of = np.split(
            list_ids[np.argsort(set_ids, kind="stable")],
            np.cumsum(np.bincount(set_ids))[:-1],
        )
        self._n_shared = np.bincount(
            set_ids, (self._weights * (self._lengths > 1))[list_ids]
        )

    def within_reach(
        self, query_id: int, candidate_ids: np.ndarray, percent: int
    ) -> np.ndarray:
        """Prune candidates, using each set's count of shingles shared with any other set as an upper bound on overlap."""
        max_overlap = np.minimum(
            self._n_shared[candidate_ids], self._n_shared[query_id]
        )
        return candidate_ids[
            max_overlap >= self._required(query_id, candidate_ids, percent)
        ]

    def search(
        self, query_id: int, candidate_ids: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the query is at least `percent`.

        `candidate_ids` must be sorted in ascending order.
        """
        list_ids = self._lists_of[query_id]
        threshold = int(self._required(query_id, candidate_ids, percent).min())
        max_long_weight = min(
            threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1),
            threshold - 1,
        )
        n_short = len(list_ids) - np.searchsorted(
            np.cumsum(self._weights[list_ids[::-1]]), max_long_weight, side="right"
        )
        short_lists = list_ids[:n_short]
        long_lists = list_ids[n_short:]
        remaining_weight = int(self._weights[long_lists].sum())
        merged = list(
            self._merge_skip(
                short_lists, threshold - remaining_weight, candidate_ids.tolist()
            )
        )
        match_ids, counts = np.array(merged, np.int64).reshape(-1, 2).T
        while True:
            can_qualify = counts + remaining_weight >= self._required(
                query_id, match_ids, percent
            )
            match_ids = match_ids[can_qualify]
            counts = counts[can_qualify]
            if not len(match_ids) or not len(long_lists):
                return match_ids
            probe_batch, long_lists = np.split(
                long_lists, [_PROBE_BATCH_SIZE // len(match_ids) + 1]
            )
            counts = counts + self._weights[probe_batch] @ self._probe(
                probe_batch, match_ids
            )
            remaining_weight -= int(self._weights[probe_batch].sum())

    def _required(
        self, query_id: int, candidate_ids: np.ndarray, percent: int
    ) -> np.ndarray:
        return -(
            -percent
            * (self._sizes[query_id] + self._sizes[candidate_ids])
            // (100 + percent)
        )

    def _merge_skip(
        self, list_ids: np.ndarray, min_weight: int, candidate_ids: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, total weight) for each candidate found in posting lists totaling at least `min_weight`.

        List heads are popped from a min-heap until their total weight reaches the threshold. No set ID
        below the last one popped can qualify, so all popped lists skip ahead to it.
        """
        set_ids, bounds = self._holders, self._bounds
        weighted_lists = zip(
            list_ids.tolist(), self._weights[list_ids].tolist(), strict=True
        )
        heap = [
            (set_ids[bounds[list_id]], bounds[list_id], bounds[list_id + 1], weight)
            for list_id, weight in weighted_lists
        ]
        heapify(heap)
        while True:
            popped, total_weight = [], 0
            while heap and (total_weight < min_weight or heap[0][0] == popped[-1][0]):
                popped.append(heappop(heap))
                total_weight += popped[-1][3]
            if total_weight < min_weight:
                return
            index = bisect_left(candidate_ids, popped[-1][0])
            if candidate_ids[index : index + 1] == [popped[0][0]]:
                yield candidate_ids[index], total_weight
                index += 1
            if index == len(candidate_ids):
                return
            for _, position, end, weight in popped:
                if (
                    position := bisect_left(
                        set_ids, candidate_ids[index], position, end
                    )
                ) < end:
                    heappush(heap, (set_ids[position], position, end, weight))

    def _probe(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Check whether each posting list contains each set, using binary search."""
        posting_keys = list_ids[:, None] * len(self._sizes) + set_ids
        return (
            self._postings.take(
                np.searchsorted(self._postings, posting_keys), mode="clip"
            )
            == posting_keys
        )
