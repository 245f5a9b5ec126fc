"""T-occurrence search over the posting lists of one shard.

Implements DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches",
2008). Identical posting lists are stored as one weighted list, since near-duplicates share hundreds of shingles.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from feedmill.llm.hashing import find_in_sorted, find_run_starts

# Coefficient from the paper that controls how much of the threshold is allocated to the long lists.
_PROBE_COST = 0.0085

WeightedList = tuple[list[int], int]


class InvertedIndex:
    """Index that maps each token to the sorted ids of the sets containing it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
        starts = find_run_starts(tokens[order])
        set_hashes = np.random.default_rng(0).integers(
            2**64, size=len(sets), dtype=np.uint64
        )
        signatures = np.add.reduceat(set_hashes[set_ids], starts)
        _, unique_indices, self._list_of_token = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        ends = np.append(starts[1:], len(tokens))
        self._tokens = tokens[order[starts]]
        self._lists = [
            set_ids[start:end].tolist()
            for start, end in zip(starts[unique_indices], ends[unique_indices])
        ]

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, active_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for each active set with at least ``min_overlaps[set_id]`` of the query's tokens.

        The caller may clear entries of ``active_mask`` between results; the merge then skips those sets.
        """
        lists = self._lists_of(query)
        if not lists or 1 not in active_mask:
            return
        threshold = int(min_overlaps[np.frombuffer(active_mask, bool)].min())
        max_long_weight = min(
            threshold - 1, threshold / (_PROBE_COST * math.log2(len(lists[-1][0])) + 1)
        )
        long_lists, long_weight = [], 0
        while lists and long_weight + lists[-1][1] <= max_long_weight:
            long_lists.append(lists.pop())
            long_weight += long_lists[-1][1]

        for candidate, short_overlap in _merge_skip(
            lists, threshold - long_weight, active_mask
        ):
            slack = short_overlap + long_weight - int(min_overlaps[candidate])
            for set_ids, weight in reversed(long_lists):
                if slack < 0:
                    break
                position = bisect_left(set_ids, candidate)
                if position == len(set_ids) or set_ids[position] != candidate:
                    slack -= weight
            if slack >= 0:
                yield candidate, int(min_overlaps[candidate]) + slack

    def _lists_of(self, query: np.ndarray) -> list[WeightedList]:
        """Return the weighted posting lists for the query's tokens, shortest first."""
        positions = find_in_sorted(self._tokens, query)
        list_ids, weights = np.unique(
            self._list_of_token[positions[positions >= 0]], return_counts=True
        )
        lists = [
            (self._lists[list_id], weight)
            for list_id, weight in zip(list_ids.tolist(), weights.tolist())
        ]
        return sorted(lists, key=lambda entry: len(entry[0]))


def _merge_skip(
    lists: Sequence[WeightedList], threshold: int, active_mask: bytearray
) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, weight)`` in id order for active sets whose total list weight is at least ``threshold``."""
    heap = [(set_ids[0], list_id) for list_id, (set_ids, _) in enumerate(lists)]
    heapify(heap)
    while heap:
        min_id = pivot = heap[0][0]
        popped, weight = [], 0
        while heap and (weight < threshold or heap[0][0] == pivot):
            pivot, list_id = heappop(heap)
            popped.append(list_id)
            weight += lists[list_id][1]
        if weight < threshold:
            return
        if min_id == pivot:
            if active_mask[pivot]:
                yield pivot, weight
            pivot += 1
        # Ids below the pivot cannot reach the threshold, so all popped lists can skip them.
        target = active_mask.find(1, pivot)
        if target < 0:
            return
        for list_id in popped:
            set_ids = lists[list_id][0]
            position = bisect_left(set_ids, target)
            if position < len(set_ids):
                heappush(heap, (set_ids[position], list_id))
