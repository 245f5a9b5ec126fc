"""Split benchmark items into segments for pigeonhole filtering."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np

from feedmill.llm.hashing import hash_ngrams

# An n-gram that occurs more often than this across items is treated as template text.
MAX_SEGMENT_FREQUENCY = 32
# Segment widths to try for templated items. Shorter segments would match most documents by chance.
_FALLBACK_SEGMENT_WIDTHS = (8, 4, 3)

_SEGMENT_DTYPE = np.dtype(
    [("hash", np.uint64), ("item", np.int32), ("offset", np.int32), ("width", np.int32)]
)


def select_segments(items: Sequence[np.ndarray], counts: Sequence[int]) -> np.ndarray:
    """Return ``counts[i]`` disjoint segments ``(hash, item, offset, width)`` for each array of word hashes.

    Items are split evenly by default. However, a frequent segment, such as a common question prefix, would make every
    item containing it a candidate wherever it occurs. Segments need not cover the whole item, so these items are
    re-split to avoid frequent n-grams, provided enough other words remain.
    """
    even_segments = np.fromiter(_split_evenly(items, counts), _SEGMENT_DTYPE)
    templated_items = np.unique(
        even_segments["item"][_is_frequent(even_segments["hash"])]
    )
    rare_segments = np.empty(0, _SEGMENT_DTYPE)
    for width in _FALLBACK_SEGMENT_WIDTHS:
        if pending := np.setdiff1d(templated_items, rare_segments["item"]).tolist():
            rare_segments = np.append(
                rare_segments,
                np.fromiter(
                    _select_rare_segments(items, counts, pending, width), _SEGMENT_DTYPE
                ),
            )
    return np.append(
        even_segments[~np.isin(even_segments["item"], rare_segments["item"])],
        rare_segments,
    )


def _split_evenly(
    items: Sequence[np.ndarray], counts: Sequence[int]
) -> Iterator[tuple]:
    for item_idx, (words, count) in enumerate(zip(items, counts)):
        for segment_idx in range(count):
            start = segment_idx * len(words) // count
            end = (segment_idx + 1) * len(words) // count
            yield hash_ngrams(words[start:end], end - start)[
                0
            ], item_idx, start, end - start


def _select_rare_segments(
    items: Sequence[np.ndarray],
    counts: Sequence[int],
    item_indices: list[int],
    width: int,
) -> Iterator[tuple]:
    """Yield segments for each item in ``item_indices`` that has enough disjoint, infrequent n-grams."""
    ngram_hashes = [hash_ngrams(items[item_idx], width) for item_idx in item_indices]
    frequent_masks = np.split(
        _is_frequent(np.concatenate(ngram_hashes)),
        np.cumsum(list(map(len, ngram_hashes))),
    )
    for item_idx, hashes, is_frequent in zip(
        item_indices, ngram_hashes, frequent_masks
    ):
        offsets = list(
            islice(
                _select_disjoint_offsets(np.flatnonzero(~is_frequent).tolist(), width),
                counts[item_idx],
            )
        )
        if len(offsets) == counts[item_idx]:
            yield from ((hashes[offset], item_idx, offset, width) for offset in offsets)


def _select_disjoint_offsets(offsets: Iterable[int], width: int) -> Iterator[int]:
    previous_end = 0
    for offset in offsets:
        if offset >= previous_end:
            previous_end = offset + width
            yield offset


def _is_frequent(hashes: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse] > MAX_SEGMENT_FREQUENCY
