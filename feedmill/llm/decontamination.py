"""Detect benchmark contamination in documents using approximate matching.

An item that allows ``k`` edits is split into ``k + 1`` segments. An edit affects at most one segment, so every
occurrence within ``k`` edits contains an exact segment match. The range around each such match is then verified with
Myers' bit-parallel edit distance (1999). There are no false negatives, and documents are never shuffled.

Edits insert, delete or replace whole words. Words are runs of letters and digits, or single Chinese and Japanese
characters, compared by 64-bit hashes after Unicode normalisation and case folding. Punctuation and spacing are ignored.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.columns import temp_column_name, to_valid_text
from feedmill.llm.hashing import hash_ngrams, hash_words
from feedmill.llm.pieces import select_segments
from feedmill.llm.tasks import BroadcastObject, map_values
from feedmill.scratch import materialize, release

# The items are indexed and broadcast in blocks of about this many characters. Each block takes one scan of the corpus.
CHARS_PER_BLOCK = 32_000_000

# Kana and CJK unified ideographs, which are written without spaces.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(f"[^\\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_MATCHES_TYPE = (
    "array<struct<item_id: long, distance: int, item_words: int, end_word: long>>"
)


@dataclass(frozen=True)
class MatchRule:
    """Matching thresholds. An item matches if at most ``error_percent`` of its words are edited.

    Items with fewer than ``min_words`` words are prone to false positives, so they only match documents that are at
    most twice their length.
    """

    error_percent: int = 20
    min_words: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100:
            raise ValueError("error_percent must be from 0 to 99")

    def budget(self, words: int) -> int:
        return words * self.error_percent // 100


def with_benchmark_matches(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: MatchRule = MatchRule(),
    name: str = "matches",
) -> DataFrame:
    """Set column ``name`` to the benchmark items ``(item_id, text)`` found in each row's ``text``, sorted by id.

    Each match contains ``item_id``, ``distance`` (minimum edit distance), ``item_words`` (the item's word count) and
    ``end_word`` (the exclusive end offset, in words, of the first best match in the document).

    Null texts, and items or documents without words, never match. Items are deduplicated on ``(item_id, text)``, so
    those sharing only an id or only a text are matched separately. All rows and other columns of ``docs_df`` are
    preserved, and texts are searched without truncation. Either DataFrame may be empty.
    """
    items_df = items_df.select(
        F.col("item_id").cast("long"), to_valid_text("text").alias("text")
    ).distinct()
    n_blocks = (
        items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // CHARS_PER_BLOCK + 1
    matches_col = temp_column_name("matches")
    result_df = docs_df.withColumn(matches_col, F.array().cast(_MATCHES_TYPE))
    materialized_dfs = []
    for block_id in range(n_blocks):
        if block_id:
            # Materialize between blocks so that executors hold only one index in memory at a time.
            result_df = materialize(result_df)
            release(*materialized_dfs)
            materialized_dfs = [result_df]
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        result_df = result_df.withColumn(
            matches_col, F.concat(matches_col, _match_item_batch(block_df, rule))
        )
    return result_df.withColumn(name, F.sort_array(matches_col)).drop(matches_col)


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all columns."""
    matches_col = temp_column_name("matches")
    return (
        with_benchmark_matches(docs_df, items_df, rule, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` that best matches ``pattern``.

    Each column of the distance matrix is encoded as two bit vectors of vertical deltas: ``v_pos`` (+1), ``v_neg`` (-1).
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        v_neg = h_pos << 1 & diag_zero & full_mask
        v_pos = (h_neg << 1 | ~(h_pos << 1 | diag_zero)) & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _match_item_batch(items_df: DataFrame, rule: MatchRule) -> Column:
    table = items_df.toArrow()
    index = _SegmentIndex(table["item_id"].to_pylist(), table["text"].to_pylist(), rule)
    broadcast_index = BroadcastObject(items_df.sparkSession, index)
    return map_values(
        to_valid_text("text"),
        lambda text: broadcast_index.value.matches(text),
        _MATCHES_TYPE,
    )


def _tokenize_and_hash(text: str) -> np.ndarray:
    return hash_words(
        _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())
    )


class _SegmentIndex:
    """Sorted index that maps each segment hash to its item and its offset within that item."""

    def __init__(
        self, item_ids: list[int | None], texts: list[str], rule: MatchRule
    ) -> None:
        self._rule, self._item_ids = rule, item_ids
        self._items = [_tokenize_and_hash(text) for text in texts]
        segment_counts = [
            rule.budget(len(words)) + 1 if len(words) else 0 for words in self._items
        ]
        segments = np.sort(select_segments(self._items, segment_counts), order="hash")
        self._hashes, self._owners, self._offsets = (
            segments[field].copy() for field in ("hash", "item", "offset")
        )
        self._widths = np.unique(segments["width"]).tolist()
        # A sparse prefilter on the leading hash bits rejects nearly all n-grams with a single lookup.
        prefix_bits = min(len(segments).bit_length() + 10, 26)
        self._shift = np.uint64(64 - prefix_bits)
        self._may_hold = np.zeros(1 << prefix_bits, bool)
        self._may_hold[self._hashes >> self._shift] = True

    def matches(self, text: str) -> list[tuple[int | None, int, int, int]]:
        words = _tokenize_and_hash(text)
        results = []
        for item_idx, starts in self._aligned_starts(words).items():
            item = self._items[item_idx].tolist()
            if len(item) < self._rule.min_words and len(words) > 2 * len(item):
                continue
            max_edits = self._rule.budget(len(item))
            best = (max_edits + 1, 0)
            for start, end in _merge_candidate_ranges(starts, len(item), max_edits):
                distance, end_offset = find_best_match(item, words[start:end].tolist())
                best = min(best, (distance, start + end_offset))
            if best[0] <= max_edits:
                results.append((self._item_ids[item_idx], best[0], len(item), best[1]))
        return results

    def _aligned_starts(self, words: np.ndarray) -> dict[int, set[int]]:
        """Map each item with an exact segment match to its candidate starts, assuming no edits before the segment."""
        starts = defaultdict(set)
        for width in self._widths:
            ngram_hashes = hash_ngrams(words, width)
            for position in np.flatnonzero(
                self._may_hold[ngram_hashes >> self._shift]
            ).tolist():
                lo, hi = (
                    self._hashes.searchsorted(ngram_hashes[position], side)
                    for side in ("left", "right")
                )
                for item_idx, offset in zip(
                    self._owners[lo:hi].tolist(), self._offsets[lo:hi].tolist()
                ):
                    starts[item_idx].add(position - offset)
        return starts


def _merge_candidate_ranges(
    starts: set[int], length: int, max_edits: int
) -> list[list[int]]:
    """Return the candidate match ranges, merging overlaps so that no word is verified twice."""
    merged: list[list[int]] = []
    for start in sorted(starts):
        if merged and start - max_edits <= merged[-1][1]:
            merged[-1][1] = start + length + max_edits
        else:
            merged.append([max(start - max_edits, 0), start + length + max_edits])
    return merged
