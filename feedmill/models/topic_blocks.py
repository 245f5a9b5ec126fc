"""Per-task numerical routines for the topic model.

A block holds a partition of the texts and a topic-by-word ``counts`` matrix covering only the words in those texts.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

BACKGROUND_SHARE = 0.7
SMOOTHING = 0.01

Block = SimpleNamespace

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Build a block and return a single row with its ID and pickled arrays."""
    vocabulary = vocabulary.sort_by("word")
    words = vocabulary["word"].combine_chunks()
    block = Block(
        words=words,
        tokens=pc.index_in(pc.list_flatten(texts["words"]), words).to_numpy(),
        lengths=pc.list_value_length(texts["words"]).to_numpy(),
        weights=texts["weight"].to_numpy(),
        counts=np.stack([topic.to_numpy() for topic in vocabulary["start"].flatten()]),
        **{
            name: vocabulary[name].to_numpy()
            for name in ("word_id", "background", "trust", "shared", "listed")
        },
    )
    block.posts = np.full(len(block.counts), block.weights.sum() / len(block.counts))
    return pa.table({"block": texts["block"][:1], "arrays": [pickle.dumps(block)]})


def totals(block: Block) -> np.ndarray:
    """Return this block's contribution to each topic's smoothed word count and post count."""
    return np.stack(
        [(block.counts[:, block.listed] + SMOOTHING).sum(axis=1), block.posts]
    )


def update_topic_counts(
    block: Block, topic_word_totals: np.ndarray, topic_post_totals: np.ndarray
) -> Block:
    """Run one local EM step: compute each text's topic posterior, then re-estimate the block's topic-word counts."""
    word_probs = (
        (1 - BACKGROUND_SHARE) * (block.counts + SMOOTHING) / topic_word_totals[:, None]
    )
    log_likelihoods = block.trust * np.log(word_probs + block.background)
    tokens = block.tokens.astype(np.intp)
    text_indices = np.repeat(np.arange(len(block.lengths)), block.lengths)
    posteriors = np.empty((len(word_probs), len(block.lengths)))
    for topic, post_count in enumerate(topic_post_totals):
        posteriors[topic] = np.log(post_count) + np.bincount(
            text_indices, log_likelihoods[topic][tokens], len(block.lengths)
        )
    posteriors -= posteriors.max(axis=0)
    np.exp(posteriors, out=posteriors)
    posteriors *= block.weights / posteriors.sum(axis=0)
    expected_counts = np.stack(
        [
            np.bincount(tokens, weights[text_indices], len(block.words))
            for weights in posteriors
        ]
    )
    return _replace_arrays(
        block,
        counts=expected_counts * word_probs / (word_probs + block.background),
        posts=posteriors.sum(axis=1),
    )


def emit_shared_counts(block_id: int, block: Block, num_groups: int) -> Iterator[tuple]:
    """Yield the counts of words shared with other blocks, keyed by word group."""
    shared_columns = np.flatnonzero(block.shared)
    group_ids = block.word_id[shared_columns] % num_groups
    for group_id in np.unique(group_ids).tolist():
        columns = shared_columns[group_ids == group_id]
        yield group_id, (
            block_id,
            block.word_id[columns],
            columns,
            block.counts[:, columns],
        )


def add_up(parts: Iterable[tuple]) -> Iterator[tuple]:
    """Sum the partial counts of one word group and yield the totals for each block's words, keyed by block ID."""
    parts = sorted(parts, key=lambda part: part[0])
    all_word_ids = np.unique(np.concatenate([word_ids for _, word_ids, _, _ in parts]))
    global_counts = np.zeros((len(parts[0][-1]), len(all_word_ids)))
    for _, word_ids, _, counts in parts:
        global_counts[:, np.searchsorted(all_word_ids, word_ids)] += counts
    for block_id, word_ids, columns, _ in parts:
        yield block_id, (
            columns,
            global_counts[:, np.searchsorted(all_word_ids, word_ids)],
        )


def apply_global_counts(blocks: Iterable[Block], updates: Iterable[tuple]) -> Block:
    """Return a copy of the single block in ``blocks`` with its local counts replaced by the global counts."""
    (block,) = blocks
    counts = block.counts.copy()
    for columns, global_counts in updates:
        counts[:, columns] = global_counts
    return _replace_arrays(block, counts=counts)


def get_top_words(
    block: Block, topic_word_totals: np.ndarray, k: int
) -> Iterator[tuple[int, str, float]]:
    """Yield ``(topic, word, weight)`` for each topic's top ``k`` listed words in this block, breaking ties by word."""
    listed_columns = np.flatnonzero(block.listed)
    for topic, word_total in enumerate(topic_word_totals):
        weights = (block.counts[topic, listed_columns] + SMOOTHING) / word_total
        for index in np.argsort(-weights, kind="stable")[:k]:
            yield topic, block.words[listed_columns[index]].as_py(), float(
                weights[index]
            )


def _replace_arrays(block: Block, **arrays: np.ndarray) -> Block:
    return Block(**(vars(block) | arrays))
