"""Build word shingle sets and find the shingles that each document shares with others.

Most shingles occur in only one document and cannot contribute to any overlap. One shuffle of packed postings filters
them out, and a second regroups the remaining postings by document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedmill.llm.hashing import (
    find_in_sorted,
    find_run_starts,
    hash_ngrams,
    hash_words,
)
from feedmill.llm.tasks import BroadcastObject, map_values
from feedmill.session import get_shuffle_partitions

# Target number of postings that a task holds in memory at a time.
POSTINGS_PER_BUCKET = 500_000
# Maximum packed rows per batch of postings, so that each row is large enough to be worth packing.
MAX_FAN_OUT = 20_000

# A token is a shingle hash prefixed with a five-bit frequency class, so rare tokens sort first.
_HASH_BITS = 58
_MAX_FREQUENCY_CLASS = 31

# Hot shingles are detected by sampling. This only reduces bucket skew and does not affect the result.
_SAMPLED_POSTINGS = 1_000_000
_MIN_SAMPLE_FRACTION = 1e-4
_HOT_SAMPLE_THRESHOLD = 8
_MAX_HOT_SHINGLES = 1_000_000

_PACKED_SCHEMA = "bucket long, doc_ids binary, shingles binary"


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles. A shorter text is hashed as a single shingle."""
    word_hashes = hash_words((text or b"").lower().split())
    hashes = hash_ngrams(word_hashes, min(width, len(word_hashes))) >> np.uint64(
        64 - _HASH_BITS
    )
    hashes.sort()
    return hashes[find_run_starts(hashes)].view(np.int64)


def set_summary(text: Column, width: int) -> Column:
    """Return a struct with the ``size`` and 128-bit ``digest`` of the text's shingle set."""

    def summarize(value: bytes | None) -> tuple[int, bytes]:
        shingles = shingle_set(value, width)
        return len(shingles), xxh3_128_digest(shingles.tobytes())

    return map_values(
        text.cast("binary"), summarize, "struct<size: long, digest: binary>"
    )


def build_candidate_sets(
    docs: DataFrame, sizes_df: DataFrame, width: int, min_shared_percent: int
) -> DataFrame:
    """Return the documents that share at least ``min_shared_percent`` of their shingles with the rest of ``docs``.

    ``sizes_df`` holds the set ``size`` of every ``doc_id``. The result adds the shared shingles as ``tokens``, rarest
    first, and their minimum hash as ``home``, which is usually the same for similar documents.
    """
    num_postings = sizes_df.agg(F.sum("size")).first()[0] or 1
    num_buckets = _next_prime(
        max(
            num_postings // POSTINGS_PER_BUCKET,
            get_shuffle_partitions(docs.sparkSession),
        )
    )
    texts_df = docs.select("doc_id", F.col("text").cast("binary"))
    hot_shingles = BroadcastObject(
        docs.sparkSession, _estimate_hot_shingles(texts_df, width, num_postings)
    )

    # A hot shingle is already known to be shared, so its postings do not need to be co-located.
    shingle_partitioner = _PostingPartitioner(
        num_buckets,
        lambda ids, shingles: np.where(
            hot_shingles.value.frequency_of(shingles) > 0, ids, shingles
        ),
    )
    doc_partitioner = _PostingPartitioner(num_buckets, lambda ids, _: ids)

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles in _postings(batches, width):
            yield from shingle_partitioner.pack(doc_ids, shingles).to_batches()

    def filter_shared_postings(bucket):
        doc_ids, shingles = _unpack_postings(bucket)
        unique_shingles, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        estimated_counts = hot_shingles.value.frequency_of(unique_shingles)
        frequency_classes = np.log2(
            np.where(estimated_counts > 0, estimated_counts, counts)
        ).astype(np.int64)
        tokens = unique_shingles | (
            np.minimum(frequency_classes, _MAX_FREQUENCY_CLASS) << _HASH_BITS
        )
        is_shared = (frequency_classes > 0)[inverse]
        return doc_partitioner.pack(doc_ids[is_shared], tokens[inverse[is_shared]])

    shared_df = shingle_partitioner.grouped(
        texts_df.mapInArrow(partition_postings, _PACKED_SCHEMA)
    ).applyInArrow(filter_shared_postings, _PACKED_SCHEMA)
    bucketed_sizes_df = sizes_df.select(
        F.pmod("doc_id", F.lit(num_buckets)).alias("bucket"), "doc_id", "size"
    )
    return (
        doc_partitioner.grouped(shared_df)
        .cogroup(bucketed_sizes_df.groupBy("bucket"))
        .applyInArrow(
            lambda bucket, bucket_sizes: _assemble_candidate_sets(
                bucket, bucket_sizes, min_shared_percent
            ),
            "doc_id long, size long, home long, tokens array<long>",
        )
    )


class _PostingPartitioner:
    """Partitions postings into buckets by ``key``. Very large bucket counts take two shuffles, the first by bucket range."""

    def __init__(
        self, num_buckets: int, key: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> None:
        self._buckets, self._key = num_buckets, key
        self._range = math.ceil(num_buckets / MAX_FAN_OUT)

    def pack(self, doc_ids: np.ndarray, shingles: np.ndarray) -> pa.Table:
        return _pack_postings(
            self._key(doc_ids, shingles) % self._buckets // self._range,
            doc_ids,
            shingles,
        )

    def grouped(self, packed_df: DataFrame) -> GroupedData:
        if self._range > 1:
            packed_df = packed_df.hint("rebalance", "bucket").mapInArrow(
                self._second_hop, _PACKED_SCHEMA
            )
        return packed_df.groupBy("bucket")

    def _second_hop(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles in map(_unpack_postings, batches):
            yield from _pack_postings(
                self._key(doc_ids, shingles) % self._buckets, doc_ids, shingles
            ).to_batches()


@dataclass(frozen=True)
class _HotShingles:
    shingles: np.ndarray
    # Estimated frequency of each hot shingle, followed by a 0 sentinel for all other shingles.
    estimates: np.ndarray

    def frequency_of(self, shingles: np.ndarray) -> np.ndarray:
        return self.estimates[find_in_sorted(self.shingles, shingles)]


def _estimate_hot_shingles(
    texts_df: DataFrame, width: int, num_postings: int
) -> _HotShingles:
    sample_fraction = min(
        max(_SAMPLED_POSTINGS / num_postings, _MIN_SAMPLE_FRACTION), 1.0
    )
    shingles = map_values(
        F.col("text"), lambda text: shingle_set(text, width), "array<long>"
    )
    counts_df = (
        texts_df.sample(sample_fraction, seed=0)
        .select(F.explode_outer(shingles).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_shingles_df = (
        counts_df.dropna()
        .filter(F.col("count") >= _HOT_SAMPLE_THRESHOLD)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_SHINGLES)
    )
    table = hot_shingles_df.toArrow().sort_by("shingle")
    return _HotShingles(
        table["shingle"].to_numpy(),
        np.append(table["count"].to_numpy() / sample_fraction, 0),
    )


def _postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of document ids and shingles in batches of about ``POSTINGS_PER_BUCKET`` postings."""
    doc_ids, shingle_sets, num_buffered = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            doc_ids.append(doc_id)
            shingle_sets.append(shingle_set(text.as_py(), width))
            num_buffered += len(shingle_sets[-1])
            if num_buffered >= POSTINGS_PER_BUCKET:
                yield np.repeat(doc_ids, list(map(len, shingle_sets))), np.concatenate(
                    shingle_sets
                )
                doc_ids, shingle_sets, num_buffered = [], [], 0
    if num_buffered:
        yield np.repeat(doc_ids, list(map(len, shingle_sets))), np.concatenate(
            shingle_sets
        )


def _pack_postings(
    bucket_ids: np.ndarray, doc_ids: np.ndarray, shingles: np.ndarray
) -> pa.Table:
    """Pack postings into one row per bucket. Document ids are split into byte planes for better shuffle compression."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(bucket_ids[order])
    indices_by_bucket = np.split(order, starts)[1:]
    byte_planes = [
        doc_ids[indices].view(np.uint8).reshape(-1, 8).T.tobytes()
        for indices in indices_by_bucket
    ]
    return pa.table(
        {
            "bucket": pa.array(bucket_ids[order[starts]], pa.int64()),
            "doc_ids": pa.array(byte_planes, pa.binary()),
            "shingles": pa.array(
                [shingles[indices].tobytes() for indices in indices_by_bucket],
                pa.binary(),
            ),
        }
    )


def _unpack_postings(
    bucket: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.hstack(
        [
            np.frombuffer(packed_ids, np.uint8).reshape(8, -1)
            for packed_ids in [b"", *bucket["doc_ids"].to_pylist()]
        ]
    )
    shingles = b"".join(bucket["shingles"].to_pylist())
    return np.frombuffer(byte_planes.T.tobytes(), np.int64), np.frombuffer(
        shingles, np.int64
    )


def _assemble_candidate_sets(
    bucket: pa.Table, sizes: pa.Table, min_shared_percent: int
) -> pa.Table:
    doc_ids, tokens = _unpack_postings(bucket)
    sizes = sizes.sort_by("doc_id")
    doc_indices = np.searchsorted(sizes["doc_id"].to_numpy(), doc_ids)
    shared_counts = np.bincount(doc_indices, minlength=len(sizes))
    is_candidate = (shared_counts > 0) & (
        100 * shared_counts >= min_shared_percent * sizes["size"].to_numpy()
    )
    doc_indices, tokens = (
        doc_indices[is_candidate[doc_indices]],
        tokens[is_candidate[doc_indices]],
    )
    tokens = tokens[np.lexsort((tokens, doc_indices))]
    offsets = np.append(0, np.cumsum(shared_counts[is_candidate]))
    min_hashes = np.minimum.reduceat(tokens & ((1 << _HASH_BITS) - 1), offsets[:-1])
    candidates = sizes.select(["doc_id", "size"]).filter(
        pa.array(is_candidate, pa.bool_())
    )
    token_lists = pa.ListArray.from_arrays(offsets, tokens)
    return candidates.append_column("home", pa.array(min_hashes)).append_column(
        "tokens", token_lists
    )


def _next_prime(minimum: int) -> int:
    """Return the smallest prime >= ``minimum``. A prime bucket count avoids skew when ids end in the same digits or bits."""
    return next(
        n
        for n in count(max(minimum, 2))
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    )
