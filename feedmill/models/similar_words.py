"""Distributional word similarity for expanding subscribers' keyword lists.

Words are similar if they occur in similar contexts. Each word is represented by the words that co-occur with it more
often than expected by chance. A sparse random projection reduces this to a fixed-size vector while approximately
preserving cosine similarity. Tracked words are then compared with all vectors using tiled matrix multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text import WordRule
from feedmill.operators.combining import look_up, union_tagged
from feedmill.operators.ranking import LEADERBOARD_SIZE, top_k
from feedmill.operators.tracking import normalize_track_terms
from feedmill.operators.words import explode_words, deduplicate_and_weight_texts
from feedmill.scratch import materialize, materialize_with_metric, release

# Subscribers also track hashtags and words in non-Latin scripts.
TERM_RULE = WordRule(pattern=r"#?[\p{L}\p{N}_]+")

VECTOR_WIDTH = 1024
# Approximate number of vocabulary words and tracked (seed) words that a task compares at a time.
WORDS_PER_TILE, SEEDS_PER_TILE = 5_000, 2_000

# Number of context words on each side of a word.
_CONTEXT_WINDOW = 5
# Number of vector dimensions that each context word is hashed to.
_HASHES_PER_CONTEXT = 4


def train_word_vectors(posts: DataFrame, rule: WordRule = TERM_RULE) -> DataFrame:
    """Return a sparse ``vector`` of ``(place, value)`` entries for every ``word`` that co-occurs with another.

    A context word's weight is the number of standard deviations by which the co-occurrence count exceeds its
    expected value. Duplicates of a text, such as reposts, increase its weight sublinearly.
    """
    pairs = materialize(_count_cooccurrences(posts, rule))
    marginals = (
        _symmetrise_pairs(pairs, "together")
        .groupBy("word")
        .agg(F.sum("together").alias("mass"))
    )
    marginals, total_mass = materialize_with_metric(marginals, F.sum("mass"))

    expected = F.col("mass") * F.col("context_mass") / F.lit(total_mass)
    weighted_pairs = (
        pairs.join(marginals, "word")
        .join(marginals.toDF("context", "context_mass"), "context")
        .withColumn("weight", (F.col("together") - expected) / F.sqrt(expected + 1))
        .filter("weight > 0")
    )
    context_hashes = F.array(
        *(F.xxhash64("context", F.lit(salt)) for salt in range(_HASHES_PER_CONTEXT))
    )
    vectors = materialize(
        _symmetrise_pairs(weighted_pairs, "weight")
        .withColumn("draw", F.explode(context_hashes))
        .groupBy(
            "word", F.pmod("draw", F.lit(VECTOR_WIDTH)).cast("short").alias("place")
        )
        .agg(F.sum(F.signum("draw") * F.col("weight")).cast("float").alias("value"))
        .groupBy("word")
        .agg(F.collect_list(F.struct("place", "value")).alias("vector"))
    )
    release(pairs, marginals)
    return vectors


def suggest_terms(
    vectors: DataFrame,
    track_terms: DataFrame,
    k: int = LEADERBOARD_SIZE,
    rule: WordRule = TERM_RULE,
) -> DataFrame:
    """Return each list's top ``k`` new words (``keyword``) by highest ``similarity`` to one of its tracked words.

    ``similar_to`` is that tracked word. A list gets no suggestions only if none of its words co-occurs with any word.
    """
    terms = normalize_track_terms(track_terms).withColumnRenamed("term", "text")
    tracked_words = materialize(explode_words(terms, ["list_id"], rule).distinct())
    # Fetch one extra neighbour per tracked word, since the anti join removes at most that many.
    neighbour_limits = tracked_words.groupBy("list_id").agg(
        (F.count("*") + k).alias("wanted")
    )
    candidates = (
        _find_nearest_per_tile(
            materialize(
                look_up(tracked_words, neighbour_limits, "list_id").join(
                    vectors, "word"
                )
            ),
            vectors,
        )
        .join(
            tracked_words.toDF("list_id", "keyword"),
            ["list_id", "keyword"],
            "left_anti",
        )
        .groupBy("list_id", "keyword")
        .agg(F.max(F.struct("similarity", "similar_to")).alias("closest"))
        .select("list_id", "keyword", "closest.*")
    )
    return top_k(candidates, k, [-F.col("similarity"), "keyword"], ["list_id"])


def _count_cooccurrences(posts: DataFrame, rule: WordRule) -> DataFrame:
    """Return weighted co-occurrence counts (``together``) within the context window, with ``word`` < ``context``."""
    word, context = F.col("word"), F.col("context")
    texts = deduplicate_and_weight_texts(posts, rule).select(
        "weight", F.split("text", " ").alias("words")
    )
    return (
        texts.select("weight", "words", F.posexplode("words").alias("index", "word"))
        .select(
            "weight",
            "word",
            F.explode(F.slice("words", F.col("index") + 2, _CONTEXT_WINDOW)).alias(
                "context"
            ),
        )
        .filter(word != context)
        .groupBy(
            F.least(word, context).alias("word"),
            F.greatest(word, context).alias("context"),
        )
        .agg(F.sum("weight").alias("together"))
    )


def _symmetrise_pairs(pairs: DataFrame, value_col: str) -> DataFrame:
    reversed_pair = F.struct(
        F.col("context").alias("word"), F.col("word").alias("context")
    )
    return pairs.select(
        F.inline(F.array(F.struct("word", "context"), reversed_pair)), value_col
    )


def _find_nearest_per_tile(seeds: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return up to ``wanted`` nearest neighbours for each list from each tile."""

    def to_unit_vectors(table: pa.Table) -> np.ndarray:
        entries = table["vector"].combine_chunks()
        indices, values = (field.to_numpy() for field in entries.flatten().flatten())
        dense = np.zeros((len(table), VECTOR_WIDTH))
        dense[pc.list_parent_indices(entries).to_numpy(), indices] = values
        return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)

    def search_tile(tile):
        queries, candidates = (
            tile.filter(pc.field("kind") == kind).sort_by("word")
            for kind in ("seed", "word")
        )
        # Round so that floating-point summation order cannot change the ranking.
        similarities = np.round(
            to_unit_vectors(queries) @ to_unit_vectors(candidates).T, 6
        )
        list_ids = queries["list_id"].to_numpy()
        words = candidates["word"].to_pylist()
        neighbours = []
        for list_id in np.unique(list_ids):
            query_rows = np.flatnonzero(list_ids == list_id)[::-1]
            best_rows = query_rows[similarities[query_rows].argmax(axis=0)]
            best_scores = similarities[query_rows].max(axis=0)
            for column in np.argsort(-best_scores, kind="stable")[
                : queries["wanted"][query_rows[0]].as_py()
            ]:
                neighbours.append(
                    (
                        list_id,
                        words[column],
                        best_scores[column],
                        queries["word"][best_rows[column]].as_py(),
                    )
                )
        fields = {
            "list_id": pa.int64(),
            "keyword": pa.string(),
            "similarity": pa.float64(),
            "similar_to": pa.string(),
        }
        return pa.Table.from_struct_array(pa.array(neighbours, pa.struct(fields)))

    def assign_tiles(
        df: DataFrame, partition_axis: str, replication_axis: str
    ) -> DataFrame:
        bucketed = df.withColumn(
            partition_axis,
            F.pmod(
                F.hash(*df.drop("vector").columns), F.lit(grid_shape[partition_axis])
            ),
        )
        return bucketed.withColumn(
            replication_axis,
            F.explode(F.sequence(F.lit(0), F.lit(grid_shape[replication_axis] - 1))),
        )

    grid_shape = {
        "row": seeds.count() // SEEDS_PER_TILE + 1,
        "column": vectors.count() // WORDS_PER_TILE + 1,
    }
    tiles = union_tagged(
        seed=assign_tiles(seeds, "row", "column"),
        word=assign_tiles(vectors, "column", "row"),
    ).groupBy(*grid_shape)
    return tiles.applyInArrow(
        search_tile,
        "list_id bigint, keyword string, similarity double, similar_to string",
    )
