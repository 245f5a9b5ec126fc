"""Topic modeling for trending words.

Standard latent Dirichlet allocation assumes that each document mixes many topics, but posts are too short for that.
This model assigns one topic per post and draws each word from either that topic or a background distribution
(following Zhao et al., ECIR 2011). The background keeps globally frequent words out of the topics' top words.

Texts are partitioned once into bounded-size blocks, which are cached on the executors with their word counts.
Each expectation-maximization (EM) iteration shuffles only the counts of words shared between blocks, once per block
regardless of word frequency. Only per-topic totals are collected to the driver.
"""

from __future__ import annotations

import math
import operator
import pickle

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.draws import DEFAULT_SEED
from feedmill.functions.text import DEFAULT_RULE, WordRule
from feedmill.models import topic_blocks
from feedmill.operators.ranking import LEADERBOARD_SIZE, top_k
from feedmill.operators.words import count_words_per_row, deduplicate_and_weight_texts
from feedmill.scratch import (
    materialize,
    materialize_with_metric,
    release,
    scratch_folder,
    scratch_scope,
)

DEFAULT_NUM_TOPICS = 25
WORDS_PER_BLOCK = 4_000_000
# Checkpoint interval in iterations. Limits lineage growth and recomputation after an executor is lost.
STEPS_BETWEEN_SAVES = 20

# If a word occurs in at most this many texts, they can be co-located in one block without causing skew.
_RARE_WORD_DOC_THRESHOLD = 100
_PACKED_SCHEMA = "block bigint, arrays binary"


def fit_topics(
    posts: DataFrame,
    topics: int = DEFAULT_NUM_TOPICS,
    k: int = LEADERBOARD_SIZE,
    iterations: int = 12,
    seed: int = DEFAULT_SEED,
    rule: WordRule = DEFAULT_RULE,
) -> DataFrame:
    """Fit the model and return each topic's top ``k`` words with their probabilities (``weight``).

    Topics are numbered from 1 by descending share of posts. All words of all posts are used. A text's weight
    grows sublinearly with its duplicate count, so that viral reposts do not become topics of their own.
    """
    spark = posts.sparkSession
    output_folder = scratch_folder(spark, "topics")
    with scratch_scope():
        model = _TopicModel(_initialise_blocks(posts, topics, seed, rule), topics)
        try:
            for iteration in range(iterations):
                if iteration and iteration % STEPS_BETWEEN_SAVES == 0:
                    model.save(spark)
                model.improve()
            top_words = model.leading_words(spark, k)
            top_words.write.parquet(output_folder.path)
        finally:
            model.close()
    return output_folder.read(top_words.schema)


def _initialise_blocks(posts: DataFrame, topics: int, seed: int, rule: WordRule) -> RDD:
    """Build the initial RDD of ``(block_id, block)`` pairs, with one block per partition."""
    texts, token_count = materialize_with_metric(
        deduplicate_and_weight_texts(posts, rule).withColumn(
            "post", F.xxhash64("text")
        ),
        F.sum(F.size(F.split("text", " "))),
    )
    num_blocks = max(
        math.ceil((token_count or 0) / WORDS_PER_BLOCK),
        posts.sparkSession.sparkContext.defaultParallelism,
    )
    tokens = materialize(count_words_per_row(texts, ["post", "weight"], rule))
    word_stats = tokens.groupBy("word").agg(
        F.expr("sum(weight * cnt) AS uses"), F.count("*").alias("texts")
    )
    words, total_weight = materialize_with_metric(
        word_stats.withColumn("word_id", F.monotonically_increasing_id()), F.sum("uses")
    )
    assigned_texts = materialize(
        texts.join(_find_rarest_shared_words(tokens, words), "post", "left").select(
            F.pmod(F.coalesce("rarest", "post"), num_blocks).alias("block"),
            "weight",
            rule.words(F.col("text")).alias("words"),
        )
    )
    release(texts, tokens)

    block_words = assigned_texts.select(
        "block", F.explode("words").alias("word")
    ).distinct()
    vocabularies = words.join(
        block_words.groupBy("word").agg(F.collect_list("block").alias("blocks")), "word"
    )
    vocabularies = vocabularies.select(
        "*", F.posexplode("blocks").alias("copy", "block")
    ).select(
        "block",
        "word",
        "word_id",
        (topic_blocks.BACKGROUND_SHARE * F.col("uses") / (total_weight or 1.0)).alias(
            "background"
        ),
        # A word's counts come partly from the post being scored, and entirely so if no other text contains it.
        F.expr("(texts - 1) / (texts + 1) AS trust"),
        F.expr("size(blocks) > 1 AS shared"),
        # Exactly one block owns each word, so it is counted once in totals and top-word lists.
        F.expr("copy = 0 AS listed"),
        _random_initial_counts(topics, seed).alias("start"),
    )
    by_block = assigned_texts.groupBy("block").cogroup(vocabularies.groupBy("block"))
    return _unpack_blocks(
        by_block.applyInArrow(topic_blocks.pack, _PACKED_SCHEMA), num_blocks
    )


def _unpack_blocks(packed: DataFrame, num_blocks: int) -> RDD:
    return packed.rdd.map(tuple).partitionBy(num_blocks).mapValues(pickle.loads)


def _find_rarest_shared_words(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Hash the ``rarest`` word each text shares with a few others. Co-locating them avoids shuffling its counts."""
    rare_tokens = tokens.join(
        words.filter(F.col("texts") <= _RARE_WORD_DOC_THRESHOLD), "word"
    ).withColumn("hash", F.hash("word"))
    rarest = F.expr(
        "min_by(hash, shiftleft(texts, 32) + hash) FILTER (WHERE texts > 1) AS rarest"
    )
    return rare_tokens.groupBy("post").agg(rarest)


def _random_initial_counts(topics: int, seed: int) -> Column:
    def uniform_sql(topic: int, draw_index: int) -> str:
        return (
            f"(pmod(xxhash64({seed}, {topic}, {draw_index}, word), 1000000) + 1) / 1e6"
        )

    noise = (
        f"(-ln({uniform_sql(t, 0)}) - ln({uniform_sql(t, 1)}))" for t in range(topics)
    )
    return F.struct(
        *(
            F.expr(f"uses * {factor} / {2 * topics} AS n{t}")
            for t, factor in enumerate(noise)
        )
    )


class _TopicModel:
    """Distributed word-topic counts, with each word's counts stored in the blocks that contain it."""

    def __init__(self, blocks: RDD, topics: int):
        self._topics = topics
        self._parts = blocks.getNumPartitions()
        self._blocks = blocks
        self._adopt(blocks)

    def improve(self) -> None:
        """Run one EM iteration: compute each post's topic probabilities, then update the word-topic counts."""
        num_partitions = self._parts
        word_totals = self._topic_uses
        post_totals = self._topic_posts
        updated_blocks = self._blocks.mapValues(
            lambda block: topic_blocks.update_topic_counts(
                block, word_totals, post_totals
            )
        )
        updated_blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            global_counts = (
                updated_blocks.flatMap(
                    lambda entry: topic_blocks.emit_shared_counts(
                        *entry, num_partitions
                    )
                )
                .groupByKey(num_partitions)
                .values()
                .flatMap(topic_blocks.add_up)
                # Co-partition the counts with the blocks so that the cogroup does not shuffle the blocks.
                .partitionBy(num_partitions)
            )
            self._adopt(
                updated_blocks.cogroup(global_counts, num_partitions).mapValues(
                    lambda groups: topic_blocks.apply_global_counts(*groups)
                )
            )
        finally:
            updated_blocks.unpersist()

    def save(self, spark: SparkSession) -> None:
        """Checkpoint the blocks to a scratch table and continue from that copy."""
        checkpoint = materialize(
            spark.createDataFrame(self._blocks.mapValues(pickle.dumps), _PACKED_SCHEMA)
        )
        self._adopt(_unpack_blocks(checkpoint, self._parts))

    def leading_words(self, spark: SparkSession, k: int) -> DataFrame:
        word_totals = self._topic_uses
        shares = (self._topic_posts / self._topic_posts.sum()).tolist()
        ranked_topics = sorted(range(self._topics), key=lambda topic: -shares[topic])
        labels = {
            topic: (rank, shares[topic]) for rank, topic in enumerate(ranked_topics, 1)
        }
        rows = self._blocks.values().flatMap(
            lambda block: (
                (*labels[topic], *entry)
                for topic, *entry in topic_blocks.get_top_words(block, word_totals, k)
            )
        )
        weights = spark.createDataFrame(
            rows, "topic int, topic_share double, word string, weight double"
        )
        return top_k(weights, k, [-F.col("weight"), "word"], ["topic", "topic_share"])

    def close(self) -> None:
        self._blocks.unpersist()

    def _adopt(self, blocks: RDD) -> None:
        previous, self._blocks = self._blocks, blocks.persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            word_totals, post_totals = (
                blocks.values()
                .map(topic_blocks.totals)
                .fold(np.zeros((2, self._topics)), operator.add)
            )
        finally:
            if previous is not blocks:
                previous.unpersist()
        self._topic_uses, self._topic_posts = word_totals, post_totals + 1
