"""Sketch-based estimates that use fixed space regardless of vocabulary or audience size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.text import DEFAULT_RULE, WordRule, hashtags
from feedmill.operators.ranking import TOP_VOCABULARY_SIZE, build_leaderboard
from feedmill.operators.words import explode_words

# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
SKETCH_BITS = 14


def estimate_hashtag_reach(posts: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Return each hashtag's exact number of ``uses`` and estimated number of distinct ``authors``."""
    tag_uses = posts.select(
        F.col("user.id").alias("author"),
        F.explode(hashtags(F.col("entities"))).alias("hashtag"),
    )
    return tag_uses.groupBy("hashtag").agg(
        F.count("*").alias("uses"),
        F.hll_sketch_estimate(F.hll_sketch_agg("author", bits)).alias("authors"),
    )


def estimate_vocabulary_growth(
    posts: DataFrame, bits: int = SKETCH_BITS, rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Return exact ``occurrences`` and estimated daily and cumulative distinct word counts per arrival day.

    Words are never shuffled: each task emits one sketch per day, and the window processes one row per day.
    """
    dated_posts = posts.select(F.col("received_at").cast("date").alias("day"), "text")
    daily_sketches = (
        explode_words(dated_posts, ["day"], rule)
        .groupBy("day")
        .agg(
            F.count("*").alias("occurrences"),
            F.hll_sketch_agg("word", bits).alias("sketch"),
        )
    )
    return daily_sketches.select(
        "day",
        "occurrences",
        F.hll_sketch_estimate("sketch").alias("day_words"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(Window.orderBy("day"))
        ).alias("words_so_far"),
    )


def summarize_misra_gries(
    counts: DataFrame, capacity: int = TOP_VOCABULARY_SIZE
) -> DataFrame:
    """Reduce word counts to a Misra-Gries summary of at most ``capacity`` rows.

    The count at rank ``capacity + 1`` is subtracted from all others. No matter how often summaries are
    merged with new counts and reduced again, a word is undercounted by at most ``N / (capacity + 1)``
    for ``N`` total occurrences (Agarwal et al., "Mergeable Summaries", 2012).
    """
    top_words = build_leaderboard(counts, capacity + 1).agg(
        F.collect_list(F.struct("word", "cnt")).alias("entries"),
        F.max(F.when(F.col("rank") > capacity, F.col("cnt")).otherwise(0)).alias(
            "first_dropped"
        ),
    )
    residual = F.col("cnt") - F.col("first_dropped")
    return (
        top_words.select(F.inline("entries"), "first_dropped")
        .filter(residual > 0)
        .select("word", residual.alias("cnt"))
    )
