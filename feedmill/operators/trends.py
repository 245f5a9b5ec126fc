"""Top-word, trending-word and co-occurrence reports over an archive of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.text import DEFAULT_RULE, WordRule
from feedmill.functions.times import truncate_to_hour
from feedmill.operators.ranking import (
    LEADERBOARD_SIZE,
    TOP_VOCABULARY_SIZE,
    build_leaderboard,
    top_k,
)
from feedmill.operators.words import (
    count_words,
    explode_words,
    compute_word_frequencies,
)
from feedmill.scratch import materialize, materialize_with_metric
from feedmill.session import get_shuffle_partitions

# Number of hash buckets for words outside the top list. More buckets prune more pairs, but each task shuffles up
# to one count per top word and bucket. This value does not affect results.
_WORD_GROUPS = 256


def rank_vocabulary(
    posts: DataFrame, size: int = TOP_VOCABULARY_SIZE, rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Rank the most frequent words and add their cumulative share of all occurrences (``coverage``)."""
    frequencies, total_count = materialize_with_metric(
        compute_word_frequencies(posts, rule), F.sum("cnt")
    )
    return build_leaderboard(frequencies, size).withColumn(
        "coverage", F.sum("cnt").over(Window.orderBy("rank")) / (total_count or 1)
    )


def build_leaderboard_history(
    posts: DataFrame, k: int = LEADERBOARD_SIZE, rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Return the top ``k`` words by cumulative count at the end of each hour in which a post was received.

    Counts never decrease, so a word on any hour's leaderboard must have ranked in the top ``k`` of the
    words updated in the hour of its last update. Only those ``k`` candidates per hour are forward-filled,
    instead of the whole vocabulary. Each window partition holds at most one row per hour.
    """
    hourly_posts = posts.select(
        truncate_to_hour(F.col("received_at")).alias("hour_start"), "text"
    )
    hour_window = Window.orderBy("hour_start")
    hours, last_hour = materialize_with_metric(
        hourly_posts.select("hour_start")
        .distinct()
        .withColumn("hour_no", F.row_number().over(hour_window)),
        F.count("*"),
    )

    word_window = Window.partitionBy("word").orderBy("hour_no")
    count_updates = (
        count_words(hourly_posts, ["hour_start"], rule)
        .join(hours, "hour_start")
        .withColumn(
            "holds_until", F.lead("hour_no", 1, last_hour + 1).over(word_window) - 1
        )
        .withColumn("cnt", F.sum("cnt").over(word_window))
    )
    candidates = build_leaderboard(count_updates, k, ["hour_no"]).select(
        F.explode(F.sequence("hour_no", "holds_until")).alias("hour_no"), "word", "cnt"
    )
    return (
        build_leaderboard(candidates, k, ["hour_no"])
        .join(hours, "hour_no")
        .select("hour_start", "rank", "word", "cnt")
    )


def rank_words_by_authors(
    posts: DataFrame, k: int = LEADERBOARD_SIZE, rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Return the top ``k`` words by distinct ``authors``, with their distinct ``posts`` count, excluding retweets.

    Posts are counted in a second scan for the top words only, to avoid shuffling every
    (word, post) pair.
    """
    original_posts = posts.filter(
        F.col("retweeted_status").isNull() & F.col("user.id").isNotNull()
    )
    occurrences = explode_words(
        original_posts.select("id", F.col("user.id").alias("author"), "text"),
        ["id", "author"],
        rule,
    )
    author_counts = occurrences.groupBy("word").agg(
        F.count_distinct("author").alias("authors")
    )
    top_words = top_k(author_counts, k, [-F.col("authors"), "word"])
    return (
        occurrences.join(F.broadcast(top_words), "word")
        .groupBy("rank", "word", "authors")
        .agg(F.count_distinct("id").alias("posts"))
    )


def rank_daily_rising_words(
    posts: DataFrame, k: int = LEADERBOARD_SIZE, rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Return the top ``k`` words by ``growth`` over the previous calendar day, for each day except the first.

    Both counts use add-one smoothing so that growth is finite for new words.
    """
    day = F.col("day")
    daily_posts = posts.select(F.col("received_at").cast("date").alias("day"), "text")
    word_window = Window.partitionBy("word").orderBy("day")
    previous_count = F.when(
        F.lag("day").over(word_window) == F.date_sub(day, 1),
        F.lag("cnt").over(word_window),
    ).otherwise(0)
    daily_growth = (
        count_words(daily_posts, ["day"], rule)
        .withColumn("previous_cnt", previous_count)
        .withColumn("growth", (F.col("cnt") + 1) / (F.col("previous_cnt") + 1))
    )
    rising_words = top_k(
        daily_growth, k, [-F.col("growth"), -F.col("cnt"), "word"], ["day"]
    )
    return rising_words.filter(day > daily_posts.agg(F.min("day")).scalar())


def find_cooccurring_words(
    posts: DataFrame,
    num_top_words: int = TOP_VOCABULARY_SIZE,
    k: int = LEADERBOARD_SIZE,
    rule: WordRule = DEFAULT_RULE,
) -> DataFrame:
    """For each top word, return the ``k`` words that co-occur in the most posts (``together``), with their ``lift``."""
    frequencies = materialize(compute_word_frequencies(posts, rule))
    top_words = materialize(
        build_leaderboard(frequencies, num_top_words).withColumnsRenamed(
            {"rank": "leader", "posts": "word_posts"}
        )
    )
    pair_counts = _count_cooccurrences(posts, top_words, k, rule)
    top_pairs = _top_cooccurrences(pair_counts, k).join(
        F.broadcast(top_words.select("word", "word_posts")), "word"
    )
    lift = (
        F.col("together").cast("double")
        * posts.count()
        / (F.col("word_posts").cast("double") * F.col("posts"))
    )
    return (
        frequencies.select(F.col("word").alias("companion"), "posts")
        .join(F.broadcast(top_pairs), "companion")
        .select("word", "rank", "companion", "together", lift.alias("lift"))
    )


def _count_cooccurrences(
    posts: DataFrame, top_words: DataFrame, k: int, rule: WordRule
) -> DataFrame:
    """Count the posts shared by each top ``word`` and every ``companion`` that could rank in its top ``k``.

    ``top_words`` must be a top-k list with a 1-based rank in ``leader``; it is broadcast. The first pass counts each
    top word's co-occurrences with the other top words and with hash buckets of the remaining words. That table's size
    is bounded regardless of post count or vocabulary size. A bucket's count is an upper bound for every word in it, so
    the second pass counts individual words only in buckets that reach the ``k``-th highest count with another top word.
    """
    word_ranks = F.broadcast(top_words.select("leader", "word"))
    top_word_buckets = F.broadcast(
        top_words.select(
            F.col("leader").alias("group"), F.col("word").alias("companion")
        )
    )
    # Each top word gets its own bucket, keyed by rank. Other words are hashed into buckets with negative ids.
    pairs = (
        _pair_with_top_words(
            posts, [word for _, word in sorted(word_ranks.collect())], rule
        )
        .join(top_word_buckets, "companion", "left")
        .withColumn(
            "group",
            F.coalesce("group", -1 - F.pmod(F.hash("companion"), F.lit(_WORD_GROUPS))),
        )
    )
    pair_count = F.count("*").alias("together")

    # Co-occurrence is symmetric, so count each pair of top words once and mirror the result.
    bucket_counts = materialize(
        pairs.filter(F.col("group") < F.col("leader"))
        .groupBy("leader", "group")
        .agg(pair_count)
    )
    mirrored_counts = bucket_counts.select(
        F.col("group").alias("leader"), F.col("leader").alias("group"), "together"
    )
    top_word_pairs = (
        bucket_counts.union(mirrored_counts)
        .join(word_ranks, "leader")
        .join(top_word_buckets, "group")
    )
    ranked_pairs = materialize(
        _top_cooccurrences(top_word_pairs.select("word", "companion", "together"), k)
    )

    cutoffs = ranked_pairs.filter(F.col("rank") == k).select(
        "word", F.col("together").alias("cutoff")
    )
    candidate_buckets = (
        bucket_counts.filter(F.col("group") < 0)
        .join(word_ranks, "leader")
        .join(F.broadcast(cutoffs), "word", "left")
        .filter(F.col("cutoff").isNull() | (F.col("together") >= F.col("cutoff")))
    )
    # Repartition before aggregating so that no task holds all the pairs of an input split, even if few were pruned.
    # Each task then holds both the partial and final aggregates, so use twice the usual number of partitions.
    other_pairs = (
        pairs.join(F.broadcast(candidate_buckets), ["leader", "group"], "left_semi")
        .repartition(
            2 * get_shuffle_partitions(posts.sparkSession), "leader", "companion"
        )
        .groupBy("leader", "companion")
        .agg(pair_count)
    )
    return ranked_pairs.drop("rank").unionByName(
        other_pairs.join(word_ranks, "leader").drop("leader")
    )


def _pair_with_top_words(
    posts: DataFrame, top_words: list[str], rule: WordRule
) -> DataFrame:
    """Pair each top word in a post (``leader``, its 1-based index in ``top_words``) with each distinct ``companion``.

    A post's words are paired only with the top words it contains, so the cost is linear in the text length.
    """
    word_rank = F.array_position(F.lit(top_words), F.col("word")).cast("int")
    return (
        posts.select(F.array_distinct(rule.words(F.col("text"))).alias("words"))
        .withColumn("word", F.explode_outer("words"))
        .filter(F.col("word").isin(top_words))
        .withColumn("leader", word_rank)
        .select("leader", F.explode_outer("words").alias("companion"))
    )


def _top_cooccurrences(pair_counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pairs per word by ``together``, breaking ties by ``companion``."""
    return top_k(pair_counts, k, [-F.col("together"), "companion"], ["word"])
