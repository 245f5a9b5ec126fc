"""Word frequency reports over stored documents and posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators import sketches, trends, words
from feedmill.operators.ranking import build_leaderboard, with_share
from feedmill.operators.tracking import track
from feedmill.scratch import materialize
from feedmill.sources.tables import read_table

UNKNOWN_LANGUAGE = "und"


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent words in the documents."""
    return build_leaderboard(
        words.count_words(read_table(spark, data_dir, "documents"))
    )


def post_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts for each delivery of a post, keyed by ``arrival_no``."""
    return words.count_words_per_row(_posts(spark, data_dir), ["arrival_no"])


def ranked_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent words in the posts, with their cumulative share of all occurrences."""
    return trends.rank_vocabulary(_posts(spark, data_dir))


def word_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running count after every post that contains it."""
    return words.build_count_history(_posts(spark, data_dir), ["arrival_no"])


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 words by cumulative count at the end of each hour."""
    return trends.build_leaderboard_history(_posts(spark, data_dir))


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent words per language, with their share of that language's total word count."""
    counts = materialize(
        words.count_words(_posts_by_language(spark, data_dir), ["lang"])
    )
    return with_share(build_leaderboard(counts, by=["lang"]), counts, "cnt", ["lang"])


def top_words_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent words in posts that mention each tracked keyword, excluding the keyword itself."""
    mentions = track(_posts(spark, data_dir)).select(
        F.explode("keywords").alias("keyword"), "text"
    )
    counts = words.count_words(mentions, ["keyword"])
    return build_leaderboard(
        counts.filter(F.col("word") != F.lower("keyword")), by=["keyword"]
    )


def top_words_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 words by distinct author count, so reposts or one high-volume account cannot dominate."""
    return trends.rank_words_by_authors(_posts(spark, data_dir))


def rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 words with the highest day-over-day growth for each day."""
    return trends.rank_daily_rising_words(_posts(spark, data_dir))


def word_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 words that most often co-occur in a post with each of the top 500 words."""
    return trends.find_cooccurring_words(_posts(spark, data_dir))


def token_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens per language that are kept, or dropped by the word pattern or the stop word list."""
    return words.count_token_outcomes(_posts_by_language(spark, data_dir), ["lang"])


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily growth in the number of distinct words, to size the state needed for exact counts."""
    return sketches.estimate_vocabulary_growth(_posts(spark, data_dir))


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _posts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).fillna(UNKNOWN_LANGUAGE, ["lang"])
