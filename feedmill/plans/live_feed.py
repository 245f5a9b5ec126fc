"""Streaming jobs over feeds and posts, each backfilled from the stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.times import epoch_micros
from feedmill.operators.feed_health import IDLE_TIMEOUT
from feedmill.operators.loads import load_number
from feedmill.operators.tracking import TRACKED_KEYWORDS
from feedmill.scratch import job_folders
from feedmill.sources.generated import build_replay_clock
from feedmill.sources.replay import FeedFileReplay, Replay
from feedmill.sources.tables import read_table, stream_table
from feedmill.streaming.bounded_counts import CappedWordCounts, FrequentWords
from feedmill.streaming.deliveries import FirstDeliveries
from feedmill.streaming.feed_activity import FeedSessions
from feedmill.streaming.idle_alarm import IdleAlarm
from feedmill.streaming.standing_words import CurrentWordCounts
from feedmill.streaming.trending import (
    MonitoredTrending,
    TrendingFromWire,
    TrendingHashtags,
    TrendingWords,
)
from feedmill.streaming.word_counts import (
    FeedLeaderboards,
    HourlyTopWords,
    SlidingHashtagCounts,
    WordCounts,
)


def trending_words_from_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live leaderboard of the 15 most frequent words from the feeds' raw response bytes."""
    job = TrendingFromWire(
        *job_folders(spark),
        partial(read_table, spark, data_dir, "feed_connections"),
        linger=None,
    )
    job.backfill(
        Replay.in_order(
            read_table(spark, data_dir, "feed_chunks").drop("received_at"), F.col("seq")
        )
    )
    return job.result()


def trending_words_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live top 15 words from landed record files, printing the leaderboard after each micro-batch."""
    job = TrendingWords(*job_folders(spark), announce=print)
    job.backfill(_replay_feed_files(spark, data_dir))
    return job.result()


def trending_tracked_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live word leaderboard from landed posts that mention a tracked keyword."""
    job = TrendingWords(*job_folders(spark), keywords=TRACKED_KEYWORDS)
    job.backfill(_replay_feed_files(spark, data_dir))
    return job.result()


def trending_hashtags_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live leaderboard of the 15 most frequent hashtags from landed record files."""
    job = TrendingHashtags(*job_folders(spark))
    job.backfill(_replay_feed_files(spark, data_dir))
    return job.result()


def monitor_live_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trending job's counts at each stage and the latest post seen, per feed and hour."""
    job = MonitoredTrending(*job_folders(spark))
    job.backfill(_replay_records(spark, data_dir))
    return job.figures()


def retract_edited_and_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live word counts, retracting a post's words when it is edited, redelivered or deleted."""
    job = CurrentWordCounts(*job_folders(spark))
    job.backfill(_replay_records(spark, data_dir))
    return job.result()


def word_counts_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact running word counts in a job that is stopped and restarted between loads."""
    job = WordCounts(*job_folders(spark))
    job.backfill(_replay_posts(spark, data_dir, "text"))
    return job.result()


def stream_feed_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's live word leaderboard, formatted as a single line."""
    job = FeedLeaderboards(*job_folders(spark))
    job.backfill(_replay_posts(spark, data_dir, "feed_id", "text"))
    return job.result()


def stream_hourly_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 15 words per creation hour, updating them as late posts arrive."""
    job = HourlyTopWords(*job_folders(spark))
    job.backfill(_replay_posts(spark, data_dir, "id", "created_at", "text"))
    return job.result()


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts redelivered by reconnects and overlapping feeds, keeping the first delivery."""
    job = FirstDeliveries(*job_folders(spark))
    job.backfill(_replay_posts(spark, data_dir, "id", "feed_id", "received_at", "text"))
    return job.result()


def stream_capped_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with bounded state, evicting all but the top 500 after each day."""
    posts = read_table(spark, data_dir, "posts").select("received_at", "text")
    job = CappedWordCounts(*job_folders(spark))
    job.backfill(Replay(posts, F.unix_date(F.col("received_at").cast("date"))))
    return job.result()


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent words in the post stream using 500 counters, with a guaranteed error bound."""
    job = FrequentWords(*job_folders(spark))
    job.drain(stream_table(spark, data_dir, "posts"))
    return job.result()


def stream_sliding_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags over a one-hour window that slides every 15 minutes."""
    posts = read_table(spark, data_dir, "posts").select(
        "received_at", F.struct("entities.hashtags").alias("entities")
    )
    job = SlidingHashtagCounts(*job_folders(spark))
    job.backfill(Replay.in_order(posts, epoch_micros(F.col("received_at"))))
    return job.result()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's activity, closing a session after more than 90 seconds without data."""
    job = FeedSessions(
        *job_folders(spark), partial(read_table, spark, data_dir, "feed_connections")
    )
    job.backfill(
        Replay.in_order(
            read_table(spark, data_dir, "feed_chunks"),
            epoch_micros(F.col("received_at")),
        )
    )
    return job.result()


def live_idle_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms for running feeds that sent no bytes for 90 seconds.

    The captured data is replayed with a clock that ticks every second and continues past the last chunk, so feeds
    that never resume are also detected. ``raised_at`` is a timestamp on that replay clock.
    """
    chunks = read_table(spark, data_dir, "feed_chunks")
    attempts = read_table(spark, data_dir, "feed_connections")
    clock = build_replay_clock(
        chunks.select("received_at").union(attempts.select("requested_at")),
        IDLE_TIMEOUT,
    )
    inputs = [(chunks, "received_at"), (attempts, "requested_at"), (clock, "tick")]
    timestamped_dfs = [
        df.withColumn("moment", epoch_micros(F.col(time_col)))
        for df, time_col in inputs
    ]
    load_no = load_number(timestamped_dfs[0], F.col("moment"))
    job = IdleAlarm(*job_folders(spark))
    job.backfill(*(Replay(df, load_no) for df in timestamped_dfs))
    return job.result()


def _replay_records(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_order(
        read_table(spark, data_dir, "feed_records"), F.col("arrival_no")
    )


def _replay_feed_files(spark: SparkSession, data_dir: str) -> Replay:
    return FeedFileReplay.in_order(
        read_table(spark, data_dir, "feed_records"), F.col("arrival_no")
    )


def _replay_posts(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    posts = read_table(spark, data_dir, "posts")
    return Replay.in_order(posts.select("arrival_no", *columns), F.col("arrival_no"))
