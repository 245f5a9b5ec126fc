"""Filtering, graph analysis and aggregation over the archive of parsed posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.text import preview
from feedmill.functions.times import creation_time
from feedmill.operators import sketches, social, tracking
from feedmill.operators.loads import split_into_loads
from feedmill.operators.posts import flatten_entities, find_out_of_order_posts
from feedmill.scratch import scratch_folder
from feedmill.sinks.tables import BatchLog
from feedmill.sources.tables import read_table
from feedmill.stores.posts import AuthorProfiles, DailyWordCounts


def post_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's creation time and a text preview, for feed monitoring."""
    return read_table(spark, data_dir, "posts").select(
        "arrival_no",
        "id",
        creation_time(F.col("created_at")).alias("created_ts"),
        preview(F.col("text")).alias("preview"),
    )


def post_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hashtags, mentions and URLs of all posts into one table of spans."""
    return flatten_entities(read_table(spark, data_dir, "posts"))


def tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that mention any tracked keyword, with the matched keywords."""
    tracked = tracking.track(read_table(spark, data_dir, "posts"))
    return tracked.select(
        "arrival_no", "id", "text", F.array_join("keywords", ",").alias("keywords")
    )


def route_posts_to_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each post to the partition of every subscriber keyword list that it matches."""
    routed = tracking.route_posts(
        read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "track_terms")
    )
    deliveries = BatchLog(
        scratch_folder(spark, "lists"),
        "list_id bigint, arrival_no bigint, id bigint, terms bigint",
        ["list_id"],
    )
    # Rebalance to write few files per list while still splitting skewed lists across tasks.
    deliveries.append(routed.hint("rebalance", "list_id"), "backfill")
    return deliveries.read()


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order posts and their lateness, to help choose a watermark delay."""
    return find_out_of_order_posts(read_table(spark, data_dir, "posts"))


def upsert_author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles from incremental loads of posts and return the latest profile per author."""
    profiles = AuthorProfiles(scratch_folder(spark, "profiles"))
    for load_no, load_df in enumerate(
        split_into_loads(read_table(spark, data_dir, "posts"), "arrival_no")
    ):
        profiles.apply(load_df, load_no)
    profiles.compact()
    return profiles.read()


def merge_daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge word counts by creation day, with one load per arrival day. The last load is submitted twice."""
    table = DailyWordCounts(scratch_folder(spark, "daily-counts"))
    loads = list(table.daily_loads(read_table(spark, data_dir, "posts")).items())
    for day, counts in loads + loads[-1:]:
        table.add(counts, day)
    return table.read()


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage count and approximate distinct author count per hashtag."""
    return sketches.estimate_hashtag_reach(read_table(spark, data_dir, "posts"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post to a thread by following its reply chain to the root."""
    return social.build_reply_threads(read_table(spark, data_dir, "posts"))


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each post's reach and speed of engagement from its reposts, quotes and replies."""
    return social.compute_engagement(read_table(spark, data_dir, "posts"))


def repost_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors by PageRank over the repost graph."""
    return social.compute_influence(read_table(spark, data_dir, "posts"))


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into the connected components of their co-occurrence graph."""
    return social.cluster_hashtags(read_table(spark, data_dir, "posts"))
