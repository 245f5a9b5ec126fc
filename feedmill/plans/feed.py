"""Plans that ingest raw feed data into typed posts and report on feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators import feed_health, records
from feedmill.operators.framing import frame_records
from feedmill.operators.loads import split_into_loads
from feedmill.operators.places import compute_post_density
from feedmill.scratch import scratch_folder
from feedmill.sinks.tables import BatchLog
from feedmill.sources.tables import read_table
from feedmill.stores.posts import PostArchive, PostStore


def frame_feed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble delimited records from each connection's captured network chunks."""
    return frame_records(read_table(spark, data_dir, "feed_chunks"))


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw records into a typed, nested posts table and return a subset of its fields."""
    archive = PostArchive(scratch_folder(spark, "archive"))
    archive.apply(_records(spark, data_dir), "backfill")
    return archive.posts().select(
        "arrival_no",
        "id",
        "created_at",
        "text",
        "lang",
        F.col("user.id").alias("user_id"),
        "user.screen_name",
        "user.followers_count",
        F.coalesce("entities.hashtags.text", F.array()).alias("hashtags"),
        F.col("retweeted_status.id").alias("retweeted_id"),
        "place.country_code",
        F.get("coordinates.coordinates", 0).alias("longitude"),
    )


def rejected_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records that are not posts to a quarantine table with their rejection reason."""
    quarantine = BatchLog(
        scratch_folder(spark, "quarantine"),
        "arrival_no bigint, feed_id bigint, reason string, payload string",
    )
    quarantine.append(
        records.classify_records(_records(spark, data_dir)).filter(~records.is_post()),
        "backfill",
    )
    return quarantine.read()


def feed_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the trending job and report the counts at each stage."""
    return records.count_by_stage(_records(spark, data_dir))


def embedded_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the posts nested inside other posts, at any depth."""
    return records.unnest_posts(_records(spark, data_dir), ["arrival_no"])


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's top-level fields, their types and when each was first seen, to detect schema drift."""
    return records.profile_fields(_records(spark, data_dir))


def post_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily post density on a one-degree geographic grid."""
    return compute_post_density(read_table(spark, data_dir, "feed_records"))


def upsert_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert posts in batches, applying redeliveries and delete notices, and return one current row per post."""
    store = PostStore(scratch_folder(spark, "posts"))
    for batch_id, batch in enumerate(
        split_into_loads(_records(spark, data_dir), "arrival_no")
    ):
        store.apply(batch, batch_id)
    store.compact()
    return store.read()


def feed_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a feed went more than 90 seconds without data."""
    chunks = read_table(spark, data_dir, "feed_chunks")
    return feed_health.find_idle_gaps(
        chunks, read_table(spark, data_dir, "feed_connections")
    )


def feed_connection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sequence of consecutive failed connection attempts and when the feed recovered."""
    return feed_health.find_outages(read_table(spark, data_dir, "feed_connections"))


def reconnect_backoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each reconnect against the backoff policy of 3 to 30 seconds with 20% jitter."""
    return feed_health.check_reconnect_backoff(
        read_table(spark, data_dir, "feed_connections")
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_records")
