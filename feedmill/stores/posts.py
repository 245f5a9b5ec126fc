"""Stored tables of posts, authors and daily word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.folders import Folder
from feedmill.functions.text import DEFAULT_RULE, WordRule
from feedmill.functions.times import creation_time
from feedmill.operators.records import parse_posts, is_post, extract_posts_and_deletions
from feedmill.operators.words import add_counts, count_words
from feedmill.schemas import post_schema
from feedmill.scratch import materialize, release, scratch_folder
from feedmill.sinks.tables import (
    BATCH_COLUMN,
    Batch,
    BatchLog,
    KeyedTable,
    PartitionedTable,
    validate_batch_name,
)


class PostArchive:
    """An archive of raw feed records parsed into typed, nested posts, along with the rejected records.

    Both come from a single parse and a single write, partitioned by load and outcome.
    """

    def __init__(self, folder: Folder, depth: int = 1):
        self._folder = folder
        self._depth = depth

    def apply(self, records: DataFrame, load_id: Batch) -> None:
        """Parse and store a load of raw records. Rerunning a load replaces its rows with a new version."""
        columns = {
            "payload": F.when(~is_post(), F.col("payload")),
            "outcome": F.when(is_post(), "post").otherwise("rejected"),
        }
        parsed_df = (
            parse_posts(records, depth=self._depth).drop("json").withColumns(columns)
        )
        version_log = BatchLog(
            self._load_folder(load_id), parsed_df.schema, ["outcome"]
        )
        version_log.append(parsed_df, self._newest_version(load_id) + 1)

    def posts(self) -> DataFrame:
        """Return one row per delivered post, with its arrival metadata and all declared fields."""
        return self._read("post", post_schema(self._depth))

    def rejects(self) -> DataFrame:
        """Return the rejected records with their arrival metadata, ``reason`` and raw ``payload``."""
        return self._read("rejected", "reason string, payload string")

    def _load_folder(self, load_id: Batch) -> Folder:
        return self._folder / f"load={validate_batch_name(load_id)}"

    def _newest_version(self, load_id: Batch) -> int:
        return max(
            map(int, self._load_folder(load_id).names(f"{BATCH_COLUMN}=")), default=0
        )

    def _read(self, outcome: str, schema_ddl: str) -> DataFrame:
        versions = {
            load_id: self._newest_version(load_id)
            for load_id in self._folder.names("load=")
        }
        folders = [
            self._load_folder(load_id) / f"{BATCH_COLUMN}={v}"
            for load_id, v in versions.items()
            if v
        ]
        base_schema = StructType.fromDDL(
            "arrival_no bigint, feed_id bigint, received_at timestamp_ntz, outcome string"
        )
        df = self._folder.read(
            StructType([*base_schema, *StructType.fromDDL(schema_ddl)]), folders
        )
        return df.filter(F.col("outcome") == outcome).drop("outcome")


class PostStore:
    """The latest row per post ID, built from raw records that may include redeliveries and deletions.

    A deleted post leaves a tombstone row so that a later delivery cannot restore it.
    """

    def __init__(self, folder: Folder):
        schema = """id bigint, arrival_no bigint, text string, deliveries bigint, first_received_at timestamp_ntz,
            deleted boolean"""
        self._table = KeyedTable(folder, schema, self._combine)

    def apply(self, records: DataFrame, load_id: Batch) -> None:
        """Upsert a load's posts and apply its deletions."""
        changes = extract_posts_and_deletions(records).withColumn(
            "deliveries", F.lit(1)
        )
        self._table.merge(
            self._combine(
                changes.withColumnRenamed("received_at", "first_received_at")
            ),
            load_id,
        )

    def compact(self) -> None:
        """Compact all loads into one stored row per post ID."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the latest delivery of each post that has never been deleted."""
        return self._table.read().filter(~F.col("deleted")).drop("deleted")

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        is_deleted = F.bool_or("deleted")
        return df.groupBy("id").agg(
            F.max("arrival_no").alias("arrival_no"),
            F.when(~is_deleted, F.max_by("text", "arrival_no")).alias("text"),
            F.sum("deliveries").alias("deliveries"),
            F.min("first_received_at").alias("first_received_at"),
            is_deleted.alias("deleted"),
        )


class AuthorProfiles:
    """Each author's profile as of their latest post. Late-arriving older posts do not overwrite it."""

    _PROFILE = ("screen_name", "location", "followers_count", "verified")

    def __init__(self, folder: Folder):
        schema = """user_id bigint, screen_name string, location string, followers_count int, verified boolean,
            last_post_id bigint, arrival_no bigint, deliveries bigint"""
        self._table = KeyedTable(folder, schema, self._combine)

    def apply(self, posts: DataFrame, load_id: Batch) -> None:
        """Upsert the profiles embedded in a load of posts."""
        profile_updates = posts.filter(F.col("user.id").isNotNull()).select(
            F.col("user.id").alias("user_id"),
            *(f"user.{name}" for name in self._PROFILE),
            F.col("id").alias("last_post_id"),
            "arrival_no",
            F.lit(1).alias("deliveries"),
        )
        self._table.merge(self._combine(profile_updates), load_id)

    def compact(self) -> None:
        """Compact all loads into one stored row per author."""
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read().drop("arrival_no")

    @classmethod
    def _combine(cls, df: DataFrame) -> DataFrame:
        order_cols = ("last_post_id", "arrival_no")
        authors = df.groupBy("user_id").agg(
            F.max_by(F.struct(*cls._PROFILE, *order_cols), F.struct(*order_cols)).alias(
                "newest"
            ),
            F.sum("deliveries").alias("deliveries"),
        )
        return authors.select("user_id", "newest.*", "deliveries")


class DailyWordCounts:
    """Daily word counts, partitioned by post creation date.

    Posts with an unparseable creation time fall back to their arrival date.
    """

    _SCHEMA = "day date, word string, cnt bigint"

    def __init__(self, folder: Folder, rule: WordRule = DEFAULT_RULE):
        self._table = PartitionedTable(folder, self._SCHEMA, "day")
        self._rule = rule

    def apply(self, posts: DataFrame, load_id: Batch) -> None:
        """Add a load's word counts. Only the affected date partitions are read and rewritten."""
        if not self._table.has(load_id):
            counts = materialize(self._count(posts))
            self.add(counts, load_id)
            release(counts)

    def daily_loads(self, posts: DataFrame) -> dict[str, DataFrame]:
        """Return counts keyed by arrival date, for :meth:`add`. Posts are scanned once and may be in any order."""
        counts = self._count(
            posts.withColumn("arrived", F.col("received_at").cast("date")), "arrived"
        )
        folder = scratch_folder(posts.sparkSession, "daily-loads")
        counts.write.partitionBy("arrived").parquet(folder.path)
        return {
            day: (folder / f"arrived={day}").read(self._SCHEMA)
            for day in folder.names("arrived=")
        }

    def add(self, counts: DataFrame, load_id: Batch) -> None:
        """Add materialized ``(day, word, cnt)`` counts. No-op if the load was already applied."""
        if not self._table.has(load_id):
            days = set(
                counts.agg(F.collect_set(F.col("day").cast("string"))).first()[0]
            )
            self._table.replace(
                add_counts(self._table.read(days).unionByName(counts), ["day"]), load_id
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def _count(self, posts: DataFrame, *group_cols: str) -> DataFrame:
        day = F.coalesce(creation_time(F.col("created_at")), "received_at").cast("date")
        return count_words(
            posts.withColumn("day", day), [*group_cols, "day"], self._rule
        )
