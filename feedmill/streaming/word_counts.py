"""Exact running counts of words and hashtags over a stream of typed posts.

Word counts are kept in Spark's state store, keyed by word, and are partially aggregated within each task first.
This avoids skew from high-volume feeds and frequent words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedmill.folders import Folder
from feedmill.functions.evaluation import evaluate_once
from feedmill.functions.text import DEFAULT_RULE, WordRule, hashtags
from feedmill.functions.times import (
    creation_time,
    epoch_micros,
    from_epoch_micros,
    truncate_to_hour,
)
from feedmill.operators.ranking import LEADERBOARD_SIZE, format_leaderboards
from feedmill.operators.words import add_counts, count_words, explode_words
from feedmill.sinks.tables import KeyedTable
from feedmill.streaming.boards import GroupedLeaderboards
from feedmill.streaming.job import StreamJob, for_each_update


def _latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count for each key. Running counts only increase, so this is the maximum."""
    return counts.groupBy(*(name for name in counts.columns if name != "cnt")).agg(
        F.max("cnt").alias("cnt")
    )


class WordCounts(StreamJob):
    """Maintains a table with the running count of every word."""

    def __init__(
        self, output: Folder, checkpoint: Folder, rule: WordRule = DEFAULT_RULE
    ):
        super().__init__(output, checkpoint)
        self._rule = rule
        self._counts = KeyedTable(
            output / "counts", "word string, cnt bigint", _latest_counts
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _writers(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "count": for_each_update(
                count_words(posts, rule=self._rule), self._counts.merge
            )
        }


class FeedLeaderboards(StreamJob):
    """Maintains one formatted leaderboard line per feed. Each batch publishes the lines of the feeds it updated."""

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        k: int = LEADERBOARD_SIZE,
        rule: WordRule = DEFAULT_RULE,
    ):
        super().__init__(output, checkpoint)
        self._rule = rule
        self._boards = GroupedLeaderboards(output / "boards", {"feed_id": "bigint"}, k)
        self._lines = KeyedTable(
            output / "lines",
            "feed_id bigint, line string, words bigint",
            self._latest_lines,
        )

    def result(self) -> DataFrame:
        """Return each feed's current leaderboard ``line`` and total word count (``words``)."""
        return self._lines.read()

    def _writers(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        words = explode_words(posts, ["feed_id"], self._rule)
        # The second grouping set produces each feed's total, as a row with a null word.
        grouped = words.groupingSets(
            [["feed_id", "word"], ["feed_id"]], "feed_id", "word"
        )
        return {
            "count": for_each_update(
                grouped.agg(F.count("*").alias("cnt")), self._publish
            )
        }

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        is_total = F.col("word").isNull()
        self._boards.update(updates.filter(~is_total), batch_id)
        totals = updates.filter(is_total).select("feed_id", F.col("cnt").alias("words"))
        lines = format_leaderboards(
            self._boards.read(totals.select("feed_id")), ["feed_id"]
        )
        self._lines.merge(lines.join(totals, "feed_id"), batch_id)

    @staticmethod
    def _latest_lines(lines: DataFrame) -> DataFrame:
        return lines.groupBy("feed_id").agg(
            F.max_by("line", "words").alias("line"), F.max("words").alias("words")
        )


class HourlyTopWords(StreamJob):
    """Maintains hourly leaderboards by post creation time. Late posts always update their hour's leaderboard.

    To support this, the counts for past hours are retained indefinitely.
    """

    _UNREADABLE = "arrival_no bigint, id bigint, created_at string, text string"

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        k: int = LEADERBOARD_SIZE,
        rule: WordRule = DEFAULT_RULE,
    ):
        super().__init__(output, checkpoint)
        self._rule = rule
        self._boards = GroupedLeaderboards(
            output / "boards", {"hour_start": "timestamp_ntz"}, k
        )
        self._unreadable = output / "unreadable"

    def result(self) -> DataFrame:
        return self._boards.read()

    def unreadable(self) -> DataFrame:
        """Return the posts that were quarantined because their creation time could not be parsed."""
        return self._unreadable.read(self._UNREADABLE)

    def _writers(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        created = F.col("created")
        parsed = posts.withColumn(
            "created", evaluate_once(creation_time(F.col("created_at")))
        )
        valid_posts = parsed.filter(created.isNotNull()).withColumn(
            "hour_start", truncate_to_hour(created)
        )
        invalid_posts = parsed.filter(created.isNull()).select(
            "arrival_no", "id", "created_at", "text"
        )
        return {
            "set_aside": invalid_posts.writeStream.format("parquet").option(
                "path", self._unreadable.path
            ),
            "count": for_each_update(
                count_words(valid_posts, ["hour_start"], self._rule),
                self._boards.update,
            ),
        }


class SlidingHashtagCounts(StreamJob):
    """Counts occurrences of each hashtag in sliding windows over arrival time.

    Each batch computes its own windowed counts, which are added to the stored totals. This needs no streaming
    state or watermark, so late posts are never dropped.
    """

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(output, checkpoint)
        self._length, self._slide = length, slide
        schema = "window_start timestamp_ntz, word string, cnt bigint"
        self._counts = KeyedTable(output / "counts", schema, self._add_up)

    def result(self) -> DataFrame:
        return self._counts.read().withColumnRenamed("word", "hashtag")

    def _writers(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "count": posts.select("received_at", "entities").writeStream.foreachBatch(
                self._add_batch
            )
        }

    def _add_batch(self, posts: DataFrame, batch_id: int) -> None:
        arrival_time = F.timestamp_micros(epoch_micros(F.col("received_at"))).alias(
            "instant"
        )
        occurrences = (
            posts.select(
                arrival_time, F.explode(hashtags(F.col("entities"))).alias("word")
            )
            .select(
                F.window("instant", self._length, self._slide),
                "word",
                F.lit(1).alias("cnt"),
            )
            .withColumn(
                "window_start", from_epoch_micros(F.unix_micros("window.start"))
            )
        )
        self._counts.merge(self._add_up(occurrences), batch_id)

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return add_counts(counts, ["window_start"])
