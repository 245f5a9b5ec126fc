"""Running word counts in fixed space. Each batch is counted on all executors; only the summary is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedmill.folders import Folder
from feedmill.functions.text import DEFAULT_RULE, WordRule
from feedmill.operators.ranking import (
    LEADERBOARD_SIZE,
    TOP_VOCABULARY_SIZE,
    build_leaderboard,
)
from feedmill.operators.sketches import summarize_misra_gries
from feedmill.operators.words import add_counts, count_words, explode_words
from feedmill.sinks.branches import cached
from feedmill.sinks.tables import BatchLog, SnapshotStore
from feedmill.streaming.boards import LEADERBOARD_SCHEMA
from feedmill.streaming.job import StreamJob


class CappedWordCounts(StreamJob):
    """Retains only the ``capacity`` highest counts after each micro-batch.

    An evicted word restarts from zero, so counts are lower bounds that depend on batch boundaries. Use
    :class:`FrequentWords` when the error must be bounded.
    """

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        capacity: int = TOP_VOCABULARY_SIZE,
        k: int = LEADERBOARD_SIZE,
        rule: WordRule = DEFAULT_RULE,
    ):
        super().__init__(output, checkpoint)
        self._capacity = capacity
        self._k = k
        self._rule = rule
        self._kept = SnapshotStore(output / "kept", LEADERBOARD_SCHEMA)
        self._boards = BatchLog(output / "boards", f"step bigint, {LEADERBOARD_SCHEMA}")

    def result(self) -> DataFrame:
        """Return the currently retained counts with their ranks."""
        return self._kept.latest()

    def boards(self) -> DataFrame:
        """Return the leaderboard published after each micro-batch, with the batch ID in ``step``."""
        return self._boards.read()

    def _writers(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        return {"count": posts.select("text").writeStream.foreachBatch(self._step)}

    def _step(self, posts: DataFrame, batch_id: int) -> None:
        occurrences = explode_words(posts, rule=self._rule).withColumn("cnt", F.lit(1))
        counts = add_counts(
            occurrences.unionByName(self._kept.latest(before=batch_id).drop("rank"))
        )
        self._kept.save(build_leaderboard(counts, self._capacity), batch_id)
        self._boards.append(
            self.result()
            .filter(F.col("rank") <= self._k)
            .withColumn("step", F.lit(batch_id)),
            batch_id,
        )


class FrequentWords(StreamJob):
    """A Misra-Gries word summary that never overcounts, and undercounts by at most ``total / capacity``.

    Every word that occurs more than ``total / capacity`` times is therefore included.
    """

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        capacity: int = TOP_VOCABULARY_SIZE,
        rule: WordRule = DEFAULT_RULE,
    ):
        super().__init__(output, checkpoint)
        self._capacity, self._rule = capacity, rule
        # The row with a null word holds the total.
        self._summary = SnapshotStore(output / "summary", "word string, cnt bigint")

    def result(self) -> DataFrame:
        """Return the tracked words with their estimated ``cnt`` and the exact ``total`` of all occurrences."""
        word_counts, total = self._split(self._summary.latest())
        return word_counts.withColumn("total", total.agg(F.sum("cnt")).scalar())

    def _writers(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        return {"count": posts.select("text").writeStream.foreachBatch(self._step)}

    def _step(self, posts: DataFrame, batch_id: int) -> None:
        previous_counts, previous_total = self._split(
            self._summary.latest(before=batch_id)
        )
        with cached(count_words(posts, rule=self._rule)) as batch_counts:
            summary = summarize_misra_gries(
                add_counts(batch_counts.unionByName(previous_counts)), self._capacity
            )
            new_total = batch_counts.unionByName(previous_total).agg(
                F.sum("cnt").alias("cnt")
            )
            self._summary.save(
                summary.unionByName(new_total, allowMissingColumns=True), batch_id
            )

    @staticmethod
    def _split(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
        return summary.filter(F.col("word").isNotNull()), summary.filter(
            F.col("word").isNull()
        )
