"""Persisted top-k leaderboards, updated incrementally from running counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.folders import Folder
from feedmill.operators.ranking import LEADERBOARD_SIZE, build_leaderboard
from feedmill.sinks.tables import KeyedTable, SnapshotStore

LEADERBOARD_SCHEMA = "rank int, word string, cnt bigint"


def update_leaderboard(
    previous_top_k: DataFrame, updates: DataFrame, k: int, group_cols: list[str]
) -> DataFrame:
    """Merge updated running counts into the previous leaderboards and return the new top k per group.

    Counts only increase, so a word can be in the new top k only if it was in the previous one or its count
    just changed. The cost therefore scales with the batch size rather than the vocabulary size.
    """
    candidates = previous_top_k.unionByName(build_leaderboard(updates, k, group_cols))
    return build_leaderboard(
        candidates.groupBy(*group_cols, "word").agg(F.max("cnt").alias("cnt")),
        k,
        group_cols,
    )


class Leaderboard:
    """A stream's global leaderboard, replaced after every batch."""

    def __init__(self, folder: Folder, k: int = LEADERBOARD_SIZE):
        self._snapshots = SnapshotStore(folder, LEADERBOARD_SCHEMA)
        self._k = k

    def update(self, updates: DataFrame, batch_id: int) -> None:
        """Merge the running ``(word, cnt)`` counts updated by a batch into the leaderboard."""
        self._snapshots.save(
            update_leaderboard(
                self._snapshots.latest(before=batch_id), updates, self._k, []
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._snapshots.latest()


class GroupedLeaderboards:
    """One leaderboard per group. ``group_schema`` maps the grouping columns to their data types."""

    def __init__(
        self, folder: Folder, group_schema: Mapping[str, str], k: int = LEADERBOARD_SIZE
    ):
        self._by = list(group_schema)
        self._k = k
        group_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in group_schema.items()
        )
        self._table = KeyedTable(
            folder, f"{group_ddl}, {LEADERBOARD_SCHEMA}, version bigint", self._newest
        )

    def update(self, updates: DataFrame, batch_id: int) -> None:
        """Replace the leaderboards of only those groups whose running counts changed in this batch."""
        previous_top_k = self.read(updates.select(*self._by).distinct())
        leaderboards = update_leaderboard(previous_top_k, updates, self._k, self._by)
        self._table.merge(leaderboards.withColumn("version", F.lit(batch_id)), batch_id)

    def read(self, group_keys: DataFrame | None = None) -> DataFrame:
        """Read the leaderboards for the given groups, or for all groups by default."""
        return self._table.read(group_keys).drop("version")

    def _newest(self, leaderboards: DataFrame) -> DataFrame:
        is_latest = F.col("version") == F.max("version").over(
            Window.partitionBy(*self._by)
        )
        return (
            leaderboards.withColumn("newest", is_latest).filter("newest").drop("newest")
        )
