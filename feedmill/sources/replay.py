"""Backfill a streaming job from a stored table.

Rows in a table's files have no useful order. A replay partitions them into consecutive loads in a
single pass without a shuffle, then moves the loads into a watched folder one at a time. Each
load has as many files as the table has input splits, so it is read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from feedmill.operators.loads import load_number
from feedmill.schemas import RECORD_DELIMITER
from feedmill.scratch import scratch_folder
from feedmill.sources.tables import stream_feed_files

_LOAD_COLUMN = "load"


class Replay:
    """Stages rows as Parquet files for replay in the order of the integer expression ``load``."""

    def __init__(self, df: DataFrame, load: Column):
        self._schema = df.schema
        self._folder = scratch_folder(df.sparkSession, "replay")
        self._waiting = self._folder / "waiting"
        self._inbox = (self._folder / "inbox").create()
        self._write(df.withColumn(_LOAD_COLUMN, load))
        self.loads = sorted(map(int, self._waiting.names(f"{_LOAD_COLUMN}=")))

    @classmethod
    def in_order(
        cls, df: DataFrame, sort_key: Column, loads: int | None = None
    ) -> Replay:
        """Create a replay ordered by a non-null numeric expression. By default, each load fits one micro-batch."""
        return cls(df, load_number(df, sort_key, loads))

    def stream(self) -> DataFrame:
        """Stream the loads in the watched folder. A load is never split across micro-batches."""
        reader = self._inbox.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._inbox.path)

    def land(self, load: int) -> None:
        """Move a staged load into the watched folder. No-op if the load has no rows."""
        if load in self.loads:
            (self._waiting / f"{_LOAD_COLUMN}={load}").move_to(self._inbox / str(load))

    def close(self) -> None:
        """Delete the scratch folder holding this replay's copy of the data."""
        self._folder.remove()

    def _write(self, df: DataFrame) -> None:
        df.write.partitionBy(_LOAD_COLUMN).parquet(self._waiting.path)


class FeedFileReplay(Replay):
    """Replays archived records in the collector's output format: CRLF-delimited text."""

    def stream(self) -> DataFrame:
        """Stream the records in the watched folder in size-limited micro-batches."""
        return stream_feed_files(self._inbox.spark, self._inbox.path)

    def _write(self, df: DataFrame) -> None:
        df.select("payload", _LOAD_COLUMN).write.partitionBy(_LOAD_COLUMN).text(
            self._waiting.path, lineSep=RECORD_DELIMITER
        )


def load_numbers(*replays: Replay) -> list[int]:
    """Return the sorted numbers of the loads that have rows in any of the replays."""
    return sorted({load for replay in replays for load in replay.loads})


def replay_loads(*replays: Replay) -> Iterator[int]:
    """Advance all replays one load at a time, yielding each load number, and close them on exit."""
    try:
        for load in load_numbers(*replays):
            for replay in replays:
                replay.land(load)
            yield load
    finally:
        for replay in replays:
            replay.close()
