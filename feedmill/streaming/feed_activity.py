"""Streaming sessionization of feed activity."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedmill.folders import Folder
from feedmill.functions.times import epoch_micros, from_epoch_micros, duration_to_micros
from feedmill.operators.feed_health import IDLE_TIMEOUT, compute_activity_spans
from feedmill.operators.spans import merge_spans
from feedmill.sinks.branches import cached
from feedmill.sinks.tables import BatchLog, SnapshotStore
from feedmill.streaming.deliveries import DeduplicatedLog
from feedmill.streaming.job import StreamJob


def _select_chunk_metadata(chunks: DataFrame) -> DataFrame:
    """Select each chunk's arrival time (epoch microseconds), connection ID, sequence number and size."""
    size = F.length("chunk").cast("bigint")
    return chunks.select(
        epoch_micros(F.col("received_at")).alias("time"),
        "conn_id",
        "seq",
        size.alias("bytes"),
    )


class FeedSessions(StreamJob):
    """Groups each feed's activity into sessions that close after an inactivity gap longer than ``limit``.

    The input is a stream of chunks ordered by ``received_at``. ``connections`` is called for every batch and
    returns the current table of connection attempts; it may omit attempts that closed long ago.

    Closed sessions are appended to a table; each feed's open session is carried over to the next batch. Duplicate
    chunks are detected within an event-time retention window of ``memory``.
    """

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        connections: Callable[[], DataFrame],
        limit: timedelta = IDLE_TIMEOUT,
        memory: timedelta = timedelta(days=1),
    ):
        super().__init__(output, checkpoint)
        self._connections = connections
        self._gap = duration_to_micros(limit)
        session_schema = (
            "feed_id bigint, first bigint, last bigint, chunks bigint, bytes bigint"
        )
        self._ended = BatchLog(output / "ended", session_schema)
        self._open = SnapshotStore(output / "open", session_schema)
        chunk_schema = "time bigint, conn_id bigint, seq bigint, bytes bigint"
        self._chunks = DeduplicatedLog(
            output / "seen",
            chunk_schema,
            ["time", "conn_id", "seq"],
            memory=duration_to_micros(memory),
        )

    def result(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return (
            self._ended.read()
            .unionByName(self._open.latest())
            .select(
                "feed_id",
                from_epoch_micros(F.col("first")).alias("first_at"),
                from_epoch_micros(F.col("last")).alias("last_at"),
                "chunks",
                "bytes",
            )
        )

    def _writers(self, chunks: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "sessions": _select_chunk_metadata(chunks).writeStream.foreachBatch(
                self._extend
            )
        }

    def _extend(self, chunks: DataFrame, batch_id: int) -> None:
        sum_cols = ["chunks", "bytes"]
        new_chunks = self._chunks.admit(chunks, batch_id).withColumn("chunks", F.lit(1))
        spans = compute_activity_spans(
            new_chunks, self._connections(), self._gap, sum_cols
        )
        merged = merge_spans(
            spans.unionByName(self._open.latest(before=batch_id)),
            "feed_id",
            self._gap,
            sum_cols,
        )
        with cached(merged) as sessions:
            self._ended.append(
                sessions.filter(F.col("next_first").isNotNull()), batch_id
            )
            self._open.save(sessions.filter(F.col("next_first").isNull()), batch_id)
