"""Base class for streaming jobs: output and checkpoint folders, and available-now or processing-time execution."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmill.folders import Folder
from feedmill.session import FORCE_SKEW_JOIN_SETTINGS, default_settings
from feedmill.sinks.branches import cached, discard
from feedmill.sources.replay import Replay, load_numbers

# Running counts outgrow the heap, so use RocksDB. Changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.2


class StreamJob(ABC):
    """One or more streaming queries that write under ``output`` and save their progress in ``checkpoint``.

    When restarted with the same two folders, a job resumes where it stopped without losing or duplicating
    rows. The folders must be used as a pair, because batch IDs come from the checkpoint.
    """

    name = "stream"

    def __init__(self, output: Folder, checkpoint: Folder):
        self.spark = output.spark
        self.output = output
        self.checkpoint = checkpoint

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as currently stored. The job does not need to be running."""

    @abstractmethod
    def _writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name."""

    def is_finished(self) -> bool:
        """Return whether the job needs no further input."""
        return False

    def drain(self, *streams: DataFrame) -> None:
        """Process all currently available input, then stop."""
        queries, helpers = self._launch(streams, availableNow=True)
        with _stop_on_exit([*queries, *helpers]):
            for query in queries:
                self.wait([query])

    def start(
        self, *streams: DataFrame, every: str = "10 seconds"
    ) -> list[StreamingQuery]:
        """Start the queries in the background, running at most one micro-batch per trigger interval."""
        queries, helpers = self._launch(streams, processingTime=every)
        return [*queries, *helpers]

    def wait(self, queries: list[StreamingQuery]) -> None:
        """Block until a query terminates or fails or the job is finished, then stop all queries."""
        with _stop_on_exit(queries):
            while (
                not any(query.awaitTermination(_POLL_SECONDS) for query in queries)
                and not self.is_finished()
            ):
                continue

    def backfill(self, *replays: Replay) -> None:
        """Replay stored tables through the job, one load at a time.

        The job is stopped after the first load and resumed from its checkpoint, to verify early that a long backfill
        is resumable. With multiple inputs it stops after every load, since they cannot land atomically.
        """
        with ExitStack() as stack:
            streams = [
                stack.enter_context(closing(replay)).stream() for replay in replays
            ]
            queries: list[StreamingQuery] = []
            for index, load_number in enumerate(load_numbers(*replays)):
                for replay in replays:
                    replay.land(load_number)
                if index == 0 or len(replays) > 1:
                    self.drain(*streams)
                elif not queries:
                    queries = stack.enter_context(
                        _stop_on_exit(self.start(*streams, every="0 seconds"))
                    )
                for query in queries:
                    query.processAllAvailable()
                if self.is_finished():
                    break

    def _start_helpers(self) -> list[StreamingQuery]:
        """Start the helper queries that must stay active while the job's main queries run."""
        return []

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        with default_settings(self.spark, _STATE_SETTINGS | FORCE_SKEW_JOIN_SETTINGS):
            return writer.option(
                "checkpointLocation", (self.checkpoint / name).path
            ).start()

    def _launch(
        self, streams: tuple[DataFrame, ...], **trigger
    ) -> tuple[list[StreamingQuery], list[StreamingQuery]]:
        self._pair_folders()
        writers, queries = self._writers(*streams), []
        with ExitStack() as on_failure:
            helpers = self._start_helpers()
            on_failure.callback(lambda: _stop_queries([*queries, *helpers]))
            for name, writer in writers.items():
                queries.append(self._start(name, writer.trigger(**trigger)))
            on_failure.pop_all()
        return queries, helpers

    def _pair_folders(self) -> None:
        """Mark the output with the checkpoint's ID, raising if it was written under a different checkpoint."""
        id_folder = self.checkpoint / "_id"
        marker_folder = self.output / "_written_by" / self.name
        (checkpoint_id,) = id_folder.names() or [uuid.uuid4().hex]
        if marker_folder.names() not in ([], [checkpoint_id]):
            raise ValueError(
                f"{self.output.path} was written under another checkpoint than {self.checkpoint.path}; "
                "new batches would be mistaken for stored ones"
            )
        for folder in (id_folder, marker_folder):
            (folder / checkpoint_id).create()


def for_each_update(
    aggregate: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's updated rows of a streaming aggregate to ``handler``.

    Spark commits the aggregate's state only as the batch is evaluated, so full evaluation is forced even when
    ``handler`` skips a batch that it has already processed.
    """

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            discard(updates)
            handler(updates, batch_id)

    return aggregate.writeStream.outputMode("update").foreachBatch(process_batch)


@contextmanager
def _stop_on_exit(queries: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    try:
        yield queries
    finally:
        _stop_queries(queries)


def _stop_queries(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.stop()
