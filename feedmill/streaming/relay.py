"""Two-stage jobs that transform each micro-batch with batch operators, then pass part of it to a stateful query."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmill.folders import Folder
from feedmill.scratch import scratch_scope
from feedmill.sinks.tables import BatchLog
from feedmill.streaming.job import StreamJob

RELAYED = "relayed"


class RelayJob(StreamJob):
    """Runs two queries in lockstep. The first stores each prepared batch in one write, partitioned by ``outcome``.

    The :data:`RELAYED` partition is then moved to a staging folder that the downstream query reads, and deleted once
    processed. This way expensive input is read only once, and a batch touches only the state of its own keys.
    """

    def __init__(self, output: Folder, checkpoint: Folder, schema: str):
        super().__init__(output, checkpoint)
        self._schema = schema
        self._records = BatchLog(
            output / "records", f"{schema}, outcome string", ["outcome"]
        )
        self._relayed = output / RELAYED
        self._last_relayed: Folder | None = None
        self._follower: StreamingQuery | None = None

    @abstractmethod
    def _prepare(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Transform an input micro-batch into the rows to store."""

    @abstractmethod
    def _follow(self, relayed: DataFrame) -> DataStreamWriter:
        """Build the writer for the downstream query."""

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"prepare": stream.writeStream.foreachBatch(self._step)}

    def _start_helpers(self) -> list[StreamingQuery]:
        # Ignore missing files: an already processed folder may be deleted while the query is listing files.
        reader = self.spark.readStream.schema(self._schema).options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        self._follower = self._start(
            "follow", self._follow(reader.parquet(self._relayed.create().path))
        )
        return [self._follower]

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._records.has(batch_id):
            with scratch_scope():
                self._records.append(self._prepare(batch_df, batch_id), batch_id)
        partition = self._part(batch_id, RELAYED)
        superseded = None
        if partition.exists():
            superseded = self._last_relayed
            partition.move_to(target := self._relayed / str(batch_id))
            self._last_relayed = target if self._records.wrote(batch_id) else None
        self._follower.processAllAvailable()
        if superseded:
            superseded.remove()
        self._tidy(batch_id - 1)

    def _tidy(self, batch_id: int) -> None:
        """Clean up data that was only needed to retry this completed batch."""
        if self._records.wrote(batch_id) and not self._records.batch_folder(
            batch_id
        ).names("outcome="):
            self._records.discard([batch_id])

    def _part(self, batch_id: int, outcome: str) -> Folder:
        return self._records.batch_folder(batch_id) / f"outcome={outcome}"
