"""Streaming deduplication over an unbounded history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedmill.folders import Folder
from feedmill.operators.ranking import top_k
from feedmill.sinks.tables import BatchLog
from feedmill.streaming.job import StreamJob


class DeduplicatedLog:
    """A log of the first row for each key. Within a batch, ``order`` determines which row is first.

    Retaining keys indefinitely would make a state store as large as the data, so batches are deduplicated
    against the log itself. The first of ``keys`` must be a non-null, roughly increasing integer, such as a
    timestamp or an ID. Each batch's name records that key's min and max, so a new batch reads only the
    key columns of batches with an overlapping range. ``memory`` sets an optional retention window: a batch
    is deleted once a later batch's min exceeds its max by more than that amount.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        memory: int | None = None,
    ):
        self._log = BatchLog(folder, schema)
        self._keys = list(keys)
        self._order = list(order)
        self._memory = memory
        self._ranges: dict[str, tuple[int, ...]] = {}
        self._next_batch: int | None = None

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows with unseen keys. A retried batch returns the same rows."""
        # List the stored batches only if this instance did not process the previous batch.
        if batch_id != self._next_batch:
            self._ranges = {
                name: tuple(map(int, name.split("_")[1:]))
                for name in self._log.batches()
            }
        self._next_batch = batch_id + 1
        range_key = F.col(self._keys[0])
        min_key, max_key = df.agg(F.min(range_key), F.max(range_key)).first()
        if min_key is None:
            return self._log.read_batches()
        overlapping = (
            name
            for name, (start, end) in self._ranges.items()
            if start <= max_key and end >= min_key
        )
        existing_df = self._log.read_batches(*overlapping).filter(
            range_key.between(min_key, max_key)
        )
        deduplicated_df = (
            top_k(df, 1, self._order, self._keys)
            if self._order
            else df.dropDuplicates(self._keys)
        )
        join_condition = [
            deduplicated_df[key].eqNullSafe(existing_df[key]) for key in self._keys
        ]
        name = f"{batch_id}_{min_key}_{max_key}"
        self._log.append(
            deduplicated_df.join(existing_df, join_condition, "left_anti"), name
        )
        self._ranges[name] = min_key, max_key
        if self._memory is not None:
            self._forget_below(min_key - self._memory)
        return self._log.read_batches(name)

    def read(self) -> DataFrame:
        return self._log.read()

    def _forget_below(self, cutoff: int) -> None:
        self._log.discard(
            name for name, (_, end) in self._ranges.items() if end < cutoff
        )
        self._ranges = {
            name: (start, end)
            for name, (start, end) in self._ranges.items()
            if end >= cutoff
        }


class FirstDeliveries(StreamJob):
    """Deduplicates posts by ID, appending only the earliest delivery of each. Posts must be in arrival order."""

    def __init__(self, output: Folder, checkpoint: Folder):
        super().__init__(output, checkpoint)
        schema = "id bigint, arrival_no bigint, feed_id bigint, received_at timestamp_ntz, text string"
        self._posts = DeduplicatedLog(
            output / "posts", schema, keys=["id"], order=["arrival_no"]
        )

    def result(self) -> DataFrame:
        return self._posts.read()

    def _writers(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        deliveries = posts.select("id", "arrival_no", "feed_id", "received_at", "text")
        return {"admit": deliveries.writeStream.foreachBatch(self._posts.admit)}
