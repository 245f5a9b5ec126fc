"""Parquet tables with idempotent writes, keyed by batch ID.

Structured Streaming retries the last micro-batch after a failure, and users rerun loads. Each batch
is therefore written to a hidden staging folder and then renamed to ``batch=<name>``: the commit is
atomic, and existing files are never overwritten. Like streaming checkpoints, this requires a
file system with atomic renames and a single writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import count, takewhile
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.folders import Folder, as_struct

BATCH_COLUMN = "batch"
_VERSION_DIGITS = 9

Batch = int | str


class BatchLog:
    """An append-only table with one folder per batch, optionally subpartitioned by ``partition_by``.

    Any Parquet reader that supports partition discovery can read it.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, partition_by: Sequence[str] = ()
    ):
        self.folder = folder
        self.schema = as_struct(schema)
        self._partition_by = partition_by
        self._written_here: set[str] = set()

    def has(self, batch_id: Batch) -> bool:
        return self.batch_folder(batch_id).exists()

    def wrote(self, batch_id: Batch) -> bool:
        """Return whether this instance wrote the batch and is therefore allowed to delete it."""
        return str(batch_id) in self._written_here

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches."""
        return self.folder.names(f"{BATCH_COLUMN}=")

    def append(self, df: DataFrame, batch_id: Batch) -> None:
        """Write ``df`` with the table schema, filling missing columns with null. No-op if the batch exists."""
        if self.has(batch_id):
            return
        staging_folder = self.folder / f"_attempt-{uuid.uuid4().hex}"
        df.to(self.schema).write.partitionBy(*self._partition_by).parquet(
            staging_folder.path
        )
        staging_folder.move_to(self.batch_folder(batch_id))
        self._written_here.add(str(batch_id))

    def append_measured(
        self, df: DataFrame, batch_id: Batch, *metrics: Column
    ) -> dict[str, Any]:
        """Like :meth:`append`, but also return the batch's named aggregate metrics, observed during the write."""
        if self.has(batch_id):
            return self.read_batches(batch_id).agg(*metrics).first().asDict()
        observation = Observation()
        self.append(df.observe(observation, *metrics), batch_id)
        return observation.get

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.folder.read(self.schema)

    def read_batches(self, *batch_ids: Batch) -> DataFrame:
        """Read the given batches without listing the others."""
        return self.folder.read(self.schema, map(self.batch_folder, batch_ids))

    def discard(self, batch_ids: Iterable[Batch]) -> None:
        """Delete superseded batches written by this instance. The table's owner must clean up after earlier runs."""
        for batch_id in self._written_here.intersection(map(str, batch_ids)):
            self.batch_folder(batch_id).remove()
            self._written_here.remove(batch_id)

    def batch_folder(self, batch_id: Batch) -> Folder:
        return self.folder / f"{BATCH_COLUMN}={validate_batch_name(batch_id)}"


def validate_batch_name(batch_id: Batch) -> str:
    """Return the batch ID as a string, raising ``ValueError`` if it is unsafe to use in a folder name."""
    name = str(batch_id)
    if not (name.isascii() and name.replace("-", "").replace("_", "").isalnum()):
        raise ValueError(
            f"a batch name may hold only letters, digits, '-' and '_', not {name!r}"
        )
    return name


class SnapshotStore:
    """State stored as full snapshots, versioned by numeric batch ID.

    Each batch reads the latest snapshot before its own ID, so a retry sees the same state as the
    first attempt.
    """

    def __init__(self, folder: Folder, schema: StructType | str):
        self._log = BatchLog(folder, schema)

    def numbers(self) -> list[int]:
        """Return the IDs of the batches that have a snapshot, oldest first."""
        return sorted(map(int, self._log.batches()))

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Save the state after ``batch_id``. The previous snapshot is retained for retries and slow readers."""
        self._log.append(df, batch_id)
        self._log.discard(self.numbers()[:-2])

    def latest(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, optionally before a given batch ID, or an empty DataFrame if none exists."""
        batch_ids = [
            batch_id
            for batch_id in self.numbers()
            if before is None or batch_id < before
        ]
        return self._log.read_batches(*batch_ids[-1:])


class _Segment(NamedTuple):
    """The merged changes for commit sequence numbers ``first`` through ``last``, at compaction level ``level``."""

    first: int
    last: int
    level: int
    # Only uncompacted segments carry a batch ID.
    batch: str = ""

    @classmethod
    def parse(cls, name: str) -> _Segment:
        *numeric_fields, batch_id = name.split("-", 3)
        return cls(*map(int, numeric_fields), batch_id)

    def __str__(self) -> str:
        return "-".join(map(str, self))


class _BatchNameSet:
    """Batch names stored as empty marker folders. Consecutive integers from 0 share a single upper-bound marker."""

    def __init__(self, folder: Folder):
        self._names = folder / "named"
        self._bounds = folder / "below"
        self._own_bound: Folder | None = None

    def __contains__(self, name: str) -> bool:
        is_number = name.isdigit() and name == str(int(name))
        return (is_number and int(name) < self._bound()) or (
            self._names / name
        ).exists()

    def add(self, names: set[str]) -> None:
        consecutive_ids = list(
            takewhile(names.__contains__, map(str, count(self._bound())))
        )
        for name in names.difference(consecutive_ids):
            (self._names / name).create()
        if consecutive_ids:
            old_marker, self._own_bound = (
                self._own_bound,
                (self._bounds / str(int(consecutive_ids[-1]) + 1)).create(),
            )
            if old_marker:
                old_marker.remove()

    def _bound(self) -> int:
        return max(map(int, self._bounds.names()), default=0)


class KeyedTable:
    """A merge-on-read table of current rows per key, accepting batches in any order.

    ``combine`` reduces any mix of stored rows and changes to current rows, and must be commutative and
    associative. Each batch writes only its own changes as a segment. Every ``fold_every`` segments at
    the same level are compacted into one, so read and write amplification both grow only
    logarithmically with the number of batches.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        fold_every: int = 8,
    ):
        self._log = BatchLog(folder, schema)
        self._folded_batches = _BatchNameSet(folder / "_folded")
        self._combine = combine
        self._fold_every = fold_every

    def merge(self, changes: DataFrame, batch_id: Batch) -> None:
        """Merge changes that have already been reduced by ``combine``. No-op if the batch was already applied."""
        name = validate_batch_name(batch_id)
        segments = self._parts()
        if (
            any(segment.batch == name for segment in segments)
            or name in self._folded_batches
        ):
            return
        next_seq = segments[-1].last + 1 if segments else 1
        segments.append(_Segment(next_seq, next_seq, 0, name))
        self._log.append(changes, str(segments[-1]))
        while (
            len(segments) >= self._fold_every
            and segments[-self._fold_every].level == segments[-1].level
        ):
            segments[-self._fold_every :] = [self._fold(segments[-self._fold_every :])]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``keys`` is given, semi-join on its columns so only matching rows are shuffled."""
        return self._combined(self._parts(), keys)

    def compact(self) -> None:
        """Compact the table into a single segment so that reads need no shuffle."""
        if len(segments := self._parts()) > 1:
            self._fold(segments)

    def _parts(self) -> list[_Segment]:
        """Return the active segments (those not superseded by compaction), oldest first."""
        active: list[_Segment] = []
        for segment in sorted(
            map(_Segment.parse, self._log.batches()), key=lambda s: (s.first, -s.last)
        ):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def _combined(
        self, segments: list[_Segment], keys: DataFrame | None = None
    ) -> DataFrame:
        df = self._log.read_batches(*map(str, segments))
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return self._combine(df) if len(segments) > 1 else df

    def _fold(self, segments: list[_Segment]) -> _Segment:
        # Segments superseded by this compaction are retained until the next one, for in-flight readers.
        self._log.discard(set(self._log.batches()) - set(map(str, self._parts())))
        self._folded_batches.add(
            {segment.batch for segment in segments if segment.batch}
        )
        compacted = _Segment(
            segments[0].first, segments[-1].last, segments[0].level + 1
        )
        self._log.append(self._combined(segments), str(compacted))
        return compacted


class PartitionedTable:
    """A table in which each batch atomically replaces whole partitions.

    A batch writes new versions of its partitions, and readers use the latest version of each. The new rows
    can therefore be derived from the table itself, and other partitions are left untouched.
    """

    def __init__(self, folder: Folder, schema: StructType | str, partition_col: str):
        self._log = BatchLog(folder, schema, [partition_col])
        self._partition = partition_col
        self._known_versions = 0
        self._newest_copies: dict[str, Folder] = {}

    def has(self, batch_id: Batch) -> bool:
        return self._log.folder.has_match(
            f"{BATCH_COLUMN}={'[0-9]' * _VERSION_DIGITS}-{validate_batch_name(batch_id)}"
        )

    def replace(self, df: DataFrame, batch_id: Batch) -> None:
        """Replace the partitions present in ``df``. No-op if the batch was already applied."""
        if not self.has(batch_id):
            self._catch_up()
            version = f"{self._known_versions + 1:0{_VERSION_DIGITS}}-{batch_id}"
            self._log.append(df, version)
            self._take_in(version)

    def partitions(self) -> dict[str, Folder]:
        """Map each partition value to the folder of its latest version. The table's owner may delete older ones."""
        self._catch_up()
        return dict(self._newest_copies)

    def read(self, values: Collection[str] | None = None) -> DataFrame:
        """Read the current rows. If ``values`` is given, only those partitions are listed and scanned."""
        folders = (
            folder
            for value, folder in self.partitions().items()
            if values is None or value in values
        )
        return self._log.folder.read(self._log.schema, folders)

    def _catch_up(self) -> None:
        """Refresh the cached partition locations, listing versions only if the cache is empty or stale."""
        next_version_glob = (
            f"{BATCH_COLUMN}={self._known_versions + 1:0{_VERSION_DIGITS}}-*"
        )
        if not self._known_versions or self._log.folder.has_match(next_version_glob):
            for version in self._log.batches():
                self._take_in(version)

    def _take_in(self, version: str) -> None:
        number = int(version.partition("-")[0])
        folder = self._log.batch_folder(version)
        prefix = f"{self._partition}="
        if number > self._known_versions:
            self._known_versions = number
            self._newest_copies |= {
                value: folder / f"{prefix}{value}" for value in folder.names(prefix)
            }


class RevisableLog(BatchLog):
    """A log whose batches can later be superseded by corrected versions."""

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, schema)
        self._labelled_schema = f"{schema}, {BATCH_COLUMN} string"
        self._revised = PartitionedTable(
            folder / "_revised", f"{schema}, logged_in string", "logged_in"
        )

    def read(self) -> DataFrame:
        """Read all rows with revisions applied."""
        return self.read_labelled().drop("logged_in")

    def read_labelled(self) -> DataFrame:
        """Like :meth:`read`, but include each row's batch ID in ``logged_in``."""
        originals = self.folder.read(self._labelled_schema).withColumnRenamed(
            BATCH_COLUMN, "logged_in"
        )
        is_superseded = F.col("logged_in").isin(list(self._revised.partitions()))
        return originals.filter(~is_superseded).unionByName(self._revised.read())

    def revise(self, labelled_df: DataFrame, revision_id: Batch) -> None:
        """Replace every batch named in the ``logged_in`` column. No-op if the revision was already applied."""
        self._revised.replace(labelled_df, revision_id)
