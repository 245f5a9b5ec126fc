"""Scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmill.folders import Folder
from feedmill.session import runs_on_one_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A table is broadcast only if it is within both limits.
MAX_BROADCAST_ENTRIES = 500_000
MAX_BROADCAST_BYTES = 16 << 20

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Name a new folder below the shared one in ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine gets a temporary folder that lasts as long as the
    process. A cluster session is refused, since its executors could not see such a folder.
    """
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not runs_on_one_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        base_dir = f"file:{Path(_process_temp_folder().name).as_posix()}"
    folder = (
        Folder(spark, base_dir)
        / f"feedmill-{spark.sparkContext.applicationId}"
        / f"{purpose}-{uuid.uuid4().hex}"
    )
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    DataFrames are lazy and may still reference scratch tables, so consume them before the block exits.
    Scratch folders created outside any scope are left in place.
    """
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def job_folders(spark: SparkSession) -> tuple[Folder, Folder]:
    """Return new output and checkpoint folders for a streaming job whose results are temporary."""
    folder = scratch_folder(spark, "job")
    return folder / "output", folder / "checkpoint"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss, and gives downstream steps column pruning and
    accurate size statistics for join planning.
    """
    folder = scratch_folder(df.sparkSession, "step")
    df.write.parquet(folder.path)
    table = folder.read(df.schema)
    _table_folders[table] = folder
    return table


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    table = materialize(df.observe(observation, metric.alias("measure")))
    return table, observation.get["measure"]


def broadcast_if_small(table: DataFrame, num_entries: int) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the limits. Larger tables use a shuffle join."""
    can_broadcast = (
        num_entries <= MAX_BROADCAST_ENTRIES
        and _table_folders[table].size() <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(table) if can_broadcast else table


def materialize_lookup(df: DataFrame, entries_per_row: Column | int = 1) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if small, to avoid shuffling the wide side."""
    table, num_entries = materialize_with_metric(df, F.sum(F.lit(entries_per_row)))
    return broadcast_if_small(table, num_entries or 0)


def release(*tables: DataFrame) -> None:
    """Delete tables from :func:`materialize`, which must no longer be in use. Other DataFrames are ignored."""
    for table in tables:
        if (folder := _table_folders.pop(table, None)) is not None:
            folder.remove()


@cache
def _process_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="feedmill-", ignore_cleanup_errors=True)
