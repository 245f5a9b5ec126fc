"""Helpers for fanning out a DataFrame to multiple sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.sinks.tables import Batch

Sink = Callable[[DataFrame, Batch], None]

_PRINT_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *write_fns: Callable[[], Any]) -> list:
    """Run independent writes concurrently, wait for all, and return their results or raise the first failure.

    The writes inherit the caller's job group, so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(max(len(write_fns), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    return [future.result() for future in futures]


def fan_out(rows: DataFrame, batch: Batch, sinks: Sequence[Sink]) -> None:
    """Write the rows to every sink, computing them only once."""
    if len(sinks) == 1:
        sinks[0](rows, batch)
    elif sinks:
        with cached(rows):
            run_concurrently(
                rows.sparkSession, *(partial(sink, rows, batch) for sink in sinks)
            )


def discard(rows: DataFrame) -> None:
    """Write to the noop sink to trigger side effects such as metrics without storing any rows."""
    rows.write.format("noop").mode("append").save()


def print_lines(lines: DataFrame) -> None:
    """Print a string column without truncation. The driver holds only one bounded-size partition at a time."""
    for (line,) in lines.hint("rebalance").toLocalIterator():
        print(line, flush=True)


def console(rows: DataFrame, batch: Batch, shown: int | None = None) -> None:
    """Print a batch's row count and then its rows as JSON lines, limited to ``shown`` rows if given."""
    print(f"Batch {batch}: {rows.count()} rows")
    print_lines(
        (rows if shown is None else rows.limit(shown)).select(
            F.to_json(F.struct("*"), _PRINT_JSON_OPTIONS)
        )
    )
