"""Feed health checks for idle gaps and connection failures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.times import (
    epoch_micros,
    from_epoch_micros,
    duration_to_micros,
    micros_between,
)
from feedmill.operators.running import (
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from feedmill.operators.spans import aggregate_into_spans, merge_spans

# Maximum time a feed may go without sending data.
IDLE_TIMEOUT = timedelta(seconds=90)
# Reconnect policy: initial delay, maximum delay, and maximum added jitter as a fraction of the delay.
INITIAL_BACKOFF = timedelta(seconds=3)
MAX_BACKOFF = timedelta(seconds=30)
BACKOFF_JITTER = 0.2

_HTTP_OK = 200


def is_successful_attempt() -> Column:
    """Return whether a connection attempt received an HTTP 200 response."""
    return F.col("status").eqNullSafe(_HTTP_OK)


def filter_successful_chunks(chunks: DataFrame, connections: DataFrame) -> DataFrame:
    """Return the chunks of successful connections, with their ``feed_id``. Error bodies are not feed data."""
    return chunks.join(
        connections.filter(is_successful_attempt()).select("conn_id", "feed_id"),
        "conn_id",
    )


def compute_activity_spans(
    chunks: DataFrame, connections: DataFrame, gap: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the spans in which each ``feed_id`` received data, from chunks with a ``time`` in microseconds.

    Chunks are aggregated before the join to connections, so a high-volume connection cannot skew it.
    """
    spans = aggregate_into_spans(chunks, "conn_id", F.col("time"), gap, sum_cols)
    return filter_successful_chunks(spans, connections).drop("conn_id")


def find_idle_gaps(
    chunks: DataFrame, connections: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Find gaps between consecutive chunks of a feed that are strictly longer than ``idle_timeout``."""
    gap = duration_to_micros(idle_timeout)
    spans = compute_activity_spans(
        chunks.withColumn("time", epoch_micros(F.col("received_at"))), connections, gap
    )
    start, end = F.col("last"), F.col("next_first")
    return (
        merge_spans(spans, "feed_id", gap)
        .filter(end.isNotNull())
        .select(
            "feed_id",
            from_epoch_micros(start).alias("gap_start"),
            from_epoch_micros(end).alias("gap_end"),
            (end - start).alias("idle_us"),
        )
    )


def find_outages(connections: DataFrame) -> DataFrame:
    """Find each run of consecutive failed attempts per feed, and the successful attempt that ended it, if any.

    Attempts are grouped by their count of earlier successes, which is the same for a run's failures and its recovery.
    """
    is_failed = ~is_successful_attempt()
    with_run_id = with_running_aggregates(
        connections,
        {"run": running_sum(is_successful_attempt().cast("int"), inclusive=False)},
        order=["requested_at", "conn_id"],
        by=["feed_id"],
    )
    failure = F.when(is_failed, F.struct("requested_at", "conn_id", "status"))
    runs = with_run_id.groupBy("feed_id", "run").agg(
        F.min(failure).alias("first"),
        F.max(failure).alias("last"),
        F.count_if(is_failed).alias("attempts"),
        F.max(F.when(~is_failed, F.col("requested_at"))).alias("recovered_at"),
    )
    return runs.filter(F.col("attempts") > 0).select(
        "feed_id",
        F.col("first.conn_id").alias("first_conn_id"),
        F.col("first.requested_at").alias("started_at"),
        "attempts",
        F.col("last.status").alias("last_status"),
        "recovered_at",
        micros_between(F.col("first.requested_at"), F.col("recovered_at")).alias(
            "outage_us"
        ),
    )


def check_reconnect_backoff(
    connections: DataFrame,
    initial_backoff: timedelta = INITIAL_BACKOFF,
    max_backoff: timedelta = MAX_BACKOFF,
    jitter: float = BACKOFF_JITTER,
) -> DataFrame:
    """Check the delay before each reconnect against an exponential backoff policy.

    The expected delay (``due_us``) is ``initial_backoff`` after a success or a feed's first attempt, and doubles
    with each further ``retry`` up to ``max_backoff``. The ``verdict`` is ``early`` for a shorter delay (risking a
    ban by the remote service), ``late`` beyond the allowed jitter (losing posts), and otherwise ``on_time``.
    Attempts whose previous connection never closed are excluded.
    """
    attempt = F.col("attempt")
    delay = F.col("pause_us")
    expected_delay = F.col("due_us")
    history = with_running_aggregates(
        connections,
        {
            "attempt": running_count(),
            "previous": running_max(
                F.struct("requested_at", "conn_id", "closed_at"), inclusive=False
            ),
        },
        {
            "last_success": running_max(
                F.when(is_successful_attempt(), attempt), inclusive=False
            )
        },
        order=["requested_at", "conn_id"],
        by=["feed_id"],
    )
    retry = attempt - F.coalesce("last_success", F.lit(1))
    reconnects = history.filter(F.col("previous.closed_at").isNotNull()).select(
        "feed_id",
        "conn_id",
        retry.alias("retry"),
        micros_between(F.col("previous.closed_at"), F.col("requested_at")).alias(
            "pause_us"
        ),
        F.least(
            duration_to_micros(initial_backoff) * F.pow(2, retry - 1),
            F.lit(duration_to_micros(max_backoff)),
        )
        .cast("bigint")
        .alias("due_us"),
    )
    verdict = (
        F.when(delay < expected_delay, "early")
        .when(delay > expected_delay + expected_delay * jitter, "late")
        .otherwise("on_time")
    )
    return reconnects.withColumn("verdict", verdict)
