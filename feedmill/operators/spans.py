"""Sessionization of events and activity spans.

A span has integer timestamps ``first`` and ``last``, in the same unit as the ``gap`` that separates sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.times import floor_to_multiple


def aggregate_into_spans(
    df: DataFrame, key: str, event_time: Column, gap: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events into one span per key and non-empty time bucket of width ``gap``, summing ``sum_cols``.

    Events in the same bucket always share a session and are pre-aggregated within each task. The output per
    key is bounded by the time range regardless of event volume: at most 960 spans a day for a 90-second gap.
    """
    buckets = df.groupBy(key, floor_to_multiple(event_time, gap).alias("cell"))
    return buckets.agg(*_span_aggregates(event_time, event_time, sum_cols)).drop("cell")


def merge_spans(
    spans: DataFrame, key: str, gap: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's spans that are at most ``gap`` apart into sessions, summing ``sum_cols``.

    Also adds ``next_first``, the start of the key's next session, which is null for the latest session.
    Spans that start in the same time bucket are pre-aggregated before the per-key sort.
    """
    span_start = F.col("first")
    span_aggs = _span_aggregates(F.col("first"), F.col("last"), sum_cols)
    key_window = Window.partitionBy(key).orderBy("first")
    max_previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(key, floor_to_multiple(span_start, gap).alias("cell"))
        .agg(*span_aggs)
        .withColumn("after_pause", span_start - max_previous_end > gap)
        .withColumn("session", F.count_if("after_pause").over(key_window))
        .groupBy(key, "session")
        .agg(*span_aggs)
        .select(
            key,
            "first",
            "last",
            *sum_cols,
            F.lead("first").over(key_window).alias("next_first"),
        )
    )


def _span_aggregates(
    start: Column, end: Column, sum_cols: Sequence[str]
) -> list[Column]:
    return [
        F.min(start).alias("first"),
        F.max(end).alias("last"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
