"""Combining sensor samples with status messages and heartbeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.combining import union_tagged
from feedmill.operators.running import running_max, with_running_aggregates
from feedmill.operators.spans import merge_spans

HEARTBEAT_MS = 5_000
PAUSE_MS = 90_000

_HEARTBEATS_PER_SEGMENT = 1_000


def generate_heartbeats(
    samples: DataFrame, period_ms: int = HEARTBEAT_MS, gap_ms: int = PAUSE_MS
) -> DataFrame:
    """Generate one row every ``period_ms`` from the start to the end of each session of sensor samples.

    A session ends at a gap longer than ``gap_ms``. Long sessions are split into segments and repartitioned
    before being exploded, so a continuously active sensor is not processed by a single task.
    """
    segment_ms = period_ms * _HEARTBEATS_PER_SEGMENT
    segment_end = F.least("last", F.col("start") + (segment_ms - 1))
    return (
        merge_spans(
            samples.withColumns({"first": F.col("time_ms"), "last": F.col("time_ms")}),
            "sensor_id",
            gap_ms,
        )
        .withColumn("start", F.explode(F.sequence("first", "last", F.lit(segment_ms))))
        .repartition(
            samples.sparkSession.sparkContext.defaultParallelism, "sensor_id", "start"
        )
        .select(
            "sensor_id",
            F.explode(F.sequence("start", segment_end, F.lit(period_ms))).alias(
                "time_ms"
            ),
        )
    )


def with_latest_status(samples: DataFrame, statuses: DataFrame) -> DataFrame:
    """As-of join each sample to its sensor's latest ``status`` and that message's ``status_ms``.

    Messages with the same timestamp as the sample are included, and messages with null text are ignored.
    Timestamp ties are broken by the greatest text. Both inputs are unioned into one timeline, so no
    sample is compared with more than one message.
    """
    timeline = union_tagged(
        message=statuses.filter(F.col("text").isNotNull()).select(
            "sensor_id", "time_ms", F.struct("time_ms", "text").alias("message")
        ),
        # The hash lets many distinct samples with the same timestamp be split across tasks.
        sample=samples.withColumn("tie_break", F.xxhash64(*samples.columns)),
    )
    forward_filled = with_running_aggregates(
        timeline,
        {"latest": running_max(F.col("message"))},
        order=["time_ms", "tie_break"],
        by=["sensor_id"],
    )
    return forward_filled.filter(F.col("kind") == "sample").select(
        *samples.columns,
        F.col("latest.time_ms").alias("status_ms"),
        F.col("latest.text").alias("status"),
    )
