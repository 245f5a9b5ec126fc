"""Idle timeout alarms for running feeds that stop sending data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedmill.folders import Folder
from feedmill.functions.times import (
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
    duration_to_micros,
)
from feedmill.operators.combining import union_tagged
from feedmill.operators.feed_health import IDLE_TIMEOUT, is_successful_attempt
from feedmill.operators.spans import aggregate_into_spans, merge_spans
from feedmill.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from feedmill.sinks.branches import Sink
from feedmill.sinks.tables import BatchLog, SnapshotStore
from feedmill.streaming.job import StreamJob

# Sentinel later than any timestamp in epoch microseconds, with headroom to avoid overflow.
_NEVER = 2**62


class IdleAlarm(StreamJob):
    """Raises one alarm each time a running feed sends no bytes for longer than ``limit``.

    Takes three streams: chunks, connection attempts, and a clock from :mod:`feedmill.sources.generated`. An attempt
    must arrive no later than its chunks, and again once it has closed. The clock keeps triggering micro-batches, so an
    alarm is raised at the first tick after it is due even if no feed ever sends again. ``notify`` is called with the
    alarms of each batch that has any, with at-least-once delivery.

    A feed is running while it has an open attempt, and reconnecting does not reset its idle timer. A feed with no
    attempt for ``limit`` is considered stopped, and its next attempt resets the timer. If the timeout expires between
    two attempts, the alarm is due when the second one opens, confirming that the feed is still running.

    State between batches is limited to open or recently closed attempts and each feed's latest activity spans.
    """

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        limit: timedelta = IDLE_TIMEOUT,
        notify: Sink | None = None,
    ):
        super().__init__(output, checkpoint)
        self._gap = duration_to_micros(limit)
        self._notify = notify
        self._attempts = SnapshotStore(
            output / "attempts",
            "conn_id bigint, feed_id bigint, succeeded boolean, opened bigint, closed bigint",
        )
        self._heard = SnapshotStore(
            output / "heard",
            "feed_id bigint, first bigint, last bigint, alarmed boolean",
        )
        self._alarms = BatchLog(
            output / "alarms",
            "feed_id bigint, silent_since timestamp_ntz, due_at timestamp_ntz, raised_at timestamp_ntz",
        )

    def result(self) -> DataFrame:
        """Return all alarms, each with its idle start time, its due time, and the tick that raised it."""
        return self._alarms.read()

    def watched_attempts(self) -> DataFrame:
        """Return the connection attempts currently held in state."""
        return self._attempts.latest()

    def _writers(
        self, chunks: DataFrame, attempts: DataFrame, clock: DataFrame
    ) -> dict[str, DataStreamWriter]:
        non_empty_chunks = chunks.filter(F.length("chunk") > 0)
        events = union_tagged(
            chunk=non_empty_chunks.select(
                "conn_id", epoch_micros(chunks.received_at).alias("time")
            ),
            attempt=attempts.select(
                "conn_id",
                "feed_id",
                is_successful_attempt().alias("succeeded"),
                epoch_micros(attempts.requested_at).alias("opened"),
                F.coalesce(epoch_micros(attempts.closed_at), F.lit(_NEVER)).alias(
                    "closed"
                ),
            ),
            tick=clock.select(epoch_micros(clock.tick).alias("time")),
        )
        return {"alarms": events.writeStream.foreachBatch(self._check)}

    @scratch_scope()
    def _check(self, events: DataFrame, batch_id: int) -> None:
        chunks, attempt_updates, ticks = (
            events.filter(F.col("kind") == kind)
            for kind in ("chunk", "attempt", "tick")
        )
        # Only ticks advance the clock; otherwise one future-dated chunk would raise an alarm for every feed.
        now = ticks.agg(F.coalesce(F.max("time"), F.lit(-_NEVER))).first()[0]
        attempts, count = materialize_with_metric(
            self._with_remembered(attempt_updates, batch_id), F.count("*")
        )
        activity = self._deliveries(
            chunks, broadcast_if_small(attempts, count)
        ).unionByName(self._starts(attempts))
        idle_periods = materialize(
            self._silences(activity, self._heard.latest(before=batch_id))
        )

        due, count = materialize_with_metric(
            self._due(idle_periods.filter("NOT alarmed"), attempts, now), F.count("*")
        )
        if count:
            self._alarms.append(self._raised(due, ticks, now), batch_id)
            if self._notify:
                self._notify(self._alarms.read_batches(batch_id), batch_id)
        ongoing = idle_periods.filter(F.col("ended") > now).join(
            due, ["feed_id", "last"], "left"
        )
        self._heard.save(
            ongoing.withColumn("alarmed", F.col("alarmed") | F.col("due").isNotNull()),
            batch_id,
        )
        self._attempts.save(
            attempts.filter(F.greatest("opened", "closed") + self._gap >= now), batch_id
        )

    def _with_remembered(self, attempt_updates: DataFrame, batch_id: int) -> DataFrame:
        stored_attempts = self._attempts.latest(before=batch_id)
        return (
            union_tagged(
                landed=attempt_updates.select(stored_attempts.columns),
                remembered=stored_attempts,
            )
            .groupBy("conn_id", "feed_id", "opened")
            .agg(
                F.bool_or("succeeded").alias("succeeded"),
                F.min("closed").alias("closed"),
                F.bool_and(F.col("kind") == "landed").alias("is_new"),
            )
        )

    def _deliveries(self, chunks: DataFrame, attempts: DataFrame) -> DataFrame:
        """Return the spans in which feeds sent data, ignoring error bodies and chunks over ``limit`` after a close."""
        time = F.col("time")
        is_in_range = time.between(F.col("opened"), F.col("closed") + self._gap)
        valid_chunks = (
            chunks.select("conn_id", time)
            .join(attempts, "conn_id")
            .filter(F.col("succeeded") & is_in_range)
        )
        return aggregate_into_spans(valid_chunks, "feed_id", time, self._gap)

    def _starts(self, attempts: DataFrame) -> DataFrame:
        """Return the times at which feeds started or restarted, as zero-length spans."""
        opened = F.col("opened")
        preceding = (
            Window.partitionBy("feed_id")
            .orderBy(opened, "conn_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_pause = attempts.withColumn(
            "pause",
            opened - F.coalesce(F.max("closed").over(preceding), F.lit(-_NEVER)),
        )
        starts = with_pause.filter(F.col("is_new") & (F.col("pause") > self._gap))
        return starts.select("feed_id", opened.alias("first"), opened.alias("last"))

    def _silences(self, new_spans: DataFrame, state: DataFrame) -> DataFrame:
        """Return each activity span, when the idle period after it ``ended``, and whether it is already ``alarmed``."""
        cutoff = state.groupBy("feed_id").agg(
            F.min(F.col("last") + F.col("alarmed").cast("int")).alias("judged_until")
        )
        merged_spans = merge_spans(
            new_spans.unionByName(state.drop("alarmed")), "feed_id", self._gap
        )
        return merged_spans.join(cutoff, "feed_id", "left").select(
            "feed_id",
            "first",
            "last",
            F.coalesce("next_first", F.lit(_NEVER)).alias("ended"),
            (F.col("last") < F.col("judged_until")).eqNullSafe(True).alias("alarmed"),
        )

    def _due(self, idle_periods: DataFrame, attempts: DataFrame, now: int) -> DataFrame:
        """For each idle period, find the first time before ``now`` when it has timed out and an attempt is open."""
        moment = F.col("moment")
        timeline = union_tagged(
            limit=idle_periods.select(
                "feed_id", (F.col("last") + self._gap).alias("moment"), "last", "ended"
            ),
            attempt=attempts.select(
                "feed_id", F.col("opened").alias("moment"), "closed"
            ),
        )
        running_window = Window.partitionBy("feed_id").orderBy(moment)
        current = timeline.withColumns(
            {
                name: F.max(name).over(running_window)
                for name in ("last", "ended", "closed")
            }
        )
        overdue = current.filter(
            (moment < now) & (moment < F.col("ended")) & (moment < F.col("closed"))
        )
        return overdue.groupBy("feed_id", "last").agg(F.min(moment).alias("due"))

    def _raised(self, due: DataFrame, ticks: DataFrame, now: int) -> DataFrame:
        """Match each alarm to the first tick after it is due, searching its own time bucket and the next."""
        bucket = floor_to_multiple(F.col("due"), self._gap)
        is_later_tick = (
            floor_to_multiple(F.col("time"), self._gap) == F.col("cell")
        ) & (F.col("time") > F.col("due"))
        candidates = due.withColumn(
            "cell", F.explode(F.array(bucket, bucket + self._gap))
        )
        candidates = candidates.join(ticks.select("time"), is_later_tick, "left")
        return candidates.groupBy("feed_id", "last", "due").agg(
            from_epoch_micros(F.col("last")).alias("silent_since"),
            from_epoch_micros(F.col("due")).alias("due_at"),
            from_epoch_micros(F.coalesce(F.min("time"), F.lit(now))).alias("raised_at"),
        )
