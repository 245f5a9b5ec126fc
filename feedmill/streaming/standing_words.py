"""Streaming word counts that reflect post edits and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedmill.folders import Folder
from feedmill.functions.text import DEFAULT_RULE, WordRule
from feedmill.operators.records import extract_posts_and_deletions
from feedmill.operators.words import explode_words
from feedmill.scratch import materialize_lookup, materialize
from feedmill.sinks.tables import KeyedTable
from feedmill.streaming.job import for_each_update
from feedmill.streaming.relay import RELAYED, RelayJob

_DELIVERED, _LATEST = "delivered", "latest"


class CurrentWordCounts(RelayJob):
    """Counts the words in the latest version of each non-deleted post, from raw feed records in arrival order.

    A redelivered post retracts the words of its previous version and adds its own. A delete notice retracts them
    permanently, even if it arrives before the post. The state store holds each post's latest text.

    That state is a streaming aggregate, which emits only its updated value. Each batch therefore sends just its IDs,
    to look up the previous versions, and its texts are written to the state with the next batch.
    """

    def __init__(
        self, output: Folder, checkpoint: Folder, rule: WordRule = DEFAULT_RULE
    ):
        super().__init__(
            output, checkpoint, "id bigint, text string, deleted boolean, step bigint"
        )
        self._rule = rule
        self._counts = KeyedTable(
            output / "counts", "word string, added bigint, retracted bigint", _add_up
        )

    def result(self) -> DataFrame:
        """Return every word ever counted, with its ``added`` and ``retracted`` occurrences and its net count."""
        return self._counts.read().withColumn(
            "cnt", F.col("added") - F.col("retracted")
        )

    def _prepare(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return each ID's deliveries up to its first delete notice, the latest of these events, and the state rows."""
        arrival_no = F.col("arrival_no")
        text = F.when(F.col("deleted"), "").otherwise(F.col("text")).alias("text")
        events = materialize(
            extract_posts_and_deletions(records).select(
                "id", arrival_no, text, "deleted"
            )
        )
        first_deletes = materialize_lookup(
            events.filter("deleted").groupBy("id").agg(F.min(arrival_no).alias("end"))
        )
        valid_events = events.join(first_deletes, "id", "left").filter(
            arrival_no <= F.coalesce("end", arrival_no)
        )
        latest = valid_events.groupBy("id").agg(
            F.max(F.struct(arrival_no, "text", "deleted")).alias("last")
        )
        latest_and_lookup = F.expr(
            f"stack(2, last.text, last.deleted, '{_LATEST}', NULL, NULL, '{RELAYED}')"
        )
        return (
            valid_events.filter("NOT deleted")
            .select("id", "text", "deleted", F.lit(_DELIVERED).alias("outcome"))
            .union(latest.select("id", latest_and_lookup))
            .union(
                self._stored(batch_id - 1, _LATEST).withColumn(
                    "outcome", F.lit(RELAYED)
                )
            )
            .withColumn("step", F.lit(batch_id))
        )

    def _follow(self, events: DataFrame) -> DataStreamWriter:
        is_lookup = F.col("deleted").isNull()
        posts = events.groupBy("id").agg(
            F.max("step").alias("step"),
            F.max(F.when(is_lookup, F.col("step"))).alias("asked"),
            # A delete notice takes precedence over every delivery, even a later one.
            F.max(F.when(~is_lookup, F.struct("deleted", "step", "text"))).alias(
                "earlier"
            ),
        )
        # Spark fails to cache a micro-batch with a known sort order. Wrapping it in a struct hides the ordering by id.
        return for_each_update(posts.select(F.struct("*").alias("post")), self._apply)

    def _apply(self, posts: DataFrame, batch_id: int) -> None:
        lookups = posts.select("post.*").filter("asked = step")
        (upstream_batch_id,) = lookups.agg(F.max("step")).first()
        if upstream_batch_id is None:
            return
        deleted_ids = lookups.filter("earlier.deleted").select("id")
        # Count every delivery as both added and retracted, then cancel the retraction for the latest version.
        deltas = (
            self._stored(upstream_batch_id, _DELIVERED)
            .selectExpr("id", "text", "1L AS added", "1L AS retracted")
            .union(
                self._stored(upstream_batch_id, _LATEST).selectExpr(
                    "id", "text", "0L", "-1L"
                )
            )
            .join(deleted_ids, "id", "left_anti")
            .drop("id")
            .union(
                lookups.filter("NOT earlier.deleted").selectExpr(
                    "earlier.text", "0L", "1L"
                )
            )
        )
        self._counts.merge(
            _add_up(explode_words(deltas, ["added", "retracted"], self._rule)), batch_id
        )

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        # The stateful query must process one batch at a time, so drain any left pending by an earlier run.
        self._follower.processAllAvailable()
        super()._step(batch_df, batch_id)

    def _tidy(self, batch_id: int) -> None:
        self._records.discard([batch_id])

    def _stored(self, batch_id: int, outcome: str) -> DataFrame:
        return self._part(batch_id, outcome).read(
            "id bigint, text string, deleted boolean"
        )


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("added").alias("added"), F.sum("retracted").alias("retracted")
    )
