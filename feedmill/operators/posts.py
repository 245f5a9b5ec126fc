"""Derived views over an archive of typed posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.times import creation_time
from feedmill.operators.running import running_max, with_running_aggregates

# Maps each entity kind to its array field and value field.
_ENTITY_LISTS = {
    "hashtag": ("hashtags", "text"),
    "mention": ("user_mentions", "screen_name"),
    "url": ("urls", "url"),
}


def flatten_entities(posts: DataFrame) -> DataFrame:
    """Explode posts into one row per hashtag, mention and URL, with its array position and text span."""
    entity_arrays = (
        _extract_entity_spans(kind, *fields) for kind, fields in _ENTITY_LISTS.items()
    )
    return posts.select(
        "arrival_no", F.inline(F.flatten(F.array_compact(F.array(*entity_arrays))))
    )


def _extract_entity_spans(kind: str, array_field: str, value_field: str) -> Column:
    def build_span(entity: Column, index: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            (index + 1).alias("entity_no"),
            entity[value_field].alias("value"),
            F.get(entity["indices"], 0).alias("span_start"),
            F.get(entity["indices"], 1).alias("span_end"),
        )

    return F.transform(F.col("entities")[array_field], build_span)


def find_out_of_order_posts(posts: DataFrame) -> DataFrame:
    """Find posts that arrived after a newer post from the same feed, with their lag in seconds.

    Posts with an unparseable creation time are ignored.
    """
    created_ts = F.col("created_ts")
    timestamped = posts.select(
        "arrival_no", "feed_id", creation_time(F.col("created_at")).alias("created_ts")
    )
    return (
        with_running_aggregates(
            timestamped,
            {"newest": running_max(created_ts)},
            order=["arrival_no"],
            by=["feed_id"],
        )
        .filter(created_ts < F.col("newest"))
        .select(
            *timestamped.columns,
            (F.col("newest") - created_ts).cast("bigint").alias("behind_seconds"),
        )
    )
