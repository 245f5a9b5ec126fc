"""Parsing of raw JSON records from a ``payload`` column.

A record is a post if it is exactly one JSON object with a 64-bit integer ``id`` and a string ``text``.
Each payload is parsed once, and only the requested fields are extracted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.functions import json_values as J
from feedmill.functions.aggregates import total
from feedmill.functions.evaluation import evaluate_once, let
from feedmill.functions.text import DEFAULT_RULE, WordRule, is_blank
from feedmill.schemas import post_schema
from feedmill.scratch import materialize_with_metric
from feedmill.sinks.branches import discard

# JSON paths at which a post can embed another post.
EMBEDDED_POST_PATHS = ("retweeted_status", "quoted_status", "user.status")

_EMPTY_BY_DEFAULT = ("created_at", "filter_level")


def classify_records(records: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add ``id``, ``text``, ``json`` (a struct of the top-level ``fields`` as variants) and ``reason``.

    ``reason`` is null for a post. Otherwise it is ``blank`` for a keep-alive, ``malformed`` for invalid
    JSON or an id or text of the wrong type, and ``missing_field`` for objects that lack either, such as notices.
    """
    J.allow_duplicate_keys(records.sparkSession)
    payload, json = F.col("payload"), F.col("json")
    field_names = dict.fromkeys(["id", "text", *fields])

    def has_invalid_type(name: str) -> Column:
        return F.col(name).isNull() & ~J.is_absent(json[name])

    reason = (
        F.when(json.isNull() & is_blank(payload), "blank")
        .when(
            json.isNull() | has_invalid_type("id") | has_invalid_type("text"),
            "malformed",
        )
        .when(F.col("id").isNull() | F.col("text").isNull(), "missing_field")
    )
    return (
        records.withColumn(
            "json", evaluate_once(J.parse_object_fields(payload, field_names))
        )
        .withColumns(
            {"id": J.as_integer(json["id"]), "text": J.as_string(json["text"])}
        )
        .withColumn("reason", reason)
    )


def is_post() -> Column:
    """Return whether a classified record is a post."""
    return F.col("reason").isNull()


def extract_posts_and_deletions(records: DataFrame) -> DataFrame:
    """Return classified posts and delete notices. Notices are flagged ``deleted`` and have the deleted post's ``id``."""
    deleted_id = J.as_integer(J.get_path(F.col("json.delete"), "status.id"))
    columns = {
        "id": F.when(is_post(), F.col("id")).otherwise(deleted_id),
        "deleted": ~is_post(),
    }
    return (
        classify_records(records, ["delete"])
        .withColumns(columns)
        .filter(F.col("id").isNotNull())
    )


def parse_posts(
    records: DataFrame, fields: Sequence[str] | None = None, depth: int = 1
) -> DataFrame:
    """Classify records and add a typed column for each of ``fields`` (by default, all post schema fields).

    Keys not in the schema are ignored, and a value that cannot be cast becomes null without affecting
    other fields. Nested posts are typed ``depth`` levels deep.
    """
    schema = StructType.fromDDL(post_schema(depth))
    fields = fields or schema.names

    def cast_field(name: str) -> Column:
        value = J.cast_variant(
            F.col("json")[name], schema[name].dataType.simpleString()
        )
        return F.coalesce(value, F.lit("")) if name in _EMPTY_BY_DEFAULT else value

    return classify_records(records, fields).withColumns(
        {name: cast_field(name) for name in fields}
    )


def extract_hashtags(entities: Column) -> Column:
    """Extract the hashtag texts from an ``entities`` variant. Non-string values become null."""
    tags = J.cast_variant(
        J.get_path(entities, "hashtags"), "array<struct<text:variant>>"
    )
    return F.transform(tags, lambda tag: J.as_string(tag["text"]))


def unnest_posts(records: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per embedded post at any ``depth``, with its ``path``, ``id``, ``user_id`` and ``text``.

    Each iteration flattens one nesting level and passes only the child posts to the next.
    """

    def get_root_value(path: str) -> Column:
        field, _, subpath = path.partition(".")
        return (
            J.get_path(F.col("json")[field], subpath)
            if subpath
            else F.col("json")[field]
        )

    post = F.col("post")
    root_posts = classify_records(
        records, [path.partition(".")[0] for path in EMBEDDED_POST_PATHS]
    ).filter(is_post())
    level = root_posts.select(
        *keep_cols, _extract_embedded_posts(get_root_value, F.lit(None)).alias("below")
    )
    levels, has_children = [], True
    while has_children:
        exploded = level.select(*keep_cols, F.inline_outer("below")).filter(
            post.isNotNull()
        )
        parsed = exploded.select(
            *keep_cols,
            "path",
            F.lit(len(levels) + 1).alias("depth"),
            J.as_integer(J.get_path(post, "id")).alias("id"),
            J.as_integer(J.get_path(post, "user.id")).alias("user_id"),
            J.as_string(J.get_path(post, "text")).alias("text"),
            _extract_embedded_posts(
                lambda path: J.get_path(post, path), F.col("path")
            ).alias("below"),
        )
        level, has_children = materialize_with_metric(parsed, F.sum(F.size("below")))
        levels.append(level.drop("below"))
    return reduce(DataFrame.unionByName, levels)


def _extract_embedded_posts(
    get_value: Callable[[str], Column], parent_path: Column
) -> Column:
    """Return an array of ``(path, post)`` structs for the objects that a post embeds directly."""
    candidates = (
        F.struct(
            F.concat_ws(".", parent_path, F.lit(path)).alias("path"),
            get_value(path).alias("post"),
        )
        for path in EMBEDDED_POST_PATHS
    )
    return F.filter(
        F.array(*candidates), lambda candidate: J.is_object(candidate["post"])
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count ``records`` per top-level ``field`` and ``json_type``, with first-seen and last-seen timestamps."""
    J.allow_duplicate_keys(records.sparkSession)
    entries = let(J.parse_object_entries(F.col("payload")), _deduplicate_keys)
    return (
        records.select("received_at", F.inline(entries))
        .groupBy(
            F.col("key").alias("field"), J.json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("records"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _deduplicate_keys(entries: Column) -> Column:
    def keep_last(keys: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda entry, index: ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            ),
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(deduplicated)

    return let(entries["key"], keep_last)


def count_by_stage(records: DataFrame, rule: WordRule = DEFAULT_RULE) -> DataFrame:
    """Parse and tokenize records in one pass without writing output, and count the ``items`` per ``stage``."""
    word_count = F.array_size("words")
    metrics = {
        "received": F.count("*"),
        "non_blank": F.count_if(~F.col("reason").eqNullSafe("blank")),
        "posts": F.count_if(is_post()),
        "posts_with_words": F.count_if(word_count > 0),
        "words": total(word_count),
    }
    tokenized = classify_records(records).select(
        "reason", F.when(is_post(), rule.words(F.col("text"))).alias("words")
    )
    observation = Observation()
    discard(
        tokenized.observe(
            observation, *(metric.alias(stage) for stage, metric in metrics.items())
        )
    )
    stage_counts = (
        F.struct(
            F.lit(stage).alias("stage"), F.lit(metric).cast("bigint").alias("items")
        )
        for stage, metric in observation.get.items()
    )
    return records.sparkSession.tvf.inline(F.array(*stage_counts))
