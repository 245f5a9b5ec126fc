"""Graph analytics on posts: reply threads, engagement, influence and hashtag clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.aggregates import total
from feedmill.functions.text import hashtags
from feedmill.operators.combining import look_up
from feedmill.operators.graphs import connected_components, find_forest_roots, pagerank
from feedmill.operators.running import running_count, with_running_aggregates
from feedmill.scratch import materialize

# Maps each reaction type to the field holding the target post's id.
_REACTION_ID_PATHS = {
    "reposts": "retweeted_status.id",
    "quotes": "quoted_status_id",
    "replies": "in_reply_to_status_id",
}


def build_reply_threads(posts: DataFrame) -> DataFrame:
    """Return each distinct post's ``root_id``, ``depth`` and ``thread_size``, based on its first delivery.

    A reply is linked only if its parent is present and has a lower id, which prevents cycles. A thread is
    ``partial`` if its root is itself a reply.
    """
    post_id = F.col("id")
    reply_to_id = F.col("answers")
    replies = materialize(
        posts.groupBy("id").agg(
            F.min_by("in_reply_to_status_id", "arrival_no").alias("answers")
        )
    )
    # Non-replies use their own id as the join key to avoid skew on null keys.
    keyed_replies = replies.withColumn(
        "sought", F.when(reply_to_id < post_id, reply_to_id).otherwise(post_id)
    )
    existing_ids = replies.select(post_id.alias("sought"), post_id.alias("found"))
    parents = keyed_replies.join(existing_ids, "sought", "left").select(
        "id", F.when(F.col("found") < post_id, F.col("found")).alias("parent")
    )
    posts_with_roots = find_forest_roots(parents)
    threads = (
        posts_with_roots.groupBy("root_id")
        .agg(F.count("*").alias("thread_size"))
        .join(
            replies.select(
                post_id.alias("root_id"), reply_to_id.isNotNull().alias("partial")
            ),
            "root_id",
        )
    )
    return look_up(posts_with_roots, threads, "root_id").select(
        "id", "root_id", "depth", "thread_size", "partial"
    )


def compute_engagement(posts: DataFrame) -> DataFrame:
    """Compute reaction counts by type, reach and timing for each ``post_id`` that has reactions.

    Reactions are deduplicated by id, keeping the first delivery. ``audience`` sums, over all ``authors``,
    each one's highest follower count at reaction time. ``half_at`` is the time by which half of the
    reactions had arrived. ``captured`` indicates whether the target post itself is in the input.
    """
    received_at = F.col("received_at")
    target_ids = (
        F.col(field).alias(kind) for kind, field in _REACTION_ID_PATHS.items()
    )
    delivery = F.struct(
        received_at,
        F.col("user.id").alias("author"),
        "user.followers_count",
        *target_ids,
    )
    unique_posts = materialize(
        posts.groupBy("id")
        .agg(F.min_by(delivery, "arrival_no").alias("it"))
        .select("id", "it.*")
    )
    reactions = unique_posts.withColumn(
        "post_id", F.explode(F.array_distinct(F.array(*_REACTION_ID_PATHS)))
    ).filter("post_id != id")

    per_author = reactions.groupBy("post_id", "author").agg(
        *(
            F.count_if(F.col(kind) == F.col("post_id")).alias(kind)
            for kind in _REACTION_ID_PATHS
        ),
        F.count("*").alias("reactions"),
        F.max(F.when(F.col("author").isNotNull(), F.col("followers_count"))).alias(
            "followers"
        ),
        F.min(received_at).alias("first_at"),
        F.max(received_at).alias("last_at"),
    )
    totals = per_author.groupBy("post_id").agg(
        *(F.sum(kind).alias(kind) for kind in _REACTION_ID_PATHS),
        F.count("author").alias("authors"),
        total("followers").alias("audience"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.ceil(F.sum("reactions") / 2).alias("place"),
    )
    timeline = reactions.select("post_id", received_at.alias("half_at"), "id")
    ranked = with_running_aggregates(
        timeline, {"place": running_count()}, order=["half_at", "id"], by=["post_id"]
    )
    captured_ids = unique_posts.select(
        F.col("id").alias("post_id"), F.lit(True).alias("captured")
    )
    return (
        totals.join(ranked, ["post_id", "place"])
        .join(captured_ids, "post_id", "left")
        .fillna(False, ["captured"])
        .select(
            "post_id",
            "captured",
            *_REACTION_ID_PATHS,
            "authors",
            "audience",
            "first_at",
            "half_at",
            "last_at",
        )
    )


def compute_influence(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each author's PageRank ``score`` in the repost graph and number of distinct ``reposters``."""
    reposts = posts.select(
        "id",
        F.col("user.id").alias("source"),
        F.col("retweeted_status.user.id").alias("target"),
    )
    edges = (
        reposts.filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count_distinct("id").alias("weight"))
    )
    return pagerank(edges, iterations).withColumnsRenamed(
        {"node": "user_id", "in_degree": "reposters"}
    )


def cluster_hashtags(posts: DataFrame) -> DataFrame:
    """Return each hashtag's ``cluster`` (identified by its smallest member) and ``cluster_size``.

    Two hashtags are connected if they co-occur in at least two distinct posts, excluding reposts.
    """
    tags = F.sort_array(F.array_distinct(hashtags(F.col("entities"))))
    tagged_posts = posts.filter(
        F.col("retweeted_status").isNull() & (F.size("entities.hashtags") > 0)
    )
    tag_sets = materialize(
        tagged_posts.groupBy(tags.alias("tags")).agg(
            F.min("arrival_no").alias("tag_set"),
            F.min("id").alias("id"),
            (F.min("id") < F.max("id")).alias("recurs"),
        )
    )
    # A tag set shared by two posts is already connected, so a star graph with one edge per tag is sufficient.
    edges = _build_star_edges(tag_sets.filter("recurs")).unionByName(
        _build_overlap_edges(tag_sets.filter(~F.col("recurs")))
    )
    clustered = materialize(
        tag_sets.select(F.explode("tags").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("hashtag"),
            F.coalesce("component", "node").alias("cluster"),
        )
    )
    cluster_sizes = clustered.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return look_up(clustered, cluster_sizes, "cluster").select(
        "hashtag", "cluster", "cluster_size"
    )


def _build_star_edges(tag_sets: DataFrame) -> DataFrame:
    return tag_sets.select(F.get("tags", 0).alias("a"), F.explode("tags").alias("b"))


def _build_overlap_edges(tag_sets: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` that connect the tags shared by two tag sets with different ids.

    Two sets and two shared tags form a 4-cycle. Each cycle is found from its highest-degree vertex by
    visiting only lower-degree vertices (Chiba and Nishizeki, 1985). The cost per tag occurrence is then
    the minimum of the set's size and the tag's frequency, which avoids a quadratic blowup for posts
    with many tags and for very frequent tags.
    """
    set_size = F.col("width")
    tag_frequency = F.col("popularity")
    tag_uses = tag_sets.select(
        "tag_set", "id", F.size("tags").alias("width"), F.explode("tags").alias("tag")
    )
    tag_uses = tag_uses.filter(set_size > 1)
    shared_tags = (
        tag_uses.groupBy("tag")
        .agg(F.count("*").alias("popularity"))
        .filter(tag_frequency > 1)
    )
    tag_uses = materialize(look_up(tag_uses, shared_tags, "tag"))

    anchor_tags = tag_uses.filter(tag_frequency >= set_size).select(
        "tag_set", F.struct(tag_frequency, "tag").alias("top")
    )
    tag_edges = (
        anchor_tags.join(tag_uses, "tag_set")
        .filter(F.struct(tag_frequency, "tag") < F.col("top"))
        .groupBy(F.col("top.tag").alias("a"), F.col("tag").alias("b"))
        .agg((F.min("id") < F.max("id")).alias("linked"))
        .filter("linked")
        .drop("linked")
    )

    anchor_sets = tag_uses.filter(set_size > tag_frequency).select(
        "tag", F.struct(set_size, "tag_set", "id").alias("top")
    )
    set_overlaps = (
        anchor_sets.join(tag_uses, "tag")
        .filter(
            (F.struct(set_size, "tag_set", "id") < F.col("top"))
            & (F.col("id") != F.col("top.id"))
        )
        .groupBy(F.col("top.tag_set").alias("top_set"), "tag_set")
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    )
    return tag_edges.unionByName(_build_star_edges(set_overlaps))
