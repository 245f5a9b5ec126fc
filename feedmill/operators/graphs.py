"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is checkpointed to a scratch table, so query plans stay short and losing an executor costs at most
part of one iteration. Neighbours are aggregated only with sum and min, never collected into lists, and joins
are either salted or structured so that adaptive query execution can split a high-degree node across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.folders import empty_dataframe
from feedmill.functions.aggregates import total
from feedmill.operators.combining import look_up
from feedmill.scratch import materialize, materialize_with_metric, release
from feedmill.session import get_shuffle_partitions
from feedmill.sinks.branches import cached

# Pointer jumps against the same table reuse its shuffle, and together quadruple the distance a pointer covers.
_JUMPS_PER_PASS = 3
# A high-degree node's outgoing edges are salted into buckets of about this size, and its score is replicated to each.
LINKS_PER_SLICE = 1_000
_MIN_EDGES_PER_TASK = 20_000


def find_forest_roots(nodes: DataFrame) -> DataFrame:
    """Compute the ``root_id`` and ``depth`` of every ``id``, given its ``parent``.

    Roots have a null parent; all other parents must be nodes, and there must be no cycles. Pointer jumping
    keeps the number of iterations logarithmic in the depth, and each iteration rewrites only the nodes
    whose root is still unresolved.
    """
    is_resolved = F.col("done")
    parent = F.col("parent")
    initial = nodes.select(
        "id",
        F.coalesce(parent, "id").alias("root_id"),
        parent.isNotNull().cast("int").alias("depth"),
        parent.isNull().alias("done"),
    )
    current, unresolved_count = materialize_with_metric(
        initial, F.count_if(~is_resolved)
    )
    resolved = empty_dataframe(nodes.sparkSession, current.schema)
    while unresolved_count:
        ancestors = resolved.unionByName(current).select(
            F.col("id").alias("root_id"),
            F.struct("root_id", "depth", "done").alias("ahead"),
        )
        unresolved = current.filter(~is_resolved)
        for _ in range(_JUMPS_PER_PASS):
            unresolved = unresolved.join(ancestors, "root_id").select(
                "id",
                "ahead.root_id",
                (F.col("depth") + F.col("ahead.depth")).alias("depth"),
                "ahead.done",
            )
        resolved = resolved.unionByName(current.filter(is_resolved))
        current, unresolved_count = materialize_with_metric(
            unresolved, F.count_if(~is_resolved)
        )
    return resolved.unionByName(current).drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to the smallest node of its ``component``.

    The smallest nodes themselves are omitted. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which
    takes a logarithmic number of iterations even on long chains.
    """
    high, low = F.col("high"), F.col("low")
    oriented = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    current_edges = materialize(oriented.filter(high != low).distinct())
    while True:
        endpoints = current_edges.select(
            F.explode(F.array(high, low)).alias("node"), low
        )
        neighbourhoods = endpoints.groupBy("node").agg(
            F.min(low).alias("least"), F.count("*").alias("degree")
        )
        # In a star, every node except the smallest has degree 1.
        non_star_metric = F.count_if(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        )
        neighbourhoods, non_star_count = materialize_with_metric(
            neighbourhoods, non_star_metric
        )
        if not non_star_count:
            release(neighbourhoods)
            return current_edges.select(high.alias("node"), low.alias("component"))

        min_neighbours = neighbourhoods.select(F.col("node").alias("low"), "least")
        large_star = current_edges.join(min_neighbours, "low").select(
            high, F.col("least").alias("low")
        )
        small_star = look_up(
            large_star,
            large_star.groupBy("high").agg(F.min(low).alias("least")),
            "high",
        ).select(
            F.when(low == F.col("least"), high).otherwise(low).alias("high"),
            F.col("least").alias("low"),
        )
        previous_edges = current_edges
        current_edges = materialize(small_star.distinct())
        release(previous_edges, neighbourhoods)


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``score`` and ``in_degree`` per ``node`` from distinct weighted edges ``(source, target, weight)``.

    Scores start uniform and sum to 1. Dangling nodes (no outgoing edges) distribute their score to all nodes.

    A score is a uniform base term plus the contributions ``received`` along edges. The base term is the mass
    not propagated along edges, so an iteration needs only one join and one aggregation. Edges are
    partitioned once and cached on the executors; only the scores are shuffled.
    """
    edges, edge_count = materialize_with_metric(edges, F.count("*"))
    nodes, node_count = materialize_with_metric(
        _compute_degrees(edges), F.greatest(F.count("*"), F.lit(1))
    )
    num_partitions = min(
        edge_count // _MIN_EDGES_PER_TASK + 1,
        get_shuffle_partitions(edges.sparkSession),
    )
    salted_edges = materialize(_normalize_and_salt_edges(edges, nodes))
    partitioned_edges = salted_edges.repartition(num_partitions, "node", "slice")
    release(edges)

    received = empty_dataframe(
        edges.sparkSession,
        nodes.select("node", "slices", F.lit(0.0).alias("received")).schema,
    )
    score = F.lit(1 / node_count)
    with cached(
        partitioned_edges.sortWithinPartitions("node", "slice")
    ) as cached_edges:
        for _ in range(iterations):
            salted_scores = received.withColumn(
                "slice", F.explode(F.sequence(F.lit(1), "slices"))
            )
            contributions = (
                cached_edges.join(salted_scores, ["node", "slice"], "left")
                .groupBy(
                    F.col("target").alias("node"),
                    F.col("target_slices").alias("slices"),
                )
                .agg(F.sum(score * F.col("share")).alias("received"))
            )
            previous, (received, propagated_mass) = received, materialize_with_metric(
                contributions, total("received")
            )
            release(previous)
            score = (1 - damping * propagated_mass) / node_count + damping * F.coalesce(
                "received", F.lit(0.0)
            )
    release(salted_edges)
    return nodes.join(received, "node", "left").select(
        "node", score.alias("score"), "in_degree"
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute each node's outgoing weight, in-degree, and number of salt buckets (``slices``) for outgoing edges."""
    endpoints = edges.select(F.col("source").alias("node"), "weight").union(
        edges.select("target", F.lit(None))
    )
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"),
        F.count_if(F.col("weight").isNull()).alias("in_degree"),
        (F.floor(F.count("weight") / LINKS_PER_SLICE) + 1).cast("int").alias("slices"),
    )


def _normalize_and_salt_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each edge's ``share`` of the outgoing weight of its source ``node``, and its salt bucket (``slice``)."""
    normalized_edges = (
        edges.withColumnRenamed("source", "node")
        .join(nodes, "node")
        .select(
            "node",
            (F.pmod(F.hash("target"), "slices") + 1).alias("slice"),
            "target",
            (F.col("weight") / F.col("out_weight")).alias("share"),
        )
    )
    return normalized_edges.join(
        nodes.select(
            F.col("node").alias("target"), F.col("slices").alias("target_slices")
        ),
        "target",
    )
