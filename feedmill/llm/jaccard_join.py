"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prune representatives that share too few shingles with the rest of the corpus.
3. Index each remaining set in one bounded-size shard, usually co-located with its near-duplicates.
4. Run a T-occurrence search for each document in its own shard, and probe the other shards that contain one of
   its rarest shared shingles. The prefix filter guarantees that it has no matches anywhere else.

A document's set contains its distinct ``width``-word n-grams, after lowercasing A-Z and splitting on ASCII
whitespace; shorter texts produce a single shingle. Shingles are compared by 58-bit hashes.

Null or blank text has an empty set and never matches. Rows are deduplicated by ``doc_id``, keeping the row with
the greatest text. Rows with a null id are excluded. Other columns are ignored, texts are not truncated, and empty
input produces empty results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.aggregates import total
from feedmill.llm.columns import temp_column_name, to_valid_text
from feedmill.llm.divide_skip import InvertedIndex
from feedmill.llm.shingles import set_summary, build_candidate_sets
from feedmill.operators.graphs import connected_components
from feedmill.scratch import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_with_metric,
    release,
)
from feedmill.session import default_settings, get_shuffle_partitions

# Bounds on tokens per shard. Within them, there is one shard per shuffle partition.
MIN_SHARD_TOKENS = 20_000
MAX_SHARD_TOKENS = 200_000
# A shard's probes are split into batches ("parties") of this many tokens, and the shard is replicated per batch.
PARTY_TOKENS = 500_000
# Fixed per-document overhead in tokens, which also bounds the number of documents per shard.
_TOKENS_PER_DOCUMENT = 50

# Every step is materialized to a table, after which its shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``representative_id`` for each ``doc_id``.

    Two documents match if their similarity is at least ``percent``. The component id is the smallest id in the
    connected component, and the representative is the smallest id with an identical set. Already connected documents
    are not compared, so the cost of a large near-duplicate group is roughly linear in its size.
    """
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _assign_components(_deduplicate_by_id(docs), width, percent)


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Return all matches ``(a, b, similarity)`` of representatives ``a < b``, and each document's representative."""
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        members, index = _build_index(_deduplicate_by_id(docs), width, percent)
        probes = index.visits_of(
            index.open_postings(), F.col("own_shard") < F.col("shard")
        )
        return (
            index.search(materialize(probes), with_residents=True, every_link=True),
            members,
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each component and all rows with a null id, preserving all columns."""
    docs = _deduplicate_by_id(docs)
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicates = _assign_components(docs, width, percent).filter(
            F.col("doc_id") != F.col("component_id")
        )
        return _filter_by_ids(
            docs, materialize_lookup(duplicates.select("doc_id")), "left_anti"
        )


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``, preserving column order."""
    join_key = temp_column_name("doc_id")
    return docs.join(ids.toDF(join_key), F.col("doc_id") == F.col(join_key), how)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    duplicate_ids = (
        docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("rows"))
        .filter("rows > 1")
        .select("doc_id")
    )
    duplicate_ids, count = materialize_with_metric(duplicate_ids, F.count("*"))
    if not count:
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids, count)
    max_row = F.max_by(
        F.struct("*"), F.struct(to_valid_text("text"), F.to_json(F.struct("*")))
    ).alias("row")
    deduplicated = (
        _filter_by_ids(docs, duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )
    return _filter_by_ids(docs, duplicate_ids, "left_anti").unionByName(deduplicated)


def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    members, index = _build_index(docs, width, percent)
    seed_probes = materialize(index.visits_of(index.scouts()))
    components = connected_components(index.search(seed_probes, with_residents=True))
    remaining_probes = index.visits_of(index.outsiders(components)).join(
        seed_probes, ["doc_id", "shard"], "left_anti"
    )
    remaining_probes, count = materialize_with_metric(remaining_probes, F.count("*"))
    if count:
        edges, count = materialize_with_metric(
            index.search(remaining_probes, components), F.count("*")
        )
        if count:
            components = connected_components(edges.select("a", "b").union(components))
    index.release()
    component_id = F.coalesce("component", "representative_id").alias("component_id")
    return members.join(
        components, F.col("representative_id") == F.col("node"), "left"
    ).select("doc_id", "n_shingles", component_id, "representative_id")


def _build_index(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, _ShardedIndex]:
    """Return the document-to-representative mapping and a sharded index of the representatives."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    summaries = docs.select("doc_id", set_summary(F.col("text"), width).alias("set"))
    summaries = materialize(summaries.select("doc_id", "set.*"))
    digest_groups = summaries.filter("size > 0").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    members = summaries.join(
        materialize_lookup(digest_groups.filter("n > 1")), "digest", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "doc_id").alias("representative_id"),
    )
    is_duplicate = F.col("doc_id") != F.col("representative_id")
    unique_docs = docs.join(
        materialize_lookup(members.filter(is_duplicate).select("doc_id")),
        "doc_id",
        "left_anti",
    )
    sizes = members.filter(~is_duplicate).select(
        "doc_id", F.col("n_shingles").alias("size")
    )
    return members, _ShardedIndex(
        build_candidate_sets(unique_docs, sizes, width, percent), percent
    )


class _ShardedIndex:
    """Shingle sets partitioned into shards, with a token lookup for finding cross-shard candidates.

    A posting pairs a set with one of its prefix tokens. Its ``reach`` is the size of the largest set that could still
    meet the overlap threshold, assuming that token is the first one they share.
    """

    def __init__(self, sets: DataFrame, percent: int) -> None:
        self._percent = percent
        weighted_sets = sets.withColumn(
            "weight", F.size("tokens") + _TOKENS_PER_DOCUMENT
        )
        self._stored, total_weight = materialize_with_metric(
            weighted_sets, total("weight")
        )
        self._sets = _assign_shards(self._stored, total_weight)

        postings = self._postings()
        seed = F.struct(
            (F.col("reach") / F.col("size")).alias("centrality"),
            "doc_id",
            "own_shard",
            "size",
            "reach",
        )
        self._spots = materialize(
            postings.groupBy("token", F.col("own_shard").alias("shard")).agg(
                F.min("size").alias("least_size"),
                F.max("reach").alias("most_reach"),
                F.max(seed).alias("scout"),
            )
        )
        token_stats = self._spots.groupBy("token").agg(
            F.min("least_size").alias("least_size"),
            F.max("most_reach").alias("most_reach"),
            F.max("scout").alias("scout"),
            F.count("*").alias("shards"),
        )
        self._crossing = materialize(token_stats.filter("shards > 1"))

    def scouts(self) -> DataFrame:
        """Return the highest-centrality posting for each token. These seed postings alone connect most groups."""
        return self._crossing.select("token", "scout.*")

    def open_postings(self) -> DataFrame:
        """Return all postings that could produce a match in another shard."""
        postings = self._postings()
        return (
            postings.join(self._crossing, "token")
            .filter(_passes_size_filter())
            .select(postings.columns)
        )

    def outsiders(self, components: DataFrame) -> DataFrame:
        """Return the cross-shard candidate postings outside their token's largest component.

        Every edge between components has at least one endpoint among these postings.
        """
        postings = materialize(_with_component(self.open_postings(), components))
        counts = postings.groupBy("token", "component").count()
        largest = counts.groupBy("token").agg(
            F.max(F.struct("count", "component"))["component"].alias("component")
        )
        return postings.join(
            materialize_lookup(largest), ["token", "component"], "left_anti"
        )

    def visits_of(
        self, postings: DataFrame, condition: Column | bool = True
    ) -> DataFrame:
        """Return the distinct ``(doc_id, shard)`` probes for the postings, excluding each document's own shard."""
        shard_filter = (F.col("own_shard") != F.col("shard")) & condition
        candidates = postings.join(self._spots, "token").filter(
            shard_filter & _passes_size_filter()
        )
        return candidates.select("doc_id", "shard").distinct()

    def search(
        self,
        probes: DataFrame,
        components: DataFrame | None = None,
        with_residents: bool = False,
        every_link: bool = False,
    ) -> DataFrame:
        """Return the matching pairs for the probes, plus the pairs within each shard if ``with_residents`` is set."""
        sets = _with_component(self._sets, components)
        batch_counts = probes.join(
            self._stored.select("doc_id", "weight"), "doc_id"
        ).groupBy("shard")
        batch_counts = materialize_lookup(
            batch_counts.agg(F.ceil(F.sum("weight") / PARTY_TOKENS).alias("parties"))
        )
        probe_sets = sets.drop("shard").join(
            materialize_lookup(probes.join(batch_counts, "shard")), "doc_id"
        )
        probe_sets = probe_sets.withColumns(
            {"party": F.pmod(F.xxhash64("doc_id"), "parties"), "visiting": F.lit(True)}
        )
        batch_ids = F.sequence(F.lit(0), F.coalesce("parties", F.lit(1)) - 1)
        indexed_sets = sets.join(
            batch_counts, "shard", "left" if with_residents else "inner"
        )
        indexed_sets = indexed_sets.withColumns(
            {"party": F.explode(batch_ids), "visiting": F.lit(False)}
        )
        is_query = F.col("visiting") | ((F.col("party") == 0) & with_residents)
        percent = self._percent
        return (
            indexed_sets.unionByName(probe_sets)
            .withColumn("asking", is_query)
            .groupBy("shard", "party")
            .applyInArrow(
                lambda table: _search_shard(table, percent, every_link),
                "a long, b long, similarity double",
            )
        )

    def release(self) -> None:
        release(self._stored, self._spots, self._crossing)

    def _postings(self) -> DataFrame:
        percent = self._percent
        prefix = F.expr(
            f"slice(tokens, 1, int(size(tokens) - ({percent} * size + 99) div 100 + 1))"
        )
        postings = self._sets.select(
            "doc_id",
            "shard",
            "size",
            F.size("tokens").alias("shared"),
            F.posexplode(prefix).alias("rank", "token"),
        )
        max_size = F.expr(
            f"bigint(shared - rank) * {100 + percent} div {percent} - size"
        )
        return postings.select(
            "token",
            "doc_id",
            F.col("shard").alias("own_shard"),
            "size",
            max_size.alias("reach"),
        )


def _assign_shards(sets: DataFrame, total_weight: int) -> DataFrame:
    """Assign each set a ``shard`` by hashing its ``home`` key, salting skewed keys that exceed shard capacity."""
    capacity = min(
        max(
            total_weight // get_shuffle_partitions(sets.sparkSession), MIN_SHARD_TOKENS
        ),
        MAX_SHARD_TOKENS,
    )
    skewed_keys = (
        sets.groupBy("home")
        .agg(F.ceil(F.sum("weight") / capacity).alias("slices"))
        .filter("slices > 1")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("slices", F.lit(1)))
    shard = F.pmod(F.xxhash64("home", salt), F.lit(total_weight // capacity + 1))
    return (
        sets.join(materialize_lookup(skewed_keys), "home", "left")
        .withColumn("shard", shard)
        .drop("slices")
    )


def _passes_size_filter() -> Column:
    return (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("most_reach")
    )


def _with_component(df: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return df.withColumn("component", F.col("doc_id"))
    labelled = df.join(
        materialize_lookup(components.withColumnRenamed("node", "doc_id")),
        "doc_id",
        "left",
    )
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _search_shard(table: pa.Table, percent: int, every_link: bool) -> pa.Table:
    """Match query sets against indexed sets. Unless ``every_link`` is set, emit only edges that merge components."""
    table = table.append_column(
        "private", pa.array(table["size"].to_numpy() - table["weight"].to_numpy())
    )
    # Sort sets with the fewest unshared shingles first, since they are the most likely matches.
    table = table.sort_by(
        [(name, "ascending") for name in ("visiting", "home", "private", "doc_id")]
    )
    doc_ids, sizes, labels = (
        table[name].to_numpy().copy() for name in ("doc_id", "size", "component")
    )
    is_probe = table["visiting"].to_numpy()
    is_query = table["asking"].to_numpy()
    sets = [tokens.values.to_numpy() for tokens in table["tokens"]]
    n_indexed = int((~is_probe).sum())
    n_shared = np.array(list(map(len, sets[:n_indexed])))
    index = InvertedIndex(sets[:n_indexed])

    edges = []
    for query in [*np.flatnonzero(is_probe), *np.flatnonzero(is_query & ~is_probe)]:
        min_overlap = -(
            -percent * (sizes[:n_indexed] + sizes[query]) // (100 + percent)
        )
        mask = bytearray(
            (np.minimum(n_shared, len(sets[query])) >= min_overlap)
            & (labels[:n_indexed] != labels[query])
        )
        is_candidate = np.frombuffer(mask, bool)
        is_candidate[query:] = False
        for match, overlap in index.search(sets[query], min_overlap, mask):
            a, b = sorted((doc_ids[query], doc_ids[match]))
            edges.append(
                {
                    "a": a,
                    "b": b,
                    "similarity": overlap / (sizes[query] + sizes[match] - overlap),
                }
            )
            if not every_link:
                in_match_component = labels == labels[match]
                labels[in_match_component] = labels[query]
                is_candidate[in_match_component[:n_indexed]] = False
    return pa.Table.from_pylist(
        edges, pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
    )
