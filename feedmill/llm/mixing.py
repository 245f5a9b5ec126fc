"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated as needed to reach its target. An entry's virtual finish
time is the source's cumulative size through that entry, divided by the source's share of the targets. Sorting by
finish time interleaves the sources so that any contiguous range has the target proportions. The mix is truncated at
the budget.

Running totals are computed over bounded-size ranges, so a skewed source is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.aggregates import total
from feedmill.llm.columns import temp_column_name, word_count
from feedmill.operators.running import (
    number_rows,
    running_count,
    running_sum,
    with_running_aggregates,
)
from feedmill.scratch import materialize_lookup, materialize, release

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources are excluded from the mix."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "rank",
            start=0,
        )
        idx = (F.col("rank") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.get(F.lit([float(weight) for weight in weights]), idx).alias("weight"),
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``sources`` has one row per ``source`` with its ``source_size`` and ``target``."""

    sources: DataFrame
    _docs: DataFrame
    _sizes: DataFrame
    _schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` per row."""
        copies = self._schedule.groupBy("key").agg(F.count("*").alias("copies"))
        usage_by_key = _join_on_source(
            self._sizes.join(copies, "key", "left"), self.sources
        )
        usage_by_row = usage_by_key.fillna(0, "copies").withColumn(
            "row", F.explode(F.sequence(F.lit(1), "rows"))
        )
        sampled_size = (F.col("copies") * F.col("size")).alias("taken")
        return usage_by_row.select(
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            sampled_size,
        )

    def documents(self) -> DataFrame:
        """Return the mixed rows in order, with their zero-based ``position`` and zero-based source ``epoch``."""
        entry_col = temp_column_name("entry")
        schedule = materialize_lookup(
            self._schedule.select(F.struct("key", "position", "epoch").alias(entry_col))
        )
        mixed = self._docs.join(schedule, _row_key() == F.col(entry_col)["key"])
        with_positions = mixed.withColumns(
            {name: F.col(entry_col)[name] for name in ("position", "epoch")}
        )
        return with_positions.drop(entry_col).orderBy("position")


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total size of the documents ``(doc_id, source, text)``.

    ``size`` defaults to the document's word count. The budget is allocated by weight, with each source capped at
    ``max_epochs`` times its size and the excess redistributed to the others. Documents are never split, so a source
    deviates from its target by less than one of its documents, and the mix never exceeds the budget.

    Null is treated as a regular source, and ids may be null. Documents with zero or null size are never sampled. Rows
    with the same id, source and text are sampled together and share a position. Ties are broken by seeded row hashes,
    so the mix is deterministic. Other columns pass through, except that ``position`` and ``epoch`` are overwritten.
    Empty input produces an empty mix.
    """
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    keyed = docs.select(_row_key().alias("key"), "source", size.alias("size"))
    sizes = materialize(
        keyed.groupBy("key", "source").agg(
            F.max("size").alias("size"), F.count("*").alias("rows")
        )
    )
    key_totals = sizes.select(
        "key", "source", (F.col("size") * F.col("rows")).alias("load")
    )
    source_sizes = materialize(
        key_totals.groupBy("source").agg(F.sum("load").alias("source_size"))
    )
    sources, budget = _allocate_targets(
        materialize(weight_fn(source_sizes)), budget_share, max_epochs
    )
    return MixPlan(
        sources,
        docs,
        sizes,
        _schedule(key_totals.filter("load > 0"), sources, budget, seed),
    )


def _row_key() -> Column:
    return F.struct(
        "doc_id", F.xxhash64("source", F.isnull("source"), "text").alias("content")
    )


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Allocate the budget by water-filling: raise targets in proportion to weight, up to each source's cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    corpus_size, total_weight = sources.agg(
        total("source_size"), total("weight")
    ).first()
    budget = budget_share * corpus_size
    totals = {
        "capped_size": running_sum(cap, inclusive=False),
        "capped_weight": running_sum(weight, inclusive=False),
    }
    by_headroom = sources.filter(weight > 0).withColumn("headroom", cap / weight)
    # The capped sources are a prefix of this order. The correct prefix maximizes remaining budget per unit of weight.
    level = F.try_divide(
        budget - F.col("capped_size"), total_weight - F.col("capped_weight")
    )
    level = (
        with_running_aggregates(by_headroom, totals, order=["headroom", "source"])
        .agg(F.max(level))
        .first()[0]
        or 0.0
    )
    return (
        materialize_lookup(
            sources.select(
                "source", "source_size", F.least(cap, weight * level).alias("target")
            )
        ),
        budget,
    )


def _schedule(
    key_totals: DataFrame, sources: DataFrame, budget: float, seed: int
) -> DataFrame:
    """Compute the ``position`` and ``epoch`` of each entry in the mix."""
    size = F.col("load")
    end = F.col("end")
    source_size = F.col("source_size")
    shuffled = key_totals.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    queued = with_running_aggregates(
        shuffled, {"end": running_sum(size)}, order=["draw", "key"], by=["source"]
    )
    queued = materialize(
        _join_on_source(queued, sources).withColumn(
            "quota", F.round("target").cast("long")
        )
    )

    epochs_within_quota = F.sequence(F.lit(0), F.expr("(quota - end) div source_size"))
    entries = queued.filter(end <= F.col("quota")).withColumn(
        "epoch", F.explode(epochs_within_quota)
    )
    finish_time = (
        (F.col("epoch") * source_size + end) / (F.col("target") / budget)
    ).alias("finish")
    entries = materialize(
        entries.unionByName(_fill_remaining_quotas(queued)).select(
            "key", "epoch", size, "draw", finish_time
        )
    )
    release(queued)

    totals = {"mixed": running_sum(size), "place": running_count()}
    scheduled = with_running_aggregates(
        entries, totals, order=["finish", "draw", "key"]
    ).filter(F.col("mixed") <= budget)
    return scheduled.select("key", (F.col("place") - 1).alias("position"), "epoch")


def _fill_remaining_quotas(queued: DataFrame) -> DataFrame:
    """Return the entries that fill the remainder of each quota.

    The document that would overflow the quota is requeued behind all documents that still fit.
    """
    size = F.col("load")
    end = F.col("end")
    cutoff = F.col("quota") % F.col("source_size")
    pending = queued.filter(end > cutoff)
    overflows = end - size < cutoff
    stop_offsets = materialize_lookup(
        pending.filter(overflows).select("source", (end - size).alias("stop"))
    )
    candidates = _join_on_source(pending, stop_offsets).filter(
        overflows | (size <= cutoff - F.col("stop"))
    )
    candidates = candidates.withColumn("yields", overflows)
    requeued = with_running_aggregates(
        candidates,
        {"more": running_sum(size)},
        order=["yields", "draw", "key"],
        by=["source"],
    )
    entries = requeued.withColumns(
        {"end": F.col("stop") + F.col("more"), "epoch": F.expr("quota div source_size")}
    )
    return entries.filter(end - size < cutoff).select(*queued.columns, "epoch")


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = per_source.withColumnRenamed("source", "name")
    return df.join(lookup, F.col("source").eqNullSafe(F.col("name"))).drop("name")
