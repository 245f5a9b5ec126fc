"""Ordered running aggregates that are robust to data skew.

A standard window sorts all rows of a key, or of the whole table, in a single task. This module samples
the input to detect skewed keys and range-partitions them into consecutive blocks. Each block computes
its own window and combines the result with the totals of the preceding blocks. Those totals are at
most two rows per block and are broadcast, so the input rows are shuffled only once. Sampling only
affects load balancing: the result is exact for any choice of boundaries.

A few input columns are scanned several times. Materialize the input first if it is expensive to compute.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

ROWS_PER_BLOCK = 2_000_000
# Caps the size of the sample, the boundary list and the broadcast, regardless of input size.
MAX_BLOCKS = 50_000

_BLOCKS_PER_CORE = 4
_SAMPLES_PER_BLOCK = 20
_BLOCK = "_block"
_KEY_HASH = "_key_hash"
_POSITION = "_position"
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` over all preceding rows and, if ``inclusive``, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool


def running_sum(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a cumulative sum that treats nulls as 0."""
    return RunningAggregate(
        value,
        F.sum,
        lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
        inclusive,
    )


def running_count() -> RunningAggregate:
    """Define a cumulative count, equivalent to a 1-based row number."""
    return running_sum(F.lit(1))


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a cumulative maximum that ignores nulls. For a struct prefixed by the sort key, this is the latest value."""
    return RunningAggregate(value, F.max, F.greatest, inclusive)


def running_min(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a cumulative minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least, inclusive)


def with_running_aggregates(
    df: DataFrame,
    *steps: Mapping[str, RunningAggregate],
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates partitioned by ``by`` and sorted by ``order`` ascending, nulls first.

    Each step maps new column names to aggregates and may reference columns from earlier steps; all steps
    share one shuffle. The relative order of rows that tie on ``order`` is nondeterministic.
    """
    partitioned, is_skewed = _partition_into_blocks(df, order, by)
    for step in steps:
        partitioned = _apply_aggregate_step(partitioned, step, order, by, is_skewed)
    return partitioned.drop(_BLOCK, _KEY_HASH)


def number_rows(
    df: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Set the bigint column ``name`` to consecutive row numbers in the given order, beginning at ``start``."""
    numbered = with_running_aggregates(
        df.drop(name), {name: running_count()}, order=order
    )
    return numbered.withColumn(name, F.col(name) + (start - 1))


def _partition_into_blocks(
    df: DataFrame, order: Sequence[str], by: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Assign each row a block index within its key. Also return a predicate for rows whose key was split."""
    hashed = df.withColumn(_KEY_HASH, F.xxhash64(*by) if by else F.lit(0))
    sort_key = F.struct(_KEY_HASH, *order)
    bounds = _sample_boundaries(hashed, sort_key)
    # A key with a single boundary is about one block in size and does not need splitting.
    skewed_keys = {
        key
        for key, count in Counter(bound[_KEY_HASH] for bound in bounds).items()
        if count > 1
    }
    if not skewed_keys:
        return hashed.withColumn(_BLOCK, F.lit(0)), F.lit(False)

    bounds = [bound for bound in bounds if bound[_KEY_HASH] in skewed_keys]
    is_skewed = F.expr(f"{_KEY_HASH} IN ({', '.join(map(str, sorted(skewed_keys)))})")
    return _assign_blocks(hashed.withColumn(_POSITION, sort_key), bounds), is_skewed


def _sample_boundaries(df: DataFrame, sort_key: Column) -> list[dict]:
    """Sample ascending range boundaries that split the rows into blocks of roughly equal size."""
    row_count = df.count()
    if row_count == 0:
        return []
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(
        max(row_count // ROWS_PER_BLOCK, num_cores * _BLOCKS_PER_CORE), MAX_BLOCKS
    )
    sample = df.sample(min(num_blocks * _SAMPLES_PER_BLOCK / row_count, 1.0), seed=0)
    sorted_keys = F.sort_array(F.collect_list(sort_key))
    bounds = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_BLOCK == 0
    )
    return json.loads(sample.agg(F.to_json(bounds, _LOSSLESS_JSON_OPTIONS)).first()[0])


def _assign_blocks(df: DataFrame, bounds: list[dict]) -> DataFrame:
    """Set each row's block index to the number of boundaries less than or equal to its sort key.

    Uses a binary search with one projection per bit of the result, so that it runs in generated code.
    """
    block = F.col(_BLOCK)
    bounds_type = ArrayType(df.schema[_POSITION].dataType)
    df = df.withColumn(_BLOCK, F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = F.from_json(
            F.lit(json.dumps(bounds[2**bit - 1 :: 2 ** (bit + 1)])),
            bounds_type,
            _LOSSLESS_JSON_OPTIONS,
        )
        in_upper_half = F.get(midpoints, block) <= F.col(_POSITION)
        df = df.withColumn(_BLOCK, block * 2 + F.when(in_upper_half, 1).otherwise(0))
    return df.drop(_POSITION)


def _apply_aggregate_step(
    df: DataFrame,
    step: Mapping[str, RunningAggregate],
    order: Sequence[str],
    by: Sequence[str],
    is_skewed: Column,
) -> DataFrame:
    group_cols = [*by, _BLOCK]
    # Without a key, the hash is constant and only suppresses Spark's no-partition warning for this small window.
    preceding_blocks = (
        Window.partitionBy(_KEY_HASH, *by)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = (agg.aggregate(agg.value).alias(name) for name, agg in step.items())
    prefix_totals = (
        df.filter(is_skewed)
        .groupBy(*group_cols)
        .agg(F.max(_KEY_HASH).alias(_KEY_HASH), *block_totals)
        .select(
            F.struct(*group_cols).alias("_group"),
            *(
                agg.aggregate(F.col(name)).over(preceding_blocks).alias(f"_{name}")
                for name, agg in step.items()
            ),
        )
    )

    block_window = Window.partitionBy(*group_cols).orderBy(*order)
    local_aggs = {
        name: agg.aggregate(agg.value).over(
            block_window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.inclusive else -1
            )
        )
        for name, agg in step.items()
    }
    join_condition = [
        F.col(column).eqNullSafe(F.col("_group")[column]) for column in group_cols
    ]
    return (
        df.withColumns(local_aggs)
        .join(F.broadcast(prefix_totals), join_condition, "left")
        .withColumns(
            {
                name: agg.combine(F.col(f"_{name}"), F.col(name))
                for name, agg in step.items()
            }
        )
        .drop(*prefix_totals.columns)
    )
