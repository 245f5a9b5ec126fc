"""Union and join helpers."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(**inputs: DataFrame) -> DataFrame:
    """Union tables or streams by column name, tagging each row with its argument's name as ``kind``.

    Columns missing from an input are filled with nulls.
    """
    tagged = (df.select(F.lit(kind).alias("kind"), "*") for kind, df in inputs.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)


def look_up(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate that has one row per ``key``.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from the
    join's own shuffle. An aggregate would reuse its existing shuffle and prevent that, so this smaller
    side is rebalanced to discard its output partitioning.
    """
    return rows.join(summary.hint("rebalance"), key, how)
