"""Top-k reports, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default number of words in a leaderboard and in the top vocabulary.
LEADERBOARD_SIZE = 15
TOP_VOCABULARY_SIZE = 500

# Above this k, the combined top-k rows of all partitions would overload the final ranking task.
_LARGE_K = 1_000
_TASKS_FOR_LARGE_K = 32


def top_k(
    df: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` after the grouping columns.

    Rows are sorted by ``order`` ascending; negate a numeric column to sort it descending.

    Each task keeps only its local top ``k`` rows per group before the shuffle, so a large group is
    never collected into one partition. For grouped rankings, Spark applies this optimization for ``k``
    up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    if by:
        rank = (
            F.row_number().over(Window.partitionBy(*by).orderBy(*order)).alias("rank")
        )
        return df.select(
            *by, rank, *(name for name in df.columns if name not in by)
        ).filter(F.col("rank") <= k)

    top_rows = (
        (df.repartition(_TASKS_FOR_LARGE_K) if k > _LARGE_K else df)
        .orderBy(*order)
        .limit(k)
    )
    entry = F.struct(
        F.struct(*order).alias("order"), F.struct(*df.columns).alias("row")
    )
    ranked = top_rows.agg(F.sort_array(F.collect_list(entry)).alias("entries")).select(
        F.posexplode("entries")
    )
    return ranked.select((F.col("pos") + 1).alias("rank"), "col.row.*")


def build_leaderboard(
    counts: DataFrame, k: int = LEADERBOARD_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the highest ``cnt``, breaking ties by ``word`` ascending."""
    return top_k(counts, k, [-F.col("cnt"), "word"], by)


def format_leaderboards(leaderboards: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format each leaderboard as one ``line`` of ``word:cnt`` pairs separated by two spaces."""
    entry = F.struct("rank", F.concat_ws(":", "word", "cnt").alias("pair"))
    return leaderboards.groupBy(*by).agg(
        F.array_join(F.sort_array(F.collect_list(entry))["pair"], "  ").alias("line")
    )


def with_share(
    top_rows: DataFrame, all_rows: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Add ``share``: each top row's ``value_col`` as a fraction of its group's total in ``all_rows``."""
    totals = all_rows.groupBy(*by).agg(F.sum(value_col).alias("_total"))
    return (
        top_rows.join(totals, list(by))
        .withColumn("share", F.col(value_col) / F.col("_total"))
        .drop("_total")
    )
