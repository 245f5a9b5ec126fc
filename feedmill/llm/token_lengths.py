"""Exact token totals, quantiles and truncation statistics, computed from one histogram of document lengths.

The corpus is tokenized once. A corpus of ``n`` tokens has fewer than ``sqrt(2 n) + 1`` distinct lengths, so the
histogram stays small, and all other statistics are derived from its suffix sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.aggregates import total
from feedmill.llm.columns import to_valid_text
from feedmill.llm.tasks import map_values
from feedmill.llm.tokenizer import TokenCounter
from feedmill.operators.running import running_min, running_sum, with_running_aggregates
from feedmill.scratch import materialize, materialize_with_metric


def token_count(text: Column | str, counter: TokenCounter) -> Column:
    """Return the number of tokens in the full text, or 0 for null."""
    return map_values(to_valid_text(text), counter, "long")


def length_histogram(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return one row per distinct token length (``n_tokens``) of ``text``, with these columns:

    - ``n_docs``: the number of documents of this length;
    - ``next_length``: the next greater length, or null;
    - ``longer_docs``, ``longer_tokens``: the number of longer documents and their total token count;
    - ``truncated_tokens``: the number of tokens remaining if every document is truncated to this length;
    - ``cumulative_share``: the fraction of documents of at most this length;
    - ``total_docs``, ``total_tokens``: corpus-wide totals.

    Null and empty texts have length 0, long texts are tokenized in full, and duplicate rows are each counted. No other
    column is read. Empty input yields no rows.
    """
    length, count = F.col("n_tokens"), F.col("n_docs")
    lengths = docs.select(token_count("text", counter).alias("n_tokens"))
    counts = lengths.groupBy(length).agg(F.count("*").alias("n_docs"))
    counts, (total_docs, total_tokens) = materialize_with_metric(
        counts, F.struct(total(count), total(length * count))
    )
    suffix_sums = {
        "next_length": running_min(length, inclusive=False),
        "longer_docs": running_sum(count, inclusive=False),
        "longer_tokens": running_sum(length * count, inclusive=False),
    }
    with_totals = with_running_aggregates(
        counts.withColumn("descending", -length), suffix_sums, order=["descending"]
    ).withColumns(
        {
            "total_docs": F.lit(total_docs).cast("long"),
            "total_tokens": F.lit(total_tokens).cast("long"),
        }
    )
    cumulative_share = (
        (F.col("total_docs") - F.col("longer_docs")) / F.col("total_docs")
    ).alias("cumulative_share")
    truncated_tokens = _kept_tokens_at_limit(length).alias("truncated_tokens")
    return materialize(
        with_totals.select(
            length,
            count,
            *suffix_sums,
            truncated_tokens,
            cumulative_share,
            "total_docs",
            "total_tokens",
        )
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the document length (``n_tokens``) at each quantile (``share``), using the nearest-rank method."""
    decimal_quantiles = F.array(
        *(F.lit(Decimal(str(quantile))) for quantile in quantiles)
    )
    cumulative_docs = F.col("total_docs") - F.col("longer_docs")

    def is_in_bin(quantile: Column) -> Column:
        rank = F.greatest(F.ceil(quantile * F.col("total_docs")), F.lit(1))
        return rank.between(cumulative_docs - F.col("n_docs") + 1, cumulative_docs)

    matched_bins = histogram.select(
        F.explode(F.filter(decimal_quantiles, is_in_bin)).alias("share"), "n_tokens"
    )
    return matched_bins.withColumn("share", F.col("share").cast("double"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``kept_tokens``, ``lost_tokens`` and the truncated document count (``cut_docs``) per ``context_limit``."""
    length = F.col("n_tokens")
    limit = F.col("context_limit")
    is_shortest = F.col("longer_docs") + F.col("n_docs") == F.col("total_docs")

    def is_in_bin(value: Column) -> Column:
        return (is_shortest | (value >= length)) & F.coalesce(
            value < F.col("next_length"), F.lit(True)
        )

    requested_limits = F.lit(list(limits)).cast("array<long>")
    matched_bins = histogram.withColumn(
        "context_limit", F.explode(F.filter(requested_limits, is_in_bin))
    )
    truncates_all = limit < length
    kept_tokens = F.when(truncates_all, limit * F.col("total_docs")).otherwise(
        _kept_tokens_at_limit(limit)
    )
    truncated_docs = F.when(truncates_all, F.col("total_docs")).otherwise(
        F.col("longer_docs")
    )
    lost_tokens = F.col("total_tokens") - kept_tokens
    return matched_bins.select(
        limit,
        kept_tokens.alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        truncated_docs.alias("cut_docs"),
    )


def _kept_tokens_at_limit(limit: Column) -> Column:
    """Return the token total after truncation. Valid for any limit from the row's length up to ``next_length``."""
    return F.col("total_tokens") - F.col("longer_tokens") + limit * F.col("longer_docs")
