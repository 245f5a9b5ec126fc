"""Word count operators for a ``text`` column.

Counts are partially aggregated before the shuffle, so a frequent word contributes only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.evaluation import let
from feedmill.functions.text import DEFAULT_RULE, WordRule
from feedmill.operators.running import running_sum, with_running_aggregates
from feedmill.scratch import materialize


def explode_words(
    rows: DataFrame, keep: Sequence[str] = (), rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per ``word`` occurrence, retaining the columns in ``keep``."""
    # Filter after the explode to stay in whole-stage codegen, which higher-order array functions do not support.
    tokens = rows.select(
        *keep, F.explode(rule.fitting_tokens(F.col("text"))).alias("word")
    )
    return tokens.withColumn("word", F.lower("word")).filter(
        ~rule.is_stop_word(F.col("word"))
    )


def count_words(
    rows: DataFrame, by: Sequence[str] = (), rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Count the occurrences (``cnt``) of each word per group. Streaming input produces running counts."""
    return (
        explode_words(rows, by, rule)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("cnt"))
    )


def add_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts per group and word."""
    return counts.groupBy(*by, "word").agg(F.sum("cnt").alias("cnt"))


def count_words_per_row(
    rows: DataFrame, keep: Sequence[str] = (), rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ``cnt`` of each distinct ``word`` within each input row, without a shuffle."""
    return rows.select(
        *keep,
        F.inline(let(F.sort_array(rule.words(F.col("text"))), _run_length_encode)),
    )


def _run_length_encode(words: Column) -> Column:
    """Run-length encode a sorted array as ``(word, cnt)`` structs."""
    run_ends = F.transform(
        words,
        lambda word, index: F.when(~word.eqNullSafe(F.get(words, index + 1)), index),
    )

    def encode_runs(end_indexes: Column) -> Column:
        def encode_run(end_index: Column, run_index: Column) -> Column:
            length = end_index - F.coalesce(
                F.get(end_indexes, run_index - 1), F.lit(-1)
            )
            return F.struct(
                F.get(words, end_index).alias("word"),
                length.cast("bigint").alias("cnt"),
            )

        return F.transform(end_indexes, encode_run)

    return let(F.filter(run_ends, lambda index: index.isNotNull()), encode_runs)


def deduplicate_and_weight_texts(
    rows: DataFrame, rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Deduplicate ``text`` by its word sequence and assign each a ``weight`` of ``1 + log(count)``."""
    grouped_texts = rows.groupBy(
        F.array_join(rule.words(F.col("text")), " ").alias("text")
    )
    return grouped_texts.agg((1 + F.log(F.count("*"))).alias("weight")).filter(
        F.col("text") != ""
    )


def compute_word_frequencies(
    rows: DataFrame, rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Return each word's total occurrences (``cnt``) and document frequency (``posts``)."""
    per_row_counts = count_words_per_row(rows, rule=rule)
    return per_row_counts.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.count("*").alias("posts")
    )


def build_count_history(
    rows: DataFrame, order: Sequence[str], rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Return each update to a word's running count: the row's increment (``added``) and the new total (``cnt``)."""
    increments = materialize(
        count_words_per_row(rows, order, rule).withColumnRenamed("cnt", "added")
    )
    return with_running_aggregates(
        increments, {"cnt": running_sum(F.col("added"))}, order=order, by=["word"]
    )


def count_token_outcomes(
    rows: DataFrame, by: Sequence[str], rule: WordRule = DEFAULT_RULE
) -> DataFrame:
    """Count ``tokens`` per group and outcome (``kept``, ``stop_word`` or ``non_word``), with their ``share``."""
    token = F.col("token")
    outcome = (
        F.when(~rule.fits(token), "non_word")
        .when(rule.is_stop_word(F.lower(token)), "stop_word")
        .otherwise("kept")
    )
    return (
        rows.select(*by, F.explode(F.split("text", " ")).alias("token"))
        .filter(token != "")
        .groupBy(*by, outcome.alias("outcome"))
        .agg(F.count("*").alias("tokens"))
        .withColumn(
            "share", F.col("tokens") / F.sum("tokens").over(Window.partitionBy(*by))
        )
    )
