"""Rejecting documents by fixed rules and as multivariate outliers among their peers, in built-in functions only."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.evaluation import let
from feedmill.llm.columns import WORD_PATTERN, to_valid_text
from feedmill.llm.robust_covariance import chi_square_quantile, with_robust_distance
from feedmill.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# The coordinates of a document. Logarithm and arcsine root make their spread about the same at every level.
# Beside each stands the least spread assumed for it: a difference that small means nothing, however alike the peers.
_FEATURE_SCALE_FLOORS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """The fixed rules, and how outliers are found among the documents that pass them.

    Peers are the documents that agree in the columns ``peers``. Their estimate rests on the share ``support`` of them,
    and a document is an outlier beyond the distance that would hold the share ``coverage`` of a normal distribution.
    With fewer than ``min_peers``, a document is compared with the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    peers: Sequence[str] = ("lang", "source")
    support: float = 0.6
    coverage: float = 0.999
    min_peers: int = 20


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each row ``doc_id``, the :data:`STATISTICS` of its ``text``, ``base_failed``, ``kept`` and ``distance``.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line, and ``n_repeat_words`` the words within
    runs of three that occur more than once. ``base_failed`` marks the documents that break a fixed rule; they have no
    distance and are not kept.

    A null text has no words. Null is a language or source like any other. Repeated rows count and are returned as
    often as they occur, ids are only passed on, and further columns are ignored. Texts of any length are measured
    whole. An empty table gives an empty result.
    """
    group = F.xxhash64(F.to_json(F.struct(*rules.peers))).alias("group")
    measured = _with_statistics(
        docs.select("doc_id", group, to_valid_text("text").alias("text"))
    )
    measured = materialize(
        measured.select(
            "doc_id", "group", *(F.col(name).cast("long") for name in STATISTICS)
        )
    )

    words = F.col("n_words")
    passes = (words >= max(rules.min_words, 1)) & (
        100 * F.col("n_repeat_words") <= rules.max_repeat_percent * words
    )
    coordinates = {
        f"x{axis}": F.when(passes, F.expr(formula))
        for axis, formula in enumerate(_FEATURE_SCALE_FLOORS)
    }
    points = measured.withColumns({"fitted": passes, **coordinates})
    judged = with_robust_distance(
        points, list(_FEATURE_SCALE_FLOORS.values()), rules.support, rules.min_peers
    )

    limit = math.sqrt(chi_square_quantile(rules.coverage, len(_FEATURE_SCALE_FLOORS)))
    kept = F.col("fitted") & (F.col("distance") <= limit)
    return judged.select(
        "doc_id",
        *STATISTICS,
        (~F.col("fitted")).alias("base_failed"),
        kept.alias("kept"),
        "distance",
    )


def _with_statistics(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    split = docs.withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
    count = F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    shifted = (
        F.slice(words, place + 1, count).alias(f"word{place}")
        for place in range(_NGRAM_SIZE)
    )
    starts = F.slice(F.sequence(F.lit(0), count), 1, count).alias("start")
    counted = split.withColumns(
        {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "windows": F.sort_array(F.arrays_zip(*shifted, starts)),
        }
    )
    return counted.withColumns(
        {
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(F.col("windows")),
        }
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """In sorted windows, a repeated one equals a neighbour."""

    def equal(one: Column, other: Column) -> Column:
        # Sorted neighbours mostly differ in the last word, so that is compared first.
        return (
            (one["word2"] == other["word2"])
            & (one["word1"] == other["word1"])
            & (one["word0"] == other["word0"])
        )

    def covered(starts: Column) -> Column:
        def fresh(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_NGRAM_SIZE))

        return F.aggregate(
            F.transform(starts, fresh), F.lit(0), lambda words, more: words + more
        )

    repeated = F.filter(
        windows,
        lambda it, i: equal(it, F.get(windows, i - 1))
        | equal(it, F.get(windows, i + 1)),
    )
    return let(F.sort_array(repeated["start"]), covered)
