"""Text quality classifier trained on trusted documents and an unlabelled corpus, with no negative examples.

Training uses every document. Spark bins the feature vectors into a grid and aggregates the mean and counts of each
non-empty cell, and the risk is minimised over those weighted points. The grid has at most
``GRID_LEVELS ** len(FEATURES)`` cells, regardless of corpus size.
"""

from __future__ import annotations

import math
import unicodedata
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.columns import to_valid_text
from feedmill.llm.pu_learning import LogisticModel, fit_positive_unlabelled
from feedmill.llm.tasks import map_values

# All features range from 0 to 1. Character ratios are small, so they get a square root transform.
FEATURES = (
    "capitals",
    "digits",
    "spaces",
    "punctuation",
    "symbols",
    "repeated_pairs",
    "repeated_lines",
    "length",
)
GRID_LEVELS = 6
MIN_SCORE = 0.3

# Standard sentence punctuation; other marks count as symbols.
_PUNCTUATION_CHARS = ".,;:?'\"()-–—‘’“”«»¿。、，"
_CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL, _LETTER = range(6)
# Added to the character count so that a single character does not dominate a very short text.
_SMOOTHING_CHARS = 20
# Features are summed as integer multiples of this value, which makes the model independent of row order.
_RESOLUTION = 1e-6


def train_quality_model(docs: DataFrame, trusted_df: DataFrame) -> LogisticModel:
    """Train a PU classifier, using the documents whose ``doc_id`` is in ``trusted_df`` as positives.

    The trusted documents should be a representative sample of the good ones. Duplicate, null and unknown ids in
    ``trusted_df`` have no effect. Every row of ``docs`` counts as unlabelled, including duplicates and rows with a null
    id. Extra columns are ignored. If no document is trusted, as with empty input, the model scores every text 0.5.
    """
    extract_features = _TextFeatureExtractor()
    features_df = docs.select(
        "doc_id",
        map_values(to_valid_text("text"), extract_features, "array<double>").alias(
            "features"
        ),
    )
    labelled_df = features_df.join(
        trusted_df.select("doc_id", F.lit(True).alias("trusted")).distinct(),
        "doc_id",
        "left",
    )
    feature_cols = [F.col("features")[axis] for axis in range(len(FEATURES))]
    cell_id = sum(
        F.floor(feature * GRID_LEVELS) * GRID_LEVELS**axis
        for axis, feature in enumerate(feature_cols)
    )
    cells_df = labelled_df.groupBy(cell_id.alias("cell")).agg(
        F.count("trusted").alias("positives"),
        F.count("*").alias("unlabelled"),
        *(
            F.sum(F.floor(feature / _RESOLUTION)).alias(name)
            for name, feature in zip(FEATURES, feature_cols)
        ),
    )
    table = cells_df.toArrow().sort_by("cell")
    positive_counts = table["positives"].to_numpy()
    unlabelled_counts = table["unlabelled"].to_numpy()
    means = np.column_stack(
        [table[name].to_numpy() * _RESOLUTION / unlabelled_counts for name in FEATURES]
    )
    return fit_positive_unlabelled(means, positive_counts, unlabelled_counts)


def quality_score(text: Column | str, model: LogisticModel) -> Column:
    """Return the probability that a text is high quality, based only on its full content. Null is scored as empty text."""
    extract_features = _TextFeatureExtractor()
    return map_values(
        to_valid_text(text),
        lambda value: float(model.probability(extract_features(value))),
        "double",
    )


def drop_low_quality(
    docs: DataFrame, trusted_df: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Train a model on ``docs`` and return the rows scoring at least ``min_score``, preserving all columns."""
    return docs.filter(
        quality_score("text", train_quality_model(docs, trusted_df)) >= min_score
    )


class _TextFeatureExtractor:
    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        class_counts = np.bincount(
            self._classes.take(code_points, mode="clip"), minlength=_LETTER + 1
        )[:_LETTER]
        words = text.split()
        lines = [line for line in text.split("\n") if line.strip()]
        num_bigrams = max(len(words) - 1, 0)
        dup_bigram_ratio = (num_bigrams - len(set(zip(words, words[1:])))) / (
            num_bigrams + 1
        )
        dup_line_ratio = (len(lines) - len(set(lines))) / (len(lines) + 1)
        scaled_length = math.tanh(math.log1p(len(words)) / 10)
        return np.append(
            np.sqrt(class_counts / (len(text) + _SMOOTHING_CHARS)),
            [dup_bigram_ratio, dup_line_ratio, scaled_length],
        )

    @cached_property
    def _classes(self) -> np.ndarray:
        """Character class lookup for the first three Unicode planes. Higher code points clip to the last entry, a symbol."""
        return np.fromiter(map(_character_class, map(chr, range(0x30000))), np.uint8)


def _character_class(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _PUNCTUATION_CHARS:
        return _PUNCTUATION
    category = unicodedata.category(character)
    return (
        _CAPITAL
        if category == "Lu"
        else {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)
    )
