"""Hashtag suggestions based on the text of a post."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.draws import element_at_index
from feedmill.functions.text import DEFAULT_RULE, WordRule
from feedmill.operators.ranking import LEADERBOARD_SIZE

# Words are hashed into this many features, which bounds the model size regardless of vocabulary size.
NUM_FEATURES = 1 << 16
_SMOOTHING = 0.1


def first_hashtag(entities: Column) -> Column:
    """Return the lowercased text of a post's first hashtag, or null if it has none."""
    return F.lower(F.get(entities["hashtags"]["text"], 0))


@dataclass(frozen=True)
class HashtagSuggester:
    """A naive Bayes classifier whose classes are the most frequent first hashtags in the training posts."""

    candidates: list[str]
    model: NaiveBayesModel | None
    rule: WordRule

    @classmethod
    def train(
        cls, posts: DataFrame, k: int = LEADERBOARD_SIZE, rule: WordRule = DEFAULT_RULE
    ) -> HashtagSuggester:
        """Train on the posts whose first hashtag is among the ``k`` most frequent."""
        tag = F.col("tag")
        labelled = posts.select(
            "text", first_hashtag(F.col("entities")).alias("tag")
        ).filter(tag.isNotNull())
        top_tags = (
            labelled.groupBy("tag").count().orderBy(F.desc("count"), "tag").take(k)
        )
        candidates = [row["tag"] for row in top_tags]
        if not candidates:
            return cls(candidates, None, rule)
        label = (F.array_position(F.lit(candidates), tag) - 1).cast("double")
        examples = _with_features(
            labelled.filter(tag.isin(candidates)).withColumn("label", label), rule
        )
        return cls(candidates, NaiveBayes(smoothing=_SMOOTHING).fit(examples), rule)

    def suggest(self, posts: DataFrame) -> DataFrame:
        """Add a ``suggested`` column with each post's most likely hashtag, or null if there are no candidates."""
        if self.model is None:
            return posts.withColumn("suggested", F.lit(None).cast("string"))
        predictions = self.model.transform(_with_features(posts, self.rule))
        return predictions.select(
            *posts.columns,
            element_at_index(self.candidates, F.col("prediction")).alias("suggested"),
        )


def _with_features(posts: DataFrame, rule: WordRule) -> DataFrame:
    """Add binary bag-of-words ``features``. Repeated words are ignored so that long posts do not dominate."""
    tokenized = posts.withColumn(
        "words", F.coalesce(rule.words(F.col("text")), F.array())
    )
    return HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="words", outputCol="features"
    ).transform(tokenized)
