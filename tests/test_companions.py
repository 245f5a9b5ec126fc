"""Tests for word co-occurrence: agreement with brute-force counts, and shuffle volume. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from feedmill.operators import trends
from tests.support import (
    make_df,
    reference_top_words,
    reference_tokenize,
    collect_sorted_rows,
)


def reference_cooccurrences(texts, num_top_words, k):
    word_sets = [set(reference_tokenize(text)) for text in texts]
    doc_counts = Counter(word for words in word_sets for word in words)
    rows = []
    for _, word, _ in reference_top_words(texts, num_top_words):
        pair_counts = Counter(
            other for words in word_sets if word in words for other in words - {word}
        )
        for rank, other in enumerate(
            sorted(pair_counts, key=lambda other: (-pair_counts[other], other))[:k], 1
        ):
            rows.append(
                (
                    word,
                    rank,
                    other,
                    pair_counts[other],
                    pair_counts[other]
                    * len(texts)
                    / (doc_counts[word] * doc_counts[other]),
                )
            )
    return sorted(rows)


def collect_cooccurrences(spark, texts, num_top_words, k):
    posts_df = make_df(spark, "id long, text string", [(7, text) for text in texts])
    return collect_sorted_rows(
        trends.find_cooccurring_words(posts_df, num_top_words, k)
    )


@pytest.mark.parametrize("groups", [1, 256])
def test_cooccurrences_match_brute_force(spark, monkeypatch, groups):
    monkeypatch.setattr(trends, "_WORD_GROUPS", groups)
    rng = random.Random(5)
    vocabulary = [f"w{index}" for index in range(400)]
    weights = [1 / rank for rank in range(1, 401)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 8)))
        for _ in range(600)
    ]
    texts += [
        None,
        "",
        "the and",
        "#tag wins,",
        *["W3 w3 viral w77"] * 150,
        "loner " * 40 + "friend",
        "hermit " * 40,
    ]
    assert collect_cooccurrences(spark, texts, 30, 4) == reference_cooccurrences(
        texts, 30, 4
    )


def test_rare_word_can_win_tie_with_top_word_at_rank_cutoff(spark):
    texts = ["xx yy", "xx aa", "xx", "yy"]
    assert collect_cooccurrences(spark, texts, 2, 1) == [
        ("xx", 1, "aa", 1, 4 / 3),
        ("yy", 1, "xx", 1, 4 / 6),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "the"]], ids=["no posts", "no words"])
def test_input_without_words_returns_no_cooccurrences(spark, texts):
    assert collect_cooccurrences(spark, texts, 5, 2) == []


def count_shuffled_rows(node):
    """Return the total shuffle records written by the exchanges in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(index))
        for index in range(node.children().size())
    )


def test_pairs_with_rare_words_are_not_shuffled(spark, monkeypatch, folder):
    shuffled_row_counts = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        writer._df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(writer._df._jdf.queryExecution().executedPlan())
        )
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    num_posts, num_top_words = 10_000, 20
    common_text = " ".join(f"common{index}" for index in range(num_top_words))
    posts_df = spark.range(num_posts, numPartitions=2).selectExpr(
        f"'{common_text} rare' || id AS text"
    )
    trends.find_cooccurring_words(posts_df, num_top_words, k=3).write.parquet(
        (folder / "result").path
    )
    assert num_posts < sum(shuffled_row_counts) < num_posts * num_top_words / 4
