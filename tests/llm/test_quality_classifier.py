"""Tests for the quality classifier, trained with positive labels only and evaluated on held-out labels."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.llm.plans import quality_scores
from feedmill.llm.pu_learning import fit_positive_unlabelled
from feedmill.llm.quality_classifier import (
    drop_low_quality,
    quality_score,
    train_quality_model,
)
from feedmill.llm.tables import read_corpus_table
from tests.llm.corpus import documents, junk, prose, write_corpus
from tests.support import make_df, collect_sorted_rows

GOOD, BAD = 420, 180


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return [
        (prose if doc_id < GOOD else junk)(rng, rng.randint(30, 300))
        for doc_id in range(GOOD + BAD)
    ]


@pytest.fixture(scope="module")
def trusted(spark):
    return make_df(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id in [*range(0, GOOD, 3), 0, None, 10**6]],
    )


@pytest.fixture(scope="module")
def model(spark, texts, trusted):
    return train_quality_model(documents(spark, enumerate(texts)), trusted)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(5_000) < prior
    features = rng.normal(0.3, 0.04, (5_000, 3))
    features[~is_positive, 0] += rng.choice([-0.3, 0.3], (~is_positive).sum())
    pu_model = fit_positive_unlabelled(
        features, (is_positive & (rng.random(5_000) < 0.3)).astype(int), np.ones(5_000)
    )
    assert pu_model.prior == pytest.approx(prior, abs=0.03)
    assert np.mean((pu_model.probability(features) > 0.5) == is_positive) > 0.99


def test_scores_unseen_documents_on_full_text(spark, model):
    rng = random.Random(6)
    clean_prefix = prose(rng, 3_000)
    unseen = [(prose(rng, 100), True) for _ in range(30)] + [
        (junk(rng, 100), False) for _ in range(30)
    ]
    unseen += [(clean_prefix, True), (clean_prefix + " ###" * 200_000, False)]
    scored_df = make_df(spark, "text string, good boolean", unseen).select(
        "good", quality_score("text", model) >= 0.3
    )
    assert all(label == predicted for label, predicted in scored_df.collect())
    assert model.prior == pytest.approx(GOOD / (GOOD + BAD), abs=0.03)


def test_training_is_independent_of_row_order(spark, texts, trusted, model):
    shuffled_df = documents(spark, reversed(list(enumerate(texts)))).repartition(3)
    assert (
        train_quality_model(shuffled_df, trusted).weights.tolist()
        == model.weights.tolist()
    )


def test_filter_preserves_high_quality_rows_and_input_columns(spark, texts, trusted):
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    docs_df = documents(spark, rows).withColumns(
        {"trusted": F.lit(7), "features": F.lit(8)}
    )
    result = collect_sorted_rows(
        drop_low_quality(docs_df, trusted), "doc_id", "trusted", "features"
    )
    assert result == [(doc_id, 7, 8) for doc_id in [None, 0, 1, *range(1, GOOD)]]


def test_score_defaults_to_one_half_without_trusted_documents(spark, trusted):
    df = documents(spark, [(-1, None), (-2, ""), (-3, "words")])
    assert (
        collect_sorted_rows(
            df.select(
                quality_score("text", train_quality_model(df, trusted)).alias("s")
            )
        )
        == [(0.5,)] * 3
    )


def test_held_out_labels_do_not_affect_scores(spark, texts, tmp_path_factory):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    def compute_scores(flip):
        labels = [
            (doc_id, int((doc_id < GOOD) != (flip and is_held_out(doc_id))))
            for doc_id in range(len(texts))
        ]
        path = write_corpus(
            tmp_path_factory.mktemp("labels"),
            documents=enumerate([*texts, None, ""]),
            labels=labels,
        )
        return collect_sorted_rows(quality_scores(spark, path))

    result = compute_scores(flip=False)
    assert result == compute_scores(flip=True)
    assert all(
        held_out == is_held_out(doc_id) and pred == (score >= 0.3)
        for doc_id, held_out, score, pred in result
    )
    assert 0 <= result[-1][2] == result[-2][2] <= 1


def test_held_out_accuracy_on_stored_corpus(spark, data_root):
    path = str(data_root / "sf0.01")
    held_out_df = quality_scores(spark, path).filter("held_out")
    outcomes = collect_sorted_rows(
        held_out_df.join(read_corpus_table(spark, path, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    assert (1, 0) not in outcomes
    assert outcomes.count((0, 0)) >= 9 * outcomes.count((0, 1))
