"""Tests that the models recover known structure in synthetic data and beat naive baselines on a held-out day."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from feedmill.models.similar_words import train_word_vectors, suggest_terms
from feedmill.models.topics import fit_topics
from feedmill.plans.learning import forecast_order_volume, suggest_hashtags
from tests.support import (
    make_arrow_table,
    timestamp_at,
    make_df,
    reference_tokenize,
    collect_sorted_rows,
    read_table_rows,
)

TOPICS = ("sea", "sky", "town")


def generate_topic_text(rng, topic):
    """Generate synthetic post text that mixes words from one topic with filler words."""
    return " ".join(
        f"{prefix}{rng.randint(0, 11)}" for prefix in [topic] * 4 + ["filler"] * 6
    )


@pytest.fixture(scope="module")
def themed_texts():
    """Return texts for each topic, many duplicates of one viral post, and a few texts that yield no tokens."""
    rng = random.Random(4)
    return (
        [generate_topic_text(rng, topic) for topic in TOPICS * 300]
        + ["sea1 sky1 town1"] * 500
        + [None, "", "the"]
    )


@pytest.fixture(scope="module")
def themed_posts(spark, themed_texts):
    return make_df(spark, "text string", [(text,) for text in themed_texts])


@pytest.fixture(scope="module")
def learned(themed_posts):
    return train_word_vectors(themed_posts)


@pytest.fixture(scope="module")
def vectors(learned):
    return {word: dict(vector) for word, vector in learned.collect()}


@pytest.fixture(scope="module")
def suggestions(spark, learned):
    terms_df = make_df(
        spark,
        "track_terms",
        [(1, " SEA3 "), (2, "sky4 sky5"), (3, "unheard"), (4, None)],
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("feedmill.models.similar_words.WORDS_PER_TILE", 20)
        patch.setattr("feedmill.models.similar_words.SEEDS_PER_TILE", 2)
        return collect_sorted_rows(suggest_terms(learned, terms_df, k=8))


def stem(word):
    return word.rstrip("0123456789")


def test_topic_model_recovers_known_topics_and_classifies_unseen_posts(themed_posts):
    weights_by_topic = defaultdict(Counter)
    for topic, word, weight in collect_sorted_rows(
        fit_topics(themed_posts, topics=3, k=12), "topic", "word", "weight"
    ):
        weights_by_topic[topic][word] = weight
    assert sorted(
        sorted({*map(stem, weights)}) for weights in weights_by_topic.values()
    ) == [[true_topic] for true_topic in TOPICS]

    rng = random.Random(99)
    for true_topic in TOPICS * 20:
        post_words = generate_topic_text(rng, true_topic).split()
        best_topic_weights = max(
            weights_by_topic.values(),
            key=lambda weights: sum(weights[word] for word in post_words),
        )
        assert stem(min(best_topic_weights)) == true_topic


def get_shuffle_write_bytes(spark):
    """Return the cumulative shuffle bytes written by all tasks in the local session."""
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter("shuffleBytesWritten").getCount()


def test_topic_model_iterations_do_not_shuffle_per_document_data(spark):
    num_texts = 20_000
    num_topics = 25
    rng = random.Random(5)
    posts_df = make_df(
        spark,
        "text string",
        [(generate_topic_text(rng, rng.choice(TOPICS)),) for _ in range(num_texts)],
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert fit_topics(posts_df, num_topics, k=3, iterations=3).count() == 3 * num_topics
    doc_topic_matrix_bytes = 8 * num_texts * num_topics
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < doc_topic_matrix_bytes


def test_topics_are_independent_of_block_size_and_checkpoint_interval(
    themed_posts, monkeypatch
):
    def fit_and_collect():
        result_df = fit_topics(themed_posts, topics=3, k=100, iterations=3)
        return {
            row[:3]: row[3:]
            for row in collect_sorted_rows(
                result_df, "topic", "rank", "word", "topic_share", "weight"
            )
        }

    expected = fit_and_collect()
    assert len(expected) == 3 * 48 and sum(
        weight for _, weight in expected.values()
    ) == pytest.approx(3)
    monkeypatch.setattr("feedmill.models.topics.WORDS_PER_BLOCK", 1_000)
    monkeypatch.setattr("feedmill.models.topics.STEPS_BETWEEN_SAVES", 2)
    assert fit_and_collect() == {
        key: pytest.approx(values, rel=1e-9) for key, values in expected.items()
    }


def test_suggestions_match_each_lists_topic(suggestions):
    assert Counter((row[0], stem(row[2])) for row in suggestions) == {
        (1, "sea"): 8,
        (2, "sky"): 8,
    }


def reference_vectors(texts):
    cooccurrences = defaultdict(Counter)
    for words, num_copies in Counter(
        tuple(reference_tokenize(text)) for text in texts
    ).items():
        for position, word in enumerate(words):
            for context in words[max(position - 5, 0) : position + 6]:
                cooccurrences[word][context] += (1 + math.log(num_copies)) * (
                    context != word
                )
    total_weight = sum(observed.total() for observed in cooccurrences.values())
    vectors = {}
    for word, observed in cooccurrences.items():
        expected = {
            context: observed.total() * cooccurrences[context].total() / total_weight
            for context in observed
        }
        vectors[word] = +Counter(
            {
                context: (observed[context] - expected[context])
                / math.sqrt(expected[context] + 1)
                for context in observed
            }
        )
    return vectors


def reference_cosine_similarity(vector_a, vector_b):
    dot_product = sum(
        value * vector_b.get(dimension, 0) for dimension, value in vector_a.items()
    )
    return dot_product / math.hypot(*vector_a.values()) / math.hypot(*vector_b.values())


def test_projection_preserves_cosine_similarity_of_full_vectors(vectors, themed_texts):
    full_vectors = reference_vectors(themed_texts)
    assert full_vectors.keys() == vectors.keys()
    for word_a, word_b in combinations(full_vectors, 2):
        exact = reference_cosine_similarity(full_vectors[word_a], full_vectors[word_b])
        assert reference_cosine_similarity(
            vectors[word_a], vectors[word_b]
        ) == pytest.approx(exact, abs=0.15)


def test_suggestions_match_brute_force_search(suggestions, vectors):
    expected = []

    def cosine(word_a, word_b):
        return reference_cosine_similarity(vectors[word_a], vectors[word_b])

    for list_id, tracked in {1: {"sea3"}, 2: {"sky4", "sky5"}}.items():
        closest = {
            word: max((cosine(word, seed), seed) for seed in tracked)
            for word in vectors.keys() - tracked
        }
        for rank, word in enumerate(
            sorted(closest, key=closest.get, reverse=True)[:8], 1
        ):
            expected.append(
                (
                    list_id,
                    rank,
                    word,
                    pytest.approx(closest[word][0], abs=1e-6),
                    closest[word][1],
                )
            )
    assert suggestions == expected


def test_rare_words_in_large_vocabulary_form_a_topic_and_get_suggestions(spark):
    common_words = [f"common{i}" for i in range(25_000)]
    rare_words = [f"rare{i}" for i in range(6)]
    documents = [common_words[shift:] + common_words[:shift] for shift in range(5)]
    documents += [rare_words[shift:] + rare_words[:shift] for shift in range(3)]
    posts_df = make_df(
        spark, "text string", [(" ".join(words),) for words in documents]
    )
    assert collect_sorted_rows(
        fit_topics(posts_df, topics=2, k=6, iterations=3).filter("topic = 2"), "word"
    ) == list(zip(rare_words))
    suggestions_df = suggest_terms(
        train_word_vectors(posts_df), make_df(spark, "track_terms", [(1, "rare0")]), k=5
    )
    assert collect_sorted_rows(suggestions_df, "keyword") == list(zip(rare_words[1:]))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_hashtag_accuracy_is_at_least_twice_majority_class_baseline(
    spark, data_root, scale
):
    result = collect_sorted_rows(
        suggest_hashtags(spark, str(data_root / scale)), "label", "suggested"
    )
    majority_class_count = max(Counter(label for label, _ in result if label).values())
    assert (
        sum(label == suggested for label, suggested in result)
        >= 2 * majority_class_count
    )


@pytest.mark.parametrize(("scale", "allowed_share"), [("sf0.01", 1.0), ("sf0.1", 0.5)])
def test_forecast_beats_historical_mean_baseline(
    spark, data_root, scale, allowed_share
):
    result = collect_sorted_rows(forecast_order_volume(spark, str(data_root / scale)))
    train_rows = [
        row
        for row in read_table_rows(data_root / scale, "order_requests")
        if row["received_at"] < result[0][1]
    ]
    train_hours = 24 * len({row["received_at"].date() for row in train_rows})
    volume_by_symbol = Counter(row["symbol"] for row in train_rows)
    baseline_error = sum(
        (actual - volume_by_symbol[symbol] / train_hours) ** 2
        for symbol, _, actual, _ in result
    )
    assert (
        sum((actual - forecast) ** 2 for _, _, actual, forecast in result)
        < allowed_share * baseline_error
    )


def test_held_out_day_does_not_leak_into_predictions(spark, tmp_path):
    def make_post(arrival_no, day, text, tag):
        entities = {"hashtags": [{"text": tag}]}
        return {
            "arrival_no": arrival_no,
            "received_at": timestamp_at(day * 86_400),
            "text": text,
            "entities": entities,
        }

    posts = [
        make_post(1, 0, "rain", "Wet"),
        make_post(2, 0, "sun", "dry"),
        *(make_post(arrival_no, 1, "rain", "dry") for arrival_no in (3, 4, 5)),
    ]
    requests = [
        {"received_at": timestamp_at(hours * 3600), "symbol": "IBM"}
        for hours in (9, 9, 24 + 15)
    ]
    pq.write_table(make_arrow_table("posts", posts), tmp_path / "posts.parquet")
    pq.write_table(
        make_arrow_table("order_requests", requests),
        tmp_path / "order_requests.parquet",
    )

    assert collect_sorted_rows(suggest_hashtags(spark, str(tmp_path))) == [
        (arrival_no, "dry", "wet") for arrival_no in (3, 4, 5)
    ]
    forecast_df = forecast_order_volume(spark, str(tmp_path)).filter(
        "actual > 0 OR forecast > 0"
    )
    assert collect_sorted_rows(forecast_df) == [
        ("IBM", timestamp_at(33 * 3600), 0, 2.0),
        ("IBM", timestamp_at(39 * 3600), 1, 0.0),
    ]
