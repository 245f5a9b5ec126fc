"""Test benchmark matching against a dynamic-programming edit distance reference. All items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmill.llm import decontamination
from feedmill.llm.decontamination import (
    find_best_match,
    drop_contaminated,
    with_benchmark_matches,
)
from feedmill.llm.hashing import hash_words
from feedmill.llm.pieces import MAX_SEGMENT_FREQUENCY, select_segments
from feedmill.llm.tables import CORPUS_TABLES
from tests.llm.corpus import documents, prose
from tests.support import make_df, collect_sorted_rows


def reference_closest_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_token in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_token in enumerate(pattern, 1):
            column.append(
                min(
                    previous[row] + 1,
                    column[-1] + 1,
                    previous[row - 1] + (pattern_token != text_token),
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_closest_match(pattern, text)


@pytest.mark.parametrize(
    "chars_per_block",
    [decontamination.CHARS_PER_BLOCK, 200],
    ids=["one block", "blocks"],
)
def test_finds_all_matches_within_max_edit_distance(
    spark, monkeypatch, chars_per_block
):
    monkeypatch.setattr(decontamination, "CHARS_PER_BLOCK", chars_per_block)
    rng = random.Random(10)

    def sample_words(min_count, max_count):
        return rng.choices("abcdef", k=rng.randint(min_count, max_count))

    items = [sample_words(5, 40) for _ in range(12)]
    texts = []
    for _ in range(150):
        passage = list(rng.choice(items))
        for _ in range(rng.randint(0, 10)):
            position = rng.randint(0, len(passage))
            passage[position : position + rng.randint(0, 1)] = sample_words(0, 1)
        texts.append(sample_words(0, 15) + passage + sample_words(0, 15))

    def reference_matches(text):
        closest = (
            (item_id, *reference_closest_match(item, text), len(item))
            for item_id, item in enumerate(items)
        )
        return [
            (item_id, distance, size, end)
            for item_id, distance, end, size in closest
            if distance <= size // 5
        ]

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_df(
        spark, CORPUS_TABLES["benchmark"], list(enumerate(map(" ".join, items)))
    )
    expected = list(enumerate(map(reference_matches, texts)))
    assert (
        collect_sorted_rows(
            with_benchmark_matches(docs_df, benchmark_df), "doc_id", "matches"
        )
        == expected
    )
    assert 10 < sum(not matches for _, matches in expected) < 140


def generate_questions(rng, count):
    """Generate benchmark items with random words between a shared prefix and suffix."""
    bodies = (
        [f"w{rng.randrange(3_000)}" for _ in range(rng.randint(14, 40))]
        for _ in range(count)
    )
    return [
        [*"which of the following is true of".split(), *words, "answer", "briefly"]
        for words in bodies
    ]


def test_segment_selection_avoids_shared_template_text():
    items = [hash_words(item) for item in generate_questions(random.Random(12), 2_000)]
    segment_counts = [len(item) // 5 + 1 for item in items]
    segments = np.sort(select_segments(items, segment_counts), order=["item", "offset"])
    previous, current = segments[:-1], segments[1:]

    assert np.bincount(segments["item"]).tolist() == segment_counts
    assert all(
        (previous["item"] < current["item"])
        | (previous["offset"] + previous["width"] <= current["offset"])
    )
    assert (
        np.unique(segments["hash"], return_counts=True)[1].max()
        <= MAX_SEGMENT_FREQUENCY
    )


def test_matches_templated_items_at_max_edit_distance(spark):
    rng = random.Random(13)
    # The last items consist entirely of shared text, so segment selection cannot avoid it.
    items = generate_questions(rng, 300) + [
        "name the longest river in the north".split()
    ] * (MAX_SEGMENT_FREQUENCY + 1)

    def apply_max_edits(item):
        edit_positions = rng.sample(range(len(item)), len(item) // 5)
        return " ".join(
            "other" if position in edit_positions else word
            for position, word in enumerate(item)
        )

    benchmark_df = make_df(
        spark, CORPUS_TABLES["benchmark"], list(enumerate(map(" ".join, items)))
    )
    matches_df = with_benchmark_matches(
        documents(spark, enumerate(map(apply_max_edits, items))), benchmark_df
    )
    expected = [
        [item_id for item_id, other in enumerate(items) if other == item]
        for item in items
    ]
    assert collect_sorted_rows(matches_df, "doc_id", "matches.item_id") == list(
        enumerate(expected)
    )


def test_drop_contaminated_normalizes_text_and_handles_edge_cases(spark):
    question = "Which river flows through the old town of Zürich?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "?!"),
        (4, "Yes"),
        (None, "天下大势分久必合"),
    ]
    clean_rows = [
        (None, None),
        (1, ""),
        *[(2, "Yes, a river flows through a town")] * 2,
    ]
    contaminated_rows = [
        (
            3,
            "WHICH river, flows\nthrough -- the old town of Zu\N{COMBINING DIAERESIS}rich",
        ),
        (
            4,
            f"{prose(random.Random(11), 200_000)} which river runs through the old town of Zürich",
        ),
        (5, "yes."),
        (6, "话说天下大势，分久必合。"),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows).withColumn(
        "matches", F.lit("mine")
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, CORPUS_TABLES["benchmark"], items)
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text", "matches") == [
        (*row, "mine") for row in clean_rows
    ]
    assert (
        drop_contaminated(
            docs_df, make_df(spark, CORPUS_TABLES["benchmark"], [])
        ).count()
        == 8
    )
