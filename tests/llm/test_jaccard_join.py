"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmill.llm import jaccard_join, shingles
from feedmill.llm.divide_skip import InvertedIndex
from feedmill.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus import documents, generate_words
from tests.support import collect_sorted_rows

token_sets = st.sets(st.integers(0, 14), min_size=1)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(token_sets, st.integers(1, 8), st.booleans()), min_size=1, max_size=30
    ),
    token_sets,
)
def test_divide_skip_matches_brute_force_overlap_search(entries, query):
    sets, min_overlaps, is_candidate = zip(*entries)
    index = InvertedIndex([np.array(sorted(tokens)) for tokens in sets])
    overlaps = [
        (set_id, len(tokens & query))
        for set_id, tokens in enumerate(sets)
        if is_candidate[set_id]
    ]
    expected = [
        (set_id, overlap)
        for set_id, overlap in overlaps
        if overlap >= min_overlaps[set_id]
    ]
    assert (
        list(
            index.search(
                np.array(list(query)), np.array(min_overlaps), bytearray(is_candidate)
            )
        )
        == expected
    )


def reference_shingles(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


@pytest.fixture(scope="module")
def texts():
    """Generate edited copies on both sides of the threshold, a transitive chain, boilerplate, and edge cases."""
    rng = random.Random(7)
    corpus, boilerplate = [], generate_words(rng, 40)
    for cluster_size in [2] * 30 + [5] * 10 + [120]:
        original = generate_words(
            rng, rng.randint(20, 150)
        ) + boilerplate * rng.randint(0, 1)
        for _ in range(cluster_size):
            words = original[rng.randint(0, 8) :]
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice("xyz")
            corpus.append(" ".join(words))
    chain_words = generate_words(rng, 400)
    threshold_words = generate_words(rng, 8)
    corpus += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)
    ]
    corpus += [
        " ".join(threshold_words),
        " ".join(threshold_words[:7]),
        *[corpus[0]] * 20,
    ]
    corpus += [
        None,
        None,
        "",
        " \t",
        "One two",
        "one\x0bTWO\n",
        "one\N{NO-BREAK SPACE}two",
    ]
    corpus += ["É", "é", "la " * 9, "la " * 7]
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


@pytest.fixture(scope="module")
def links(texts):
    shingle_sets = sorted(
        (doc_id, reference_shingles(text)) for doc_id, text in texts.items()
    )
    similarities = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x & y
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.75
    }


@pytest.fixture
def tiny_shards(monkeypatch):
    """Lower the limits so a few hundred documents trigger the salting, sharding and fan-out of a large corpus."""
    monkeypatch.setattr(jaccard_join, "MIN_SHARD_TOKENS", 1)
    monkeypatch.setattr(jaccard_join, "MAX_SHARD_TOKENS", 600)
    monkeypatch.setattr(jaccard_join, "PARTY_TOKENS", 1_500)
    monkeypatch.setattr(shingles, "POSTINGS_PER_BUCKET", 2_000)
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", 4)


def test_connected_components_match_brute_force(spark, texts, links, tiny_shards):
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in links:
        low, high = sorted((component[a], component[b]))
        component = {
            doc_id: low if label == high else label
            for doc_id, label in component.items()
        }
    groups_df = find_near_duplicate_groups(documents(spark, texts.items()))
    expected = sorted(
        (doc_id, len(reference_shingles(text)), component[doc_id])
        for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_rows(groups_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_pairs_and_membership_cover_all_similarity_edges(
    spark, texts, links, tiny_shards
):
    pairs_df, members_df = find_similar_pairs(documents(spark, texts.items()))
    representative = dict(
        collect_sorted_rows(members_df, "doc_id", "representative_id")
    )
    assert {b for b, a in representative.items() if a != b} == {
        b for (_, b), jaccard in links.items() if jaccard == 1
    }
    assert all(a == b or links[a, b] == 1 for b, a in representative.items())
    expected = [
        (*pair, jaccard)
        for pair, jaccard in links.items()
        if set(pair) <= set(representative.values())
    ]
    assert collect_sorted_rows(pairs_df) == expected
    assert 0.75 in links.values()


def test_deduplication_keeps_one_row_per_group_on_edge_cases(spark):
    long_text = " ".join(generate_words(random.Random(8), 200_000))
    rows = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (2, "B"),
        (3, None),
        (4, None),
        (None, "b"),
        (None, "b"),
    ]
    rows += [
        (2**62, long_text),
        (2**62 + 1, long_text + " more"),
        (2**62 + 2, long_text[:500_000]),
    ]
    docs_df = documents(spark, rows).select(
        F.lit("mine").alias("size"), "*", F.lit(0).alias("component_id")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (None, "b"),
        (None, "b"),
        (1, "b"),
        (3, None),
        (4, None),
        *[(2**62 + n, long_text[0]) for n in (0, 2)],
    ]
    assert (
        collect_sorted_rows(
            deduplicated_df.select("doc_id", F.left("text", F.lit(1)).alias("first"))
        )
        == expected
    )
