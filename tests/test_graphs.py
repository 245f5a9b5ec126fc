"""Tests for the graph algorithms, using brute-force references and worst-case graph shapes."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from feedmill.operators import graphs
from feedmill.operators.graphs import connected_components, find_forest_roots, pagerank
from feedmill.operators.social import cluster_hashtags
from tests.support import make_df, collect_sorted_rows


def test_finds_roots_of_deep_chain_and_wide_star(spark):
    chain = [(node, node - 1 if node else None) for node in range(700)]
    star = [(1000, None), *((node, 1000) for node in range(1001, 1500))]
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 1000, int(node > 1000)) for node, _ in star
    ]
    assert (
        collect_sorted_rows(
            find_forest_roots(make_df(spark, "id bigint, parent bigint", chain + star))
        )
        == expected
    )


def test_finds_connected_components_of_chains_in_any_node_order(spark):
    shuffled = random.Random(1).sample(range(100, 300), 200)
    edges = [
        *zip(range(59), range(1, 60)),
        *zip(shuffled, shuffled[1:]),
        (500, 500),
        (0, 1),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 300)
    ]
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


@pytest.mark.parametrize("links_per_slice", [graphs.LINKS_PER_SLICE, 1])
def test_pagerank_redistributes_dangling_node_scores(
    spark, links_per_slice, monkeypatch
):
    monkeypatch.setattr(graphs, "LINKS_PER_SLICE", links_per_slice)
    links_df = make_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(1, 2, 3), (1, 3, 1), (2, 3, 5)],
    )
    scores = [1 / 3] * 3
    for _ in range(3):
        contributions = [0, scores[0] * 3 / 4, scores[0] / 4 + scores[1]]
        scores = [
            0.05 + 0.85 * (contribution + scores[2] / 3)
            for contribution in contributions
        ]
    expected = [
        (node, pytest.approx(score), node - 1) for node, score in enumerate(scores, 1)
    ]
    assert collect_sorted_rows(pagerank(links_df, iterations=3)) == expected


def make_tagged_posts_df(spark, tagged_posts):
    rows = [
        {
            "arrival_no": arrival_no,
            "id": post_id,
            "entities": {"hashtags": [{"text": tag} for tag in tags]},
        }
        for arrival_no, (post_id, tags) in enumerate(tagged_posts)
    ]
    return make_df(spark, "posts", rows)


def test_hashtag_clusters_match_brute_force(spark):
    rng = random.Random(5)
    tag_names = [f"t{index}" for index in range(900)]
    weights = [1 / (rank + 10) for rank in range(900)]
    tags_per_post = [1, 2, 3, 3, 14]
    tagged_posts = [
        (
            rng.randint(0, 90),
            rng.choices(tag_names, weights, k=rng.choice(tags_per_post)),
        )
        for _ in range(150)
    ]
    tagged_posts += [
        (500, ["same", "post"]),
        (500, ["same", "post", "edited"]),
        (501, ["x", "y"]),
        (502, ["y", "x"]),
    ]

    post_ids_by_pair = defaultdict(set)
    for post_id, tags in tagged_posts:
        for pair in combinations(sorted(set(tags)), 2):
            post_ids_by_pair[pair].add(post_id)
    clusters = {tag: {tag} for _, tags in tagged_posts for tag in tags}
    for tag_a, tag_b in (
        pair for pair in post_ids_by_pair if len(post_ids_by_pair[pair]) > 1
    ):
        merged = clusters[tag_a] | clusters[tag_b]
        clusters.update(dict.fromkeys(merged, merged))

    expected = sorted(
        (tag, min(cluster), len(cluster)) for tag, cluster in clusters.items()
    )
    assert (
        collect_sorted_rows(cluster_hashtags(make_tagged_posts_df(spark, tagged_posts)))
        == expected
    )


def test_hashtag_clustering_avoids_pair_explosion_on_heavily_tagged_posts(spark):
    """Enumerating every tag pair in these two posts would produce 400 million rows."""
    tags = [f"t{index:05}" for index in range(20_001)]
    result = cluster_hashtags(
        make_tagged_posts_df(spark, [(1, tags[:-1]), (2, tags[1:])])
    )
    assert collect_sorted_rows(result.drop("hashtag").distinct()) == [
        ("t00000", 1),
        ("t00001", 19_999),
        ("t20000", 1),
    ]
