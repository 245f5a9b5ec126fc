"""Test text statistics against a pure Python reference and robust estimates against a NumPy reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.llm.quality_rules import apply_quality_rules
from feedmill.llm.robust_covariance import chi_square_quantile, with_robust_distance
from tests.llm.corpus import documents, junk, prose
from tests.support import make_df, in_order, collect_sorted_rows


def reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(12)
    fragments = [
        "a ",
        "b ",
        "A",
        "😀",
        "#",
        "<",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\N{NO-BREAK SPACE}",
    ]
    half_repeated = " ".join(["x"] * 25 + [f"w{i}" for i in range(25)])
    texts = [
        None,
        "",
        " \n \n",
        "a b",
        "a a a a",
        half_repeated,
        f"x {half_repeated}",
        prose(rng, 100_000),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(200)
    ]
    rows = [*enumerate(texts), (None, "a b c"), (5, half_repeated)]
    quality_df = apply_quality_rules(
        documents(spark, rows).withColumns({"group": F.lit("mine"), "words": F.lit(1)})
    )
    result = collect_sorted_rows(
        quality_df, *quality_df.columns[:6], "base_failed", "kept"
    )
    assert [row[:-1] for row in result] == in_order(
        (doc_id, *reference_statistics(text or "")) for doc_id, text in rows
    )
    assert {row[-2:] for row in result} <= {
        (True, False),
        (False, False),
        (False, True),
    }


def test_detects_outliers_within_language_and_source_groups(spark):
    rng = random.Random(13)

    def make_symbol_text():
        return prose(rng, 120).replace(" ", " | ")

    cases = [(prose(rng, rng.randint(60, 900)), "en", "news", True) for _ in range(70)]
    cases += [(junk(rng, 120), "en", "news", False) for _ in range(25)] + [
        (make_symbol_text(), "en", "news", False)
    ]
    cases += [(make_symbol_text(), "en", None, True) for _ in range(25)] + [
        (prose(rng, 120), "en", None, False)
    ]
    cases += [(prose(rng, 120), None, "copies", True)] * 30 + [
        (prose(rng, 120), None, "copies", True)
    ]
    cases += [
        (prose(rng, 120), "de", "lone", True),
        (make_symbol_text(), "fr", "lone", False),
    ]
    docs_df = documents(
        spark, [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)]
    )
    assert collect_sorted_rows(apply_quality_rules(docs_df), "doc_id", "kept") == [
        (i, case[3]) for i, case in enumerate(cases)
    ]


def test_detects_duplicate_line_outlier_missed_by_base_rules(spark):
    rng = random.Random(14)

    def make_text_with_menus(count):
        # Reorder the synthetic menu on each repetition, so its lines repeat but its word trigrams do not.
        entries = [
            f"menu{i * stride % 11}"
            for stride in range(1, count + 1)
            for i in range(11)
        ]
        return "\n".join([prose(rng, 120), *entries])

    texts = [make_text_with_menus(count) for count in (2, 5, *[0] * 40)]
    quality_df = apply_quality_rules(documents(spark, enumerate(texts)))
    expected = [
        (0, 11, False, True),
        (1, 44, False, False),
        *((doc_id, 0, False, True) for doc_id in range(2, 42)),
    ]
    assert (
        collect_sorted_rows(quality_df, "doc_id", "n_dup_lines", "base_failed", "kept")
        == expected
    )


def reference_robust_distances(points, support_fraction):
    """Return Mahalanobis distances from the best of 20 converged minimum covariance determinant random starts."""
    rng = np.random.default_rng(1)
    support_size = math.ceil(support_fraction * len(points))
    best = (math.inf, None)
    for _ in range(20):
        subset = rng.choice(len(points), 5, replace=False)
        previous = None
        while not np.array_equal(subset, previous):
            deviations = points - points[subset].mean(axis=0)
            covariance = np.cov(points[subset].T, bias=True)
            squared_distances = np.einsum(
                "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
            )
            subset, previous = (
                np.sort(np.argsort(squared_distances)[:support_size]),
                subset,
            )
        best = min(
            best,
            (np.linalg.det(covariance), np.sqrt(squared_distances)),
            key=lambda candidate: candidate[0],
        )
    return best[1]


def test_robust_distances_reflect_inlier_covariance(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal(
        [0, 0, 0], [[1, 0.95, 0], [0.95, 1, 0.1], [0, 0.1, 2]], 4_000
    )
    # These outliers look normal in each dimension and only violate the correlation structure.
    points = np.vstack([inliers, rng.normal([1.5, -1.5, 0], 0.2, (600, 3))])
    rows = [(i, 1, True, *point) for i, point in enumerate(points.tolist())]
    df = make_df(
        spark,
        "number long, group long, fitted boolean, x0 double, x1 double, x2 double",
        rows,
    )
    distances = np.array(
        collect_sorted_rows(
            with_robust_distance(df, [1e-6] * 3, 0.6, 20), "number", "distance"
        )
    )[:, 1]

    threshold = math.sqrt(chi_square_quantile(0.975, 3))
    assert threshold**2 == pytest.approx(9.3484, abs=1e-4)
    assert np.corrcoef(distances, reference_robust_distances(points, 0.6))[0, 1] > 0.999
    assert (
        np.all(distances[4_000:] > threshold)
        and 0.005 < np.mean(distances[:4_000] > threshold) < 0.03
    )
