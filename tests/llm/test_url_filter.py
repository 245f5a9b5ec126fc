"""Tests for the glob automaton against equivalent regexes, and for filter verdicts on synthetic URLs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from feedmill.llm.glob_automaton import GlobAutomaton
from feedmill.llm.plans import url_verdicts
from feedmill.llm.url_filter import ALLOW, BLOCK, GlobRule, SiteRule, apply_url_rules
from feedmill.llm.urls import canonical_url
from tests.llm.corpus import write_corpus
from tests.support import get_final_plan, make_df, collect_sorted_rows

GLOB_TO_REGEX = {"?": "[^/?]", "a*": "a[^/?]*", "b**": "b.*"} | {
    literal: literal for literal in [*"abé/", r"\*", r"\?"]
}


@pytest.mark.parametrize("count", [0, 1, 12, 400])
def test_automaton_agrees_with_sequential_regex_matching(count):
    rng = random.Random(count)
    patterns = [
        rng.choices(list(GLOB_TO_REGEX), k=rng.randint(0, 9)) for _ in range(count)
    ] + [["a"] * 150] * bool(count)
    texts = [
        "".join(rng.choices("aabbé/?*😀", k=rng.randint(0, 9))) for _ in range(3_000)
    ] + ["a" * 149, "a" * 150]
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, pattern))) for pattern in patterns
    ]
    expected = [
        next(
            (index for index, regex in enumerate(regexes) if regex.fullmatch(text)), -1
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(["".join(pattern) for pattern in patterns])
        .first_matches(texts)
        .tolist()
        == expected
    )


def test_normalises_urls_to_canonical_form():
    raw_url = "HTTPS://me@WWW.Example.com.:443/a/./b/../%7Ec//d%2f?q=%41#top"
    assert canonical_url(raw_url) == "www.example.com/a/~c/d%2F?q=A"
    assert [
        canonical_url(url) for url in ("x://h", "x://h/a/b/..", "x://h?q", "h/a")
    ] == ["h/", "h/a/", "h/?q", ""]


def test_applies_longest_site_rule_then_falls_back_to_glob_rules(spark, tmp_path):
    long_path = "/en/" + "x" * 20_000
    cases = {
        None: ("", "", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "http://A.Example.NET/en/1?u=http://b/#c": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            BLOCK,
        ),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        "http://example.com/a.net/?b.net/": ("example.com", "/a.net/", None, ALLOW),
        "http://casino-win.example.org/fr/": (
            "casino-win.example.org",
            "/fr/",
            "org/fr/",
            ALLOW,
        ),
        "http://m.casino-win.example.org/": (
            "m.casino-win.example.org",
            "/",
            None,
            BLOCK,
        ),
        "http://roads.example.org/ads.html": (
            "roads.example.org",
            "/ads.html",
            None,
            ALLOW,
        ),
        "http://example.net?x": ("example.net", "", None, BLOCK),
        "http://example.com:80/%64e/": ("example.com:80", "/%64e/", None, BLOCK),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
    }
    verdicts_df = url_verdicts(spark, write_corpus(tmp_path, pages=enumerate(cases)))
    assert collect_sorted_rows(verdicts_df, *verdicts_df.columns[:5]) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]
    assert not re.search("Exchange|html", get_final_plan(verdicts_df))


def test_handles_rule_ties_duplicate_rows_and_column_name_collisions(spark):
    urls_df = make_df(
        spark,
        "url string",
        [("x://a.b/",), ("x://a.b/",), ("x://c/file.exe",), ("x://c/",)],
    )
    site_rules = [SiteRule(ALLOW, "b"), SiteRule(BLOCK, "b")]
    urls_df = urls_df.withColumns({"rule": F.lit(1), "judgement": F.lit("mine")})
    verdicts_df = apply_url_rules(
        urls_df, site_rules, [GlobRule(BLOCK, "**.exe")], default="review"
    )
    expected = [(None, "review"), ("**.exe", BLOCK), ("b/", BLOCK), ("b/", BLOCK)]
    assert collect_sorted_rows(verdicts_df, "decided_by", "verdict", "judgement") == [
        (*row, "mine") for row in expected
    ]
