"""Keyword matching on posts, for a single short keyword list or for many subscriber lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.aggregates import total
from feedmill.functions.evaluation import evaluate_once
from feedmill.functions.text import ascii_lower, contains_term
from feedmill.scratch import materialize, materialize_with_metric

# Default keywords to track.
TRACKED_KEYWORDS = ("Germany", "Spain", "USA", "Ukraine")

# Matches a run of word characters, or any other single character except a space.
_TOKEN_PATTERN = r"\w+|[^\w ]"
_BYTES_PER_BROADCAST_ROW = 64


def mentions_any(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether the text mentions at least one of the keywords."""
    return reduce(
        or_, (_mentions_keyword(text, keyword) for keyword in keywords), F.lit(False)
    )


def track(posts: DataFrame, keywords: Sequence[str] = TRACKED_KEYWORDS) -> DataFrame:
    """Filter to posts that mention a keyword, adding an array of the matched ``keywords`` spelled as given."""
    text = F.col("text")
    matches = (
        F.when(_mentions_keyword(text, keyword), F.lit([keyword])).otherwise(F.array())
        for keyword in keywords
    )
    return posts.withColumn("keywords", evaluate_once(F.concat(*matches))).filter(
        F.size("keywords") > 0
    )


def _mentions_keyword(text: Column, keyword: str) -> Column:
    is_match = contains_term(text, F.lit(keyword))
    # A substring prefilter rejects most texts several times faster than the regex.
    return (
        F.lower(text).contains(keyword.lower()) & is_match
        if keyword.isascii()
        else is_match
    )


def normalize_track_terms(track_terms: DataFrame) -> DataFrame:
    """Trim, lowercase and deduplicate each list's keywords into ``term`` values, dropping empty ones."""
    terms = track_terms.select("list_id", ascii_lower(F.trim("keyword")).alias("term"))
    return terms.filter(F.col("term") != "").distinct()


def route_posts(
    posts: DataFrame, track_terms: DataFrame, broadcast_bytes: int = 64 << 20
) -> DataFrame:
    """Return one row per list and matching post, with the number of the list's ``terms`` that the post mentions.

    If a term matches, its longest token is also a complete token of the text. An equi-join on that
    token therefore finds every candidate without a cross join, and only terms that are not single
    words need to be verified against the full text.

    If the terms fit in ``broadcast_bytes``, they are broadcast to avoid shuffling the texts. Otherwise the
    tokens are shuffled, and only candidates that need verification are joined back to their text.
    """
    term = F.col("term")
    text = F.col("text")
    is_word = F.col("is_word")
    longest_token = F.array_max(
        F.transform(
            _pieces(term), lambda token: F.struct(F.length(token), token.alias("piece"))
        )
    )
    terms, estimated_bytes = materialize_with_metric(
        normalize_track_terms(track_terms).withColumns(
            {"piece": longest_token["piece"], "is_word": ~term.rlike(r"\W")}
        ),
        total(2 * F.octet_length(term) + _BYTES_PER_BROADCAST_ROW),
    )
    texts = posts.select(
        "arrival_no", "id", evaluate_once(ascii_lower(text)).alias("text")
    )
    tokens = texts.withColumn("piece", F.explode(F.array_distinct(_pieces(text))))
    is_match = text.contains(term) & contains_term(text, term)
    if estimated_bytes <= broadcast_bytes:
        matches = tokens.join(F.broadcast(terms), "piece").filter(is_word | is_match)
    else:
        candidates = materialize(tokens.drop("text").join(terms, "piece"))
        verified = (
            candidates.filter(~is_word)
            .join(texts, ["arrival_no", "id"])
            .filter(is_match)
        )
        matches = candidates.filter(is_word).unionByName(verified.drop("text"))
    return matches.groupBy("list_id", "arrival_no", "id").agg(
        F.count("*").alias("terms")
    )


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
