"""Column expressions for tokenization, keyword matching, hashtag extraction and text previews."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 121 English, Spanish and Portuguese stop words excluded from leaderboards, in alphabetical order.
STOP_WORDS = tuple("""
    a about al all an and are as at be been but by can cmg com con cu da de del did do does e el en es
    essa eu faz for from germany get had has have having he i if in is it just la las last less lo loco
    los me mine more muito mulher must my new no not now o of on only or our out over para por pra q que
    r rt same se she should so sobre some su te than that the their then there they this to tu u un una
    up us usa vale was we were what when where who will with within without would x y you your
    """.split())

PREVIEW_LENGTH = 20


@dataclass(frozen=True)
class WordRule:
    """Tokenization rule that determines which space-separated tokens count as words.

    A token must fully match ``pattern``. Punctuation is not stripped, so ``wins,`` and ``#tag`` are
    rejected by default. Matching tokens are lowercased, and then ``stop_words`` are removed.
    The pattern is a Java regular expression that must not match a space.
    """

    pattern: str = r"\w+"
    stop_words: tuple[str, ...] = STOP_WORDS

    def fits(self, token: Column) -> Column:
        """Check whether the entire token matches the pattern."""
        return token.rlike(rf"\A(?:{self.pattern})\z")

    def is_stop_word(self, word: Column) -> Column:
        """Check whether a lowercased token is a stop word."""
        return word.isin(list(self.stop_words))

    def fitting_tokens(self, text: Column) -> Column:
        """Extract the tokens that match the pattern in a single pass, preserving case."""
        return F.regexp_extract_all(
            text, F.lit(rf"(?<![^ ])(?:{self.pattern})(?![^ ])"), 0
        )

    def words(self, text: Column) -> Column:
        """Extract words in order, including duplicates. Return null for null text."""
        lowercase_tokens = F.transform(
            self.fitting_tokens(text), lambda token: F.lower(token)
        )
        return F.filter(lowercase_tokens, lambda word: ~self.is_stop_word(word))


DEFAULT_RULE = WordRule()


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_term(text: Column, term: Column) -> Column:
    """Check for a literal, whole-word match of the term, ignoring ASCII case."""
    escaped_term = F.regexp_replace(term, r"(\p{Punct})", r"\\$1")
    return F.regexp_like(
        text, F.concat(F.lit(r"(?i)(?<!\w)"), escaped_term, F.lit(r"(?!\w)"))
    )


def hashtags(entities: Column) -> Column:
    """Extract lowercased, non-null hashtags from a parsed post's entities, including duplicates."""
    return F.transform(
        F.array_compact(entities["hashtags"]["text"]), lambda tag: F.lower(tag)
    )


def preview(text: Column, length: int = PREVIEW_LENGTH) -> Column:
    """Return the first ``length`` code points of the text, always followed by ``...``."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))


def is_blank(text: Column) -> Column:
    """Check whether a record is null or contains only spaces, tabs and line breaks, such as a keep-alive."""
    return text.isNull() | (F.btrim(text, F.lit(" \t\r\n")) == "")
