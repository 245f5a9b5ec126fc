"""Detect direct identifiers (PII) in text: email and IP addresses, payment cards, phone numbers and listed names."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.evaluation import let
from feedmill.llm.columns import find_all

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Detector:
    """Detector for one ``kind`` of identifier, defined by a Java regex ``pattern`` and a ``valid`` predicate.

    Matches that fail validation are dropped without trying a shorter match. ``clue`` is a cheap prefilter that skips
    the search for most texts; it must be true for every text that contains a match.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    clue: Callable[[Column], Column] = lambda text: F.lit(True)

    def occurs_in(self, text: Column) -> Column:
        """Return whether the text contains a valid match. This is cheaper than computing match offsets."""
        return self.clue(text) & F.exists(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), self.valid
        )

    def find(self, text: Column) -> Column:
        """Return the valid matches as structs of ``start``, ``end`` and ``value``, or null if there are none."""
        return F.when(self.clue(text), find_all(text, self.pattern, self.valid))


def build_name_detector(kind: str, names: Iterable[str]) -> Detector:
    """Build a case-insensitive detector that matches the given sensitive names as whole words or phrases."""
    longest_first = sorted(filter(None, names), key=len, reverse=True)
    alternation = "|".join(map(re.escape, longest_first)) or "(?!)"
    return Detector(
        kind, f"(?iu)(?<!{TERM_CHARACTER})(?:{alternation})(?!{TERM_CHARACTER})"
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = (F.ascii(F.substr(digits, -position, F.lit(1))) - ord("0")) * (
                2 - position % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


# The lookbehinds and possessive quantifiers do not affect which strings match. They keep matching linear-time and
# avoid stack overflows on very long runs of letters or digits.
EMAIL = Detector(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    clue=lambda text: text.contains("@"),
)
IP_ADDRESS = Detector(
    "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets, _has_digit
)
CARD = Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _has_digit)
PHONE = Detector(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
    clue=lambda text: text.contains("+"),
)
DIRECT_IDENTIFIERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
