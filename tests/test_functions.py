"""Edge case tests for the column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedmill.functions import text, times
from feedmill.operators.words import count_words, count_words_per_row
from feedmill.plans.words import top_words
from tests.support import make_df, collect_sorted_rows


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", expression(F.col("value"))).collect())


def test_stop_words_have_no_duplicates():
    assert len(set(text.STOP_WORDS)) == len(text.STOP_WORDS) == 121


def test_default_rule_tokenizes_text(spark):
    expected = {
        "Spark spark SPARK": ["spark", "spark", "spark"],
        "RT @a: the #tag wins, today": ["today"],
        "a  b   c": ["b", "c"],
        "one\ntwo three\n four": ["four"],
        "café naïve plain": ["plain"],
        "top_10 2024 _": ["top_10", "2024", "_"],
        "Germany Spain USA Ukraine": ["spain", "ukraine"],
        "don't http://x.example ok": ["ok"],
        "300\N{KELVIN SIGN} last\n": [],
        "": [],
        None: None,
    }
    assert evaluate_expression(spark, text.DEFAULT_RULE.words, expected) == expected


@pytest.mark.parametrize("count", [count_words, count_words_per_row])
def test_word_rule_supports_unicode_pattern_and_custom_stop_words(spark, count):
    df = make_df(spark, "text string", [("Café the правда café 12 Und",)])
    counts_df = count(df, rule=text.WordRule(r"\p{L}+", ("und",)))
    assert collect_sorted_rows(counts_df) == [("café", 2), ("the", 1), ("правда", 1)]


def test_top_words_match_known_values_on_smallest_dataset(spark, data_root):
    ranked_words = collect_sorted_rows(top_words(spark, str(data_root / "sf0.001")))
    assert ranked_words[:3] == [(1, "der", 487), (2, "nd", 283), (3, "die", 249)]


def test_contains_term_requires_word_boundaries(spark):
    expected = {"#usa": True, "USA's": True, "éusa": True, "usage usa": True}
    expected |= {"usage": False, "usa_2": False, None: None}
    assert (
        evaluate_expression(
            spark, lambda value: text.contains_term(value, F.lit("USA")), expected
        )
        == expected
    )


def test_preview_counts_code_points(spark):
    expected = {"😀" * 25: "😀" * 20 + "...", " A\n": " A\n...", "": "...", None: None}
    assert evaluate_expression(spark, text.preview, expected) == expected


def test_creation_time(spark):
    expected = {
        "Mon Mar 04 10:00:00 +0000 2024": datetime(2024, 3, 4, 10),
        "Fri Mar 04 22:00:00 -0330 2024": datetime(2024, 3, 5, 1, 30),
        "Sun Mar 10 02:30:00 +0000 2024": datetime(2024, 3, 10, 2, 30),
        "Mon Jan 01 00:00:00 +0001 2024": datetime(2023, 12, 31, 23, 59),
        "Wed Feb 29 10:00:00 +0000 2023": None,
        "Mon Mar 04 24:00:00 +0000 2024": None,
        "Mon Mar 4 10:00:00 +0000 2024": None,
        "Mon Mar 04 10:00:00 UTC 2024": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, times.creation_time, expected) == expected


def test_epoch_micros_round_trip_across_timestamp_range(spark):
    timestamps = [
        datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ]

    def round_trip(value):
        return times.from_epoch_micros(times.epoch_micros(value))

    converted = evaluate_expression(
        spark, round_trip, [*timestamps, datetime.max], "timestamp_ntz"
    )
    assert all(before == after for before, after in converted.items())
