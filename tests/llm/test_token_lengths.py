"""Tests comparing the token length histogram with lengths from encoding each document individually."""

import math
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedmill.llm import tokenizer
from feedmill.llm.token_lengths import (
    length_histogram,
    length_quantiles,
    token_count,
    truncated_totals,
)
from feedmill.llm.tokenizer import TokenCounter
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def plain_length():
    """Return a reference token counter that loads the default vocabulary's JSON file with an independent library."""
    encoder = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    return lambda text: len(encoder.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    edge_cases = [
        None,
        "",
        "<|endoftext|>",
        "é😀 it's\n\n  中文",
        prose(rng, 50_000),
        *["again"] * 45,
    ]
    return edge_cases + [prose(rng, rng.randint(1, 60)) for _ in range(250)]


@pytest.fixture(scope="module")
def lengths(texts, plain_length):
    return sorted(map(plain_length, texts))


@pytest.fixture(scope="module")
def histogram(spark, texts):
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "n_tokens", F.lit(-1)
    )
    return length_histogram(docs_df, TokenCounter(spark))


def test_suffix_sums_match_per_document_sums(histogram, lengths):
    def build_expected_row(length, count):
        longer = [doc_length for doc_length in lengths if doc_length > length]
        truncated_total = sum(min(doc_length, length) for doc_length in lengths)
        cdf = (len(lengths) - len(longer)) / len(lengths)
        return (
            length,
            count,
            min(longer, default=None),
            len(longer),
            sum(longer),
            truncated_total,
            cdf,
            300,
            sum(lengths),
        )

    assert collect_sorted_rows(histogram) == [
        build_expected_row(*entry) for entry in Counter(lengths).items()
    ]


def test_quantiles_are_exact(histogram, lengths):
    percents = [0, 1, 7, 10, 50, 99, 100]
    expected = [
        (percent / 100, lengths[max(math.ceil(percent * 300 / 100), 1) - 1])
        for percent in percents
    ]
    assert (
        collect_sorted_rows(
            length_quantiles(histogram, [percent / 100 for percent in percents])
        )
        == expected
    )


def test_truncated_totals_support_any_context_limit(spark, histogram, lengths):
    def build_expected_row(limit):
        retained_tokens = sum(min(length, limit) for length in lengths)
        return (
            limit,
            retained_tokens,
            sum(lengths) - retained_tokens,
            sum(length > limit for length in lengths),
        )

    limits = [*range(200), 2048, 10**10]
    assert collect_sorted_rows(truncated_totals(histogram, limits)) == [
        build_expected_row(limit) for limit in limits
    ]
    over_limit_df = length_histogram(
        documents(spark, [(1, "a b c"), (2, "a b c d")]), TokenCounter(spark)
    )
    assert collect_sorted_rows(truncated_totals(over_limit_df, [2])) == [(2, 4, 3, 2)]


def test_token_counts_are_exact_for_long_whitespace_runs(spark, plain_length):
    whitespace = "\n" * (tokenizer._LONG_WHITESPACE_CHARS + 1)
    counter = TokenCounter(spark)
    assert all(
        counter(text) == plain_length(text)
        for text in (f"a{whitespace}b", f"a{whitespace} b{whitespace}")
    )


def test_token_counts_are_exact_for_contractions_numbers_symbols_and_spaces(
    spark, plain_length
):
    rng = random.Random(4)
    counter = TokenCounter(spark)
    fragments = [
        "'",
        "'s",
        "'ll",
        "'S",
        "re",
        "the",
        "é",
        "中",
        "42",
        "²",
        "?!",
        "😀",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3_000)
    ]
    assert list(map(counter, texts)) == list(map(plain_length, texts))


def test_supports_hugging_face_and_sentencepiece_vocabularies(spark, plain_length):
    text = "Counting <|endoftext|> tokens </s> ünïcode"
    sp_processor = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    counters = (
        TokenCounter(spark, get_tokenizer_path(name))
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    counts_df = documents(spark, [(1, text)]).select(
        *(token_count("text", counter) for counter in counters)
    )
    assert tuple(counts_df.first()) == (
        plain_length(text),
        len(sp_processor.encode(text)),
    )
