"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedmill import scratch
from feedmill.llm.identifiers import DIRECT_IDENTIFIERS, build_name_detector
from feedmill.llm.plans import personal_data
from feedmill.llm.sanitisation import (
    DisclosurePolicy,
    sanitise,
    compute_term_disclosures,
)
from tests.llm.corpus import documents, prose, write_corpus
from tests.support import get_final_plan, collect_sorted_rows, settings

MIN_CONTEXTS_POLICY = DisclosurePolicy(min_contexts=3)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = (
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detected_identifiers_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a@b.c", "_x", "@", ".", " ", "-", "+1 ", "(5)", "😀", "\n"]
    fragments += ["255.", "256.", "0007.", "1", "4111 1111 1111 1111"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "+4111111111111111",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+1.22.233.244@x.example",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)]
    result = collect_sorted_rows(
        personal_data(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )

    assert len(result) == len(texts) and all(
        sum(row[column_index] for row in result) > 5 for column_index in range(1, 5)
    )
    for (_, *counts, digest, serialised_spans, _), text in zip(result, texts):
        spans = reference_pii_spans(text)
        expected = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span
            for span in serialised_spans.split(",")
            if span and not span.startswith("term")
        ] == expected


@pytest.fixture(scope="module")
def letters(spark):
    """Return 100 documents, four of which share the same email address, name and street."""
    rng = random.Random(2)
    texts = [
        f"Ask the {word} Okonkwo of Quayside at ada@mail.example"
        for word in ("kind", "late", "wise", "shy")
    ]
    texts += ["A passage with the unheardof bob@mail.example, copied"] * 5
    texts += [
        "Okonkwo alone",
        *(
            f"the kind late wise shy quartz of ask at {prose(rng, 20)}"
            for _ in range(90)
        ),
    ]
    return documents(spark, enumerate(texts))


def test_revealing_terms_are_generalised_or_removed_where_the_entity_occurs(letters):
    sanitised_df = sanitise(letters, MIN_CONTEXTS_POLICY)
    result = collect_sorted_rows(sanitised_df, "doc_id", "text", "sanitised")
    assert result[0][2] == "Ask the kind [REMOVED] of qua* at [EMAIL]"
    assert result[4][2] == "A passage with the unheardof [EMAIL], copied"
    assert all(text == masked for _, text, masked in result[9:])
    assert not re.search("Python|Arrow|Pandas", get_final_plan(sanitised_df))


def test_disclosure_is_mutual_information_over_information_content(letters):
    disclosures = dict(
        collect_sorted_rows(
            compute_term_disclosures(letters, MIN_CONTEXTS_POLICY), "term", "disclosure"
        )
    )
    for term, doc_frequency in {
        "quayside": 4,
        "okonkwo": 5,
        "qua*": 94,
        "the": 99,
    }.items():
        assert disclosures[term] == pytest.approx(
            math.log(0.04 / (0.04 * doc_frequency / 100)) / -math.log(0.04)
        )


@pytest.mark.parametrize("near", [0, 40])
def test_redacts_name_at_any_distance_from_recurring_email(spark, near):
    bodies = [
        f"{'' if index < near else 'and so on ' * 50}about {index}, write to"
        for index in range(100)
    ]
    clean_texts = [f"Dear reader, {body} us" for body in bodies] * 9
    texts = [f"Dear Okonkwo, {body} ada@mail.example" for body in bodies] + clean_texts
    expected = [f"Dear [REMOVED], {body} [EMAIL]" for body in bodies] + clean_texts
    assert collect_sorted_rows(
        sanitise(documents(spark, enumerate(texts))), "doc_id", "sanitised"
    ) == list(enumerate(expected))


def test_disclosure_for_recurring_emails_uses_raw_document_counts(spark):
    rng, texts = random.Random(3), []
    for index in range(300):
        owner_ids = {index % 12, rng.randrange(12)} if index < 60 else set()
        words = [f"w{rng.randrange(400)}" for _ in range(6)] + [
            f"name{owner_id}" for owner_id in owner_ids if rng.random() < 0.7
        ]
        addresses = [
            f"{prefix}{owner_id}@mail.example"
            for owner_id in owner_ids
            for prefix in "ab"[: 1 + owner_id % 2]
        ]
        texts += [" ".join([*words, "." * 500, *addresses])] * rng.randint(1, 3)
    doc_ids_by_token = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for token in text.split():
            doc_ids_by_token[token].add(doc_id)

    def is_revealing(word, address):
        conditional_prob = len(
            doc_ids_by_token[word] & doc_ids_by_token[address]
        ) / len(doc_ids_by_token[word])
        return (
            1
            + math.log(conditional_prob)
            / math.log(len(texts) / len(doc_ids_by_token[address]))
            > 0.9
        )

    def find_revealing_offsets(text):
        words, addresses = text.split("." * 500)
        return [
            match.start()
            for match in re.finditer(r"\w+", words)
            if any(is_revealing(match[0], address) for address in addresses.split())
        ]

    term_offsets = F.filter("spans", lambda span: span["kind"] == "term")["start"]
    expected = list(enumerate(map(find_revealing_offsets, texts)))
    assert sum(len(offsets) for _, offsets in expected) > 100
    assert (
        collect_sorted_rows(
            sanitise(documents(spark, enumerate(texts))), "doc_id", term_offsets
        )
        == expected
    )


def test_handles_edge_case_rows_overlapping_spans_and_name_lists(spark):
    policy = DisclosurePolicy(
        [*DIRECT_IDENTIFIERS, build_name_detector("name", ["Zoë Q.", "zoë"])],
        min_contexts=3,
    )
    rows = [
        (None, None),
        (1, ""),
        *[(2, "at 10.0.0.1@x.example!")] * 2,
        (3, "ZOË Q. and Zoë, not Zoës"),
    ]
    result = sanitise(
        documents(spark, rows).withColumns({"spans": F.lit(1), "term": F.lit("mine")}),
        policy,
    )
    expected = [
        (None, None),
        (1, ""),
        *[(2, "at [EMAIL]!")] * 2,
        (3, "[NAME] and [NAME], not Zoës"),
    ]
    assert collect_sorted_rows(result, "doc_id", "sanitised", "term") == [
        (*row, "mine") for row in expected
    ]


def test_very_long_texts_are_fully_scanned(spark):
    prefixes = ["a" * 300_000, "1" * 300_000, "1 " * 150_000]
    texts = [f"{prefix}; x@y.example" for prefix in prefixes] + [
        "x@y" + ".z" * 100_000,
        "é 10.0.0.1 " * 5_000,
    ]
    expected = [f"{prefix}; [EMAIL]" for prefix in prefixes] + [
        "[EMAIL]",
        "é [IP] " * 5_000,
    ]
    result = collect_sorted_rows(
        sanitise(documents(spark, enumerate(texts)), MIN_CONTEXTS_POLICY),
        "doc_id",
        "sanitised",
    )
    assert [
        masked == expected_text for (_, masked), expected_text in zip(result, expected)
    ] == [True] * 5


def test_default_policy_redacts_rare_name_linked_to_single_email(spark):
    entry_ids = range(5_000)
    directory = "".join(
        f"Write to Name{entry_id} at n{entry_id}@mail.example. "
        for entry_id in entry_ids
    )
    texts = [
        f"{directory}{'.' * 100} So says NAME7.",
        *["Write to us at home, so says no example of the mail."] * 9,
    ]
    result = collect_sorted_rows(
        sanitise(documents(spark, enumerate(texts))), "doc_id", "sanitised"
    )
    assert result[1:] == list(enumerate(texts))[1:]
    between_entries = result[0][1].split("Write to [REMOVED] at [EMAIL]. ")
    assert between_entries == [""] * len(entry_ids) + [
        f"{'.' * 100} So says [REMOVED]."
    ]


def test_frequent_email_does_not_cause_join_explosion(spark):
    # Joining the 30,000 documents containing the address to all 30,000 terms that reveal it would not finish.
    text_expr = "if(id % 3 = 0, 'write to help@shop.example about ticket k' || id, 'write to us about a ticket')"
    result = sanitise(
        spark.range(90_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    text_counts_df = result.groupBy(
        F.regexp_replace("sanitised", r"k[0-9]*\*|\[REMOVED]", "?")
    ).count()
    assert collect_sorted_rows(text_counts_df) == [
        ("write to [EMAIL] about ticket ?", 30_000),
        ("write to us about a ticket", 60_000),
    ]


def test_texts_without_identifiers_are_not_shuffled_when_broadcast_is_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    docs_df = spark.range(100).selectExpr(
        "if(id = 0, 'write to Okonkwo, ada@mail.example', 'write to us') AS text"
    )
    with settings(spark, autoBroadcastJoinThreshold=-1):
        result = sanitise(docs_df, sanitised="text").select("text")
        plan_above_scan, remaining_plan = get_final_plan(result).split("Range (")
    assert (
        "Exchange" not in plan_above_scan
        and "Exchange hashpartitioning" in remaining_plan
    )
    assert collect_sorted_rows(result) == [
        ("write to [REMOVED], [EMAIL]",),
        *[("write to us",)] * 99,
    ]
