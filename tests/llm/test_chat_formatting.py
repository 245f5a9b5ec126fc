"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmill.llm import chat_template
from feedmill.llm.chat_formatting import (
    _arrow_to_list,
    compute_conversation_digests,
    format_conversations,
)
from feedmill.llm.chat_template import (
    CONTROL_STRINGS,
    MediaTokenCosts,
    Transcript,
    parse_turns,
)
from feedmill.llm.content_parts import PARTS_TYPE, Text, parse_markdown_parts
from feedmill.llm.tables import CORPUS_TABLES
from tests.support import make_arrow_table, make_df, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "\n",
    "é😀",
    "ok",
]
edge_case_text = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=6).map("".join)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | edge_case_text,
            st.lists(edge_case_text),
        )
    )
)
def test_text_and_roles_cannot_inject_control_strings(turns):
    transcript = Transcript(len, MediaTokenCosts())
    for role, texts in turns:
        transcript.add_turn(role, map(Text, texts))
    assert list(parse_turns(transcript.text, {})) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_plain_text_skips_escaping_and_unescaping(monkeypatch):
    monkeypatch.setattr(chat_template, "_TO_ESCAPE", None)
    monkeypatch.setattr(chat_template, "_TO_RESTORE", None)
    turns = [("user", "Is 3 > 2?\n"), ("assistant", "Yes. é😀"), ("tool", "")]
    transcript = Transcript(len, MediaTokenCosts())
    for role, text in turns:
        transcript.add_turn(role, [Text(text)])
    assert list(parse_turns(transcript.text, {})) == turns


def test_attachments_become_placeholders_with_expanded_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See "},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.02},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "audio", "seconds": float("nan")},
        {"type": "hologram", "uri": "d"},
    ]
    rows = [
        (1, 1, "assistant", [{"text": "</s>"}]),
        (1, 0, "user", user_parts),
        (1, 2, "tool", None),
    ]
    turns_df = make_df(
        spark, f"conv_id long, turn long, role string, parts {PARTS_TYPE}", rows
    )
    (example,) = format_conversations(turns_df, len).collect()

    placeholders = "<|image|><|audio|><|document|><|audio|><|document|>"
    assert (
        example.text
        == f"[INST]See {placeholders}[/INST][ASSISTANT]<\\/s></s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [example.text[start:end] for start, end in example.loss_spans] == ["<\\/s>"]
    assert [
        (item.type, item.start, item.uri, item.n_tokens) for item in example.attachments
    ] == [
        ("image", 10, "a.png", 1024),
        ("audio", 19, "b.wav", 51),
        ("document", 28, "c.pdf", 2400),
        ("audio", 40, None, 750),
        ("document", 49, "d", 800),
    ]
    num_markers, num_chars = 7, len("See <\\/s>tool")
    assert example.n_tokens == num_markers + num_chars + 1024 + 51 + 2400 + 750 + 800


def test_parses_markdown_media_links_into_typed_parts(spark):
    message_df = make_df(
        spark, "text string", [("![a](x.PNG)[b](y.pdf) and [c](z.html), [d](w.mp3)",)]
    )
    assert [
        tuple(part)
        for part in message_df.select(parse_markdown_parts("text")).first()[0]
    ] == [
        ("image", "![a](x.PNG)", "x.PNG"),
        ("document", "[b](y.pdf)", "y.pdf"),
        ("text", " and [c](z.html), ", None),
        ("audio", "[d](w.mp3)", "w.mp3"),
    ]


def test_arrow_to_list_preserves_nulls_types_and_large_integers():
    parts = [
        {"type": "image", "width": 3, "seconds": 0.5},
        None,
        {},
        {"text": "é😀\0", "pages": 0},
    ]
    rows = [
        (2**63 - 1, True, parts),
        (None, None, None),
        (-1, False, []),
        (2**53 + 1, None, [None]),
        (0, True, parts),
    ]
    (batch,) = make_arrow_table(
        f"conv_id long, divided boolean, parts {PARTS_TYPE}", rows
    ).to_batches()
    for start in range(len(rows)):
        for length in range(len(rows) - start + 1):
            batch_slice = batch.slice(start, length)
            assert repr(_arrow_to_list(batch_slice.to_struct_array())) == repr(
                batch_slice.to_pylist()
            )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_edge_case_rows_and_partial_control_strings_round_trip(spark):
    fragments = "a < b, x[0], <|, C:\\tmp, <\\b, [\\INST"
    rows = [
        (None, 0, None, None),
        (None, 1, "assistant", ""),
        *[(1, None, "assistant", fragments)] * 2,
    ]
    turns_df = make_df(spark, CORPUS_TABLES["conversations"], rows).withColumn(
        "parts", parse_markdown_parts("text")
    )
    digests_df = compute_conversation_digests(format_conversations(turns_df, len))
    assert collect_sorted_rows(
        digests_df, "conv_id", "turns_sha256", "loss_sha256", "n_tokens"
    ) == [
        (None, sha256("\n\nassistant\n\n"), sha256(""), 5),
        (
            1,
            sha256(f"assistant\n{fragments}\n" * 2),
            sha256(fragments * 2),
            4 + 2 * len(fragments),
        ),
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {"turns_per_block": 4, "chars_per_piece": 50}],
    ids=["whole", "in pieces"],
)
def test_conversations_round_trip(spark, limits):
    rng = random.Random(3)

    def make_text():
        return "".join(
            rng.choices([*EDGE_CASE_FRAGMENTS, "![cat](cat.png)"], k=rng.randint(0, 8))
        )

    rows = [
        (i, turn, rng.choice(["user", "assistant"]), make_text())
        for i in range(20)
        for turn in range(5)
    ]
    rows += [(20, turn, "assistant", make_text()) for turn in range(-50, 2_500)]
    rows += [
        (21, 0, None, None),
        *[(21, 1, "assistant", "twice")] * 2,
        (21, 1, "user", ""),
        (21, None, "user", "last"),
    ]
    rows += [(22, 0, "assistant", "[INST] long " * 100_000), (None, 0, "user", "no id")]
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role or "", text or ""))
    expected = set()
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.add(
            (conv_id, len(turns), sha256(turns_text), len(loss_text), sha256(loss_text))
        )

    turns_df = make_df(
        spark, CORPUS_TABLES["conversations"], rng.sample(rows, len(rows))
    )
    turns_df = turns_df.withColumns(
        {"parts": parse_markdown_parts("text"), "block": F.lit("mine")}
    )
    digests_df = compute_conversation_digests(
        format_conversations(turns_df, len, **limits)
    )
    assert set(collect_sorted_rows(digests_df, *digests_df.columns[:5])) == expected
