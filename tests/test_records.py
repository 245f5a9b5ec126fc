"""Test framing and parsing of raw feed data. All records are synthetic, and many are intentionally corrupted."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from feedmill.operators import framing
from feedmill.operators.framing import frame_records
from feedmill.operators.records import classify_records, profile_fields, unnest_posts
from feedmill.schemas import post_schema
from feedmill.session import DUPLICATE_KEYS_SETTING
from feedmill.sources.tables import read_feed_files
from feedmill.stores.posts import PostArchive
from tests.support import MONDAY, make_df, collect_sorted_rows


def make_feed_records_df(spark, *payloads):
    return make_df(
        spark,
        "feed_records",
        [(i, 1, MONDAY, payload) for i, payload in enumerate(payloads)],
    )


def test_framing_is_independent_of_chunk_boundaries(spark):
    data = (
        "ab\r\né😀\r\r\n\r\n \t\r\nlone\nand\rends\r\n".encode()
        + b"\xff\xe2\x82\r\n\ntail\r"
    )
    splits = [[offset] for offset in range(len(data) + 1)] + [list(range(1, len(data)))]
    chunks = [
        (conn_id, seq * 10, MONDAY, data[start:end])
        for conn_id, offsets in enumerate(splits)
        for seq, (start, end) in enumerate(zip([0, *offsets], [*offsets, None]))
    ]
    records = [
        (1, "ab"),
        (2, "é😀\r"),
        (5, "lone\nand\rends"),
        (6, "\N{REPLACEMENT CHARACTER}" * 2),
        (7, "\ntail\r"),
    ]
    expected = [
        (conn_id, record_no, payload, record_no < 7)
        for conn_id in range(len(splits))
        for record_no, payload in records
    ]
    assert (
        collect_sorted_rows(
            frame_records(make_df(spark, "feed_chunks", chunks + chunks[::3]))
        )
        == expected
    )


def test_framing_handles_long_connection_with_single_byte_chunks(spark):
    data = b"".join(b"%d\r\n" % record_no for record_no in range(1, 1001))
    chunks = [
        (1, 2 * seq + is_empty, MONDAY, data[seq : seq + 1 - is_empty])
        for seq in range(len(data))
        for is_empty in (0, 1)
    ]
    framed_df = frame_records(make_df(spark, "feed_chunks", chunks))
    assert collect_sorted_rows(framed_df) == [
        (1, record_no, str(record_no), True) for record_no in range(1, 1001)
    ]


@pytest.mark.parametrize(
    ("block_bits", "stride"),
    [(framing.BLOCK_BITS, 1), (framing.BLOCK_BITS, 2**55), (2, 1)],
)
def test_blockwise_split_matches_splitting_concatenated_bytes(
    spark, block_bits, stride, monkeypatch
):
    monkeypatch.setattr(framing, "BLOCK_BITS", block_bits)
    rng, chunks, expected = random.Random(8), [], []
    for conn_id in range(60):
        parts = [
            bytes(rng.choices(b"\r\r\n\nx\xc3", k=rng.choice([0, 1, 1, 2, 9])))
            for _ in range(conn_id)
        ]
        chunks += [
            (conn_id, (seq - 20) * stride, MONDAY, part)
            for seq, part in enumerate(parts)
        ]
        *complete_records, tail = b"".join(parts).split(b"\r\n")
        expected += [(conn_id, record, True) for record in complete_records] + [
            (conn_id, tail, False)
        ] * any(parts)
    records_df = framing.split_on_delimiters(
        make_df(spark, "feed_chunks", chunks + chunks[::4])
    )
    assert collect_sorted_rows(records_df, "conn_id", "bytes", "terminated") == sorted(
        expected
    )


def test_read_feed_files_splits_only_on_crlf(spark, tmp_path):
    Path(tmp_path, "capture").write_bytes(b"one\ntwo\r\r\n\r\nbad\xff\r\n")
    payloads = collect_sorted_rows(read_feed_files(spark, str(tmp_path)), "payload")
    assert payloads == [("",), ("bad\N{REPLACEMENT CHARACTER}",), ("one\ntwo\r",)]


def parse_strict_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def reference_reject_reason(payload):
    if not (payload or "").strip(" \t\r\n"):
        return "blank"
    if (record := parse_strict_json_object(payload)) is None:
        return "malformed"
    post_id = record.get("id")
    text = record.get("text")
    id_matches_schema = post_id is None or (
        type(post_id) is int and -(2**63) <= post_id < 2**63
    )
    if not id_matches_schema or not isinstance(text, str | None):
        return "malformed"
    return "missing_field" if post_id is None or text is None else None


@pytest.fixture(scope="module")
def damaged_payloads():
    valid_json = r'{"a":[1,{"id":2,"text":"b"}],"id":-10,"u":{"k":null,"k":1.5e3},"text":"x\n\"y\"","z":[true]}'
    fuzz_tokens = [
        *"{}[],:\"\\' \t\n\f\0-+.0e/",
        "",
        "null",
        "NaN",
        "Infinity",
        '"id":7,',
        "/**/",
        "]}",
        '{"id":1}',
    ]
    rng = random.Random(3)
    payloads = [None, valid_json, "\N{ZERO WIDTH NO-BREAK SPACE}" + valid_json]
    payloads += [
        valid_json[start:end]
        for start in range(len(valid_json))
        for end in range(start, len(valid_json) + 1)
    ]
    suffixes = [
        ',{"__end__":true}]} garbage',
        ',{"end":true}]}',
        '],"items":[{"id":2,"text":"b"}',
        ',{}],"x":[0',
        "]}",
    ]
    payloads += [
        prefix + suffix
        for prefix in (valid_json, '{"delete":{"status":{"id":1}}}')
        for suffix in suffixes
    ]
    for _ in range(8_000):
        corrupted = valid_json
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(corrupted))
            corrupted = (
                corrupted[:offset]
                + rng.choice(fuzz_tokens)
                + corrupted[offset + rng.randint(0, 3) :]
            )
        payloads.append(corrupted)
    return payloads


def test_classify_records_matches_strict_parser(spark, damaged_payloads):
    classified = (
        classify_records(make_feed_records_df(spark, *damaged_payloads))
        .select("payload", "reason")
        .collect()
    )
    assert [
        row for row in classified if row.reason != reference_reject_reason(row.payload)
    ] == []


def test_profile_fields_matches_strict_parser(spark, damaged_payloads):
    json_type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    expected = Counter(
        (key, json_type_names.get(type(value), "number"))
        for payload in damaged_payloads
        for key, value in (parse_strict_json_object(payload) or {}).items()
    )
    actual = collect_sorted_rows(
        profile_fields(make_feed_records_df(spark, *damaged_payloads)),
        "field",
        "json_type",
        "records",
    )
    assert actual == sorted((*entry, count) for entry, count in expected.items())


def test_parsing_preserves_session_duplicate_keys_setting(spark):
    strict_session = spark.newSession()
    strict_session.conf.set(DUPLICATE_KEYS_SETTING, "false")
    classify_records(make_feed_records_df(strict_session, "{}"))
    assert strict_session.conf.get(DUPLICATE_KEYS_SETTING) == "false"


def test_post_schema_declares_every_field_at_every_depth():
    schema = StructType.fromDDL(post_schema(depth=1))
    nested_schema = schema["retweeted_status"].dataType
    assert (len(schema), len(schema["user"].dataType), len(nested_schema)) == (
        34,
        43,
        34,
    )
    assert nested_schema["quoted_status"].dataType.simpleString() == "string"


def test_type_mismatch_nulls_only_the_invalid_value(spark, folder):
    post = {
        "entities": {
            "hashtags": [7, {"text": "kept", "indices": "x"}],
            "urls": {"text": "decoy", "id": 5},
        },
        "user": {"id": 2**53 + 1, "followers_count": "many"},
        "geo": {"free": ["form"]},
        "retweeted_status": {"id": 2, "quoted_status": {"id": 3}},
        "undeclared": True,
        "id": 2**63 - 1,
        "text": "é\n😀",
    }
    archive = PostArchive(folder)
    archive.apply(make_feed_records_df(spark, json.dumps(post)), "first")
    row = archive.posts().first()
    assert (row.id, row.text, row.created_at, row.geo) == (
        2**63 - 1,
        "é\n😀",
        "",
        '{"free":["form"]}',
    )
    assert (row.user.id, row.user.followers_count, row.entities.hashtags[1].text) == (
        2**53 + 1,
        None,
        "kept",
    )
    assert (row.retweeted_status.id, row.retweeted_status.quoted_status) == (
        2,
        '{"id":3}',
    )


def test_reingesting_load_overwrites_only_its_rows(spark, folder):
    archive = PostArchive(folder, depth=0)
    archive.apply(make_feed_records_df(spark, '{"id":1,"text":"a"}', "cut {"), "monday")
    archive.apply(make_feed_records_df(spark, '{"id":2,"text":"b"}', ""), "tuesday")
    archive.apply(
        make_feed_records_df(spark, '{"id":1,"text":"a"}', '{"id":3,"text":"mended"}'),
        "monday",
    )
    assert collect_sorted_rows(archive.posts(), "id") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(archive.rejects(), "reason", "payload") == [
        ("blank", "")
    ]


def test_profile_fields_uses_last_value_of_duplicate_key(spark):
    profile_df = profile_fields(
        make_feed_records_df(
            spark, '{"a":1,"b":{"k":1,"k":2},"a":"2","A":null}', '{"a":"[1]","c":[]}'
        )
    )
    expected = [
        ("A", "null", 1),
        ("a", "string", 2),
        ("b", "object", 1),
        ("c", "array", 1),
    ]
    assert collect_sorted_rows(profile_df, "field", "json_type", "records") == expected


@pytest.mark.parametrize("depth", [0, 14])
def test_unnest_posts_has_no_depth_limit(spark, depth):
    post = {}
    for level in reversed(range(depth + 1)):
        post = {
            "id": level,
            "text": "t",
            "user": {"id": 100 + level, "status": post or None},
        }
    unnested_df = unnest_posts(make_feed_records_df(spark, json.dumps(post)), [])
    expected = [
        (".".join(["user.status"] * level), level, level, 100 + level, "t")
        for level in range(1, depth + 1)
    ]
    assert collect_sorted_rows(unnested_df) == expected


def test_unnest_posts_preserves_deeply_nested_json_types(spark):
    def make_nested_quote(post_id):
        return json.dumps(
            {
                "id": 1,
                "text": "t",
                "quoted_status": {"quoted_status": {"id": post_id, "text": post_id}},
            }
        )

    unnested_df = unnest_posts(
        make_feed_records_df(spark, *map(make_nested_quote, [7, 7.0, "7"])),
        ["arrival_no"],
    ).filter("depth = 2")
    assert collect_sorted_rows(unnested_df, "arrival_no", "id", "text") == [
        (0, 7, None),
        (1, None, None),
        (2, None, "7"),
    ]
