"""Tests that plans with no SQL equivalent match a brute-force reference or stay within their error bounds."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

from feedmill.plans import exchange, feed, learning, live_feed, orders, posts, words
from tests.support import (
    in_order,
    reference_top_words,
    reference_tokenize,
    collect_sorted_rows,
    read_table_rows,
)


def reassemble_records_by_connection(data_dir):
    chunks_by_connection = defaultdict(dict)
    for row in read_table_rows(data_dir, "feed_chunks"):
        chunks_by_connection[row["conn_id"]][row["seq"]] = row["chunk"]
    return {
        conn_id: b"".join(chunks[seq] for seq in sorted(chunks))
        .decode("utf-8", "replace")
        .split("\r\n")
        for conn_id, chunks in chunks_by_connection.items()
    }


def extract_post_text(record):
    try:
        post = json.loads(record)
    except ValueError:
        return None
    is_post = (
        isinstance(post, dict)
        and type(post.get("id")) is int
        and -(2**63) <= post["id"] < 2**63
    )
    return post["text"] if is_post and isinstance(post.get("text"), str) else None


def extract_hashtags(post):
    return [
        tag and tag["text"] and tag["text"].lower()
        for tag in (post["entities"] or {}).get("hashtags") or []
    ]


def within_sketch_error(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def split_at_last_day(rows):
    last_day = max((row["received_at"].date() for row in rows), default=None)
    return [
        [row for row in rows if (row["received_at"].date() == last_day) is is_last_day]
        for is_last_day in (False, True)
    ]


def test_framed_records_match_reference(spark, data_dir):
    expected = [
        (conn_id, record_no, record, record_no < len(records))
        for conn_id, records in reassemble_records_by_connection(data_dir).items()
        for record_no, record in enumerate(records, 1)
        if record.strip(" \t\r\n")
    ]
    assert collect_sorted_rows(feed.frame_feed_chunks(spark, data_dir)) == in_order(
        expected
    )


def test_trending_words_from_wire_match_reference(spark, data_dir):
    successful_conn_ids = {
        row["conn_id"]
        for row in read_table_rows(data_dir, "feed_connections")
        if row["status"] == 200
    }
    texts = [
        extract_post_text(record)
        for conn_id, records in reassemble_records_by_connection(data_dir).items()
        if conn_id in successful_conn_ids
        for record in records[:-1]
    ]
    assert collect_sorted_rows(
        live_feed.trending_words_from_wire(spark, data_dir)
    ) == reference_top_words(texts)


def test_frequent_words_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        word
        for post in read_table_rows(data_dir, "posts")
        for word in reference_tokenize(post["text"])
    )
    result = collect_sorted_rows(live_feed.approx_frequent_words(spark, data_dir))
    approx_counts = Counter({word: cnt for word, cnt, _ in result})
    assert len(approx_counts) == len(result) <= 500
    assert all(
        1 <= cnt <= exact_counts[word] and total == exact_counts.total()
        for word, cnt, total in result
    )
    assert all(
        cnt - approx_counts[word] <= exact_counts.total() / 500
        for word, cnt in exact_counts.items()
    )


def test_hashtag_reach_within_error_bounds(spark, data_dir):
    authors_by_tag = defaultdict(list)
    for post in read_table_rows(data_dir, "posts"):
        for tag in extract_hashtags(post):
            authors_by_tag[tag].append((post["user"] or {}).get("id"))
    authors_by_tag.pop(None, None)
    result = collect_sorted_rows(posts.approx_hashtag_reach(spark, data_dir))
    assert [(tag, uses) for tag, uses, _ in result] == sorted(
        (tag, len(ids)) for tag, ids in authors_by_tag.items()
    )
    assert all(
        within_sketch_error(estimate, len(set(authors_by_tag[tag]) - {None}))
        for tag, _, estimate in result
    )


def test_vocabulary_growth_within_error_bounds(spark, data_dir):
    tokens_by_day = defaultdict(list)
    for post in read_table_rows(data_dir, "posts"):
        tokens_by_day[post["received_at"].date()] += reference_tokenize(post["text"])
    result = collect_sorted_rows(words.approx_vocabulary_growth(spark, data_dir))
    vocabulary = set()
    assert [row[:2] for row in result] == sorted(
        (day, len(tokens)) for day, tokens in tokens_by_day.items() if tokens
    )
    for day, _, daily_distinct, cumulative_distinct in result:
        vocabulary.update(tokens_by_day[day])
        assert within_sketch_error(daily_distinct, len(set(tokens_by_day[day])))
        assert within_sketch_error(cumulative_distinct, len(vocabulary))


def test_delay_quantiles_within_error_bounds(spark, data_dir):
    orders_by_id = {
        row["order_id"]: row
        for row in read_table_rows(data_dir, "order_log")
        if row["execution_date"]
    }
    delays_by_type = defaultdict(list)
    for fill in read_table_rows(data_dir, "order_executions"):
        if fill["execution_date"] and (order := orders_by_id.get(fill["order_id"])):
            delay = fill["execution_date"] - order["execution_date"]
            delays_by_type[order["order_type"]].append(
                delay // timedelta(microseconds=1)
            )
    result = collect_sorted_rows(orders.approx_fill_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (order_type, len(delays)) for order_type, delays in delays_by_type.items()
    )
    for order_type, num_fills, *estimates in result:
        sorted_delays = sorted(delays_by_type[order_type])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.002) * num_fills)
            max_rank = math.ceil((quantile + 0.002) * num_fills) + 1
            assert (
                sorted_delays[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_delays[min(max_rank, num_fills) - 1]
            )


def test_generated_order_count_matches_request_count(spark, data_dir):
    num_requests = len(read_table_rows(data_dir, "order_requests"))
    generated_df = exchange.generate_test_orders(spark, data_dir)
    assert collect_sorted_rows(generated_df.dropna(), "seq", "order_id") == [
        (seq, -1) for seq in range(1, num_requests + 1)
    ]


def test_every_new_post_gets_a_candidate_hashtag(spark, data_dir):
    train_rows, test_rows = (
        [
            (post["arrival_no"], [*extract_hashtags(post), None][0])
            for post in split
            if post["retweeted_status"] is None
        ]
        for split in split_at_last_day(read_table_rows(data_dir, "posts"))
    )
    label_counts = Counter(label for _, label in train_rows if label is not None)
    candidates = sorted(label_counts, key=lambda label: (-label_counts[label], label))[
        :15
    ] or [None]
    result = collect_sorted_rows(learning.suggest_hashtags(spark, data_dir))
    assert [row[:2] for row in result] == sorted(test_rows)
    assert {row[2] for row in result} <= set(candidates)


def test_every_known_symbol_gets_a_forecast_for_every_hour(spark, data_dir):
    train_rows, test_rows = split_at_last_day(
        read_table_rows(data_dir, "order_requests")
    )
    hourly_counts = Counter(
        (row["symbol"], row["received_at"].hour) for row in test_rows
    )
    expected = [
        (
            symbol,
            test_rows[0]["received_at"].replace(
                hour=hour, minute=0, second=0, microsecond=0
            ),
            hourly_counts[symbol, hour],
        )
        for symbol in {row["symbol"] for row in train_rows} - {None}
        for hour in range(24)
    ]
    result = collect_sorted_rows(learning.forecast_order_volume(spark, data_dir))
    assert [row[:3] for row in result] == sorted(expected)
    assert all(0 <= row[3] < math.inf for row in result)


def test_topic_words_come_from_post_vocabulary(spark, data_dir):
    vocabulary = {
        word
        for post in read_table_rows(data_dir, "posts")
        for word in reference_tokenize(post["text"])
    }
    result = collect_sorted_rows(
        learning.discover_topics(spark, data_dir), "topic", "rank", "word"
    )
    expected = [(topic, rank) for topic in range(1, 26) for rank in range(1, 16)]
    assert [row[:2] for row in result] == (expected if vocabulary else [])
    assert {row[2] for row in result} <= vocabulary


def test_suggestions_exclude_already_tracked_terms(spark, data_dir):
    tracked = {
        (row["list_id"], (row["keyword"] or "").strip().lower())
        for row in read_table_rows(data_dir, "track_terms")
    }
    suggested = collect_sorted_rows(
        learning.suggest_track_terms(spark, data_dir), "list_id", "keyword"
    )
    assert bool(suggested) == any(keyword for _, keyword in tracked)
    assert len(set(suggested) - tracked) == len(suggested)
    assert max(Counter(list_id for list_id, _ in suggested).values(), default=0) <= 15
