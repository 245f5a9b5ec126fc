"""Test plans on small synthetic datasets against manually computed results."""

import json
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from feedmill.plans import exchange, feed, live_feed, orders, posts, telemetry, words
from tests.support import MONDAY, make_arrow_table, timestamp_at, collect_sorted_rows

HOUR, DAY, SECOND_US = 3_600, 86_400, 1_000_000


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, **tables):
        for name, rows in tables.items():
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return collect_sorted_rows(plan(spark, str(tmp_path)))

    return run_plan


def make_post(arrival_no, text=None, seconds=0, **fields):
    metadata = {
        "arrival_no": arrival_no,
        "feed_id": 1,
        "received_at": timestamp_at(seconds),
    }
    return {**metadata, "id": arrival_no, "text": text, **fields}


def make_feed_record(arrival_no, **fields):
    return arrival_no, 1, MONDAY, json.dumps({"id": arrival_no, "text": "", **fields})


def make_order(order_id, symbol="IBM", price="2.00", user_id=7, quantity=100):
    return (
        order_id,
        MONDAY,
        "LIMIT",
        quantity,
        price and Decimal(price),
        symbol,
        user_id,
    )


def test_ranked_vocabulary_coverage_includes_unranked_words_in_total(run):
    rare_words = " ".join(f"w{i:03}" for i in range(596))
    rows = [
        make_post(1, "bb AA aa the aa,"),
        make_post(2, "aa", id=1),
        make_post(3, rare_words),
        make_post(4),
    ]
    result = run(words.ranked_vocabulary, posts=rows)
    assert result[:2] == [(1, "aa", 3, 2, 3 / 600), (2, "bb", 1, 1, 4 / 600)]
    assert result[499:] == [(500, "w497", 1, 1, 502 / 600)]


def test_word_count_history_orders_by_arrival_across_feeds(run):
    result = run(
        words.word_count_history,
        posts=[
            make_post(9, "aa", feed_id=2),
            make_post(2, "aa bb AA", seconds=50),
            make_post(5),
        ],
    )
    assert result == [(2, "aa", 2, 2), (2, "bb", 1, 1), (9, "aa", 1, 3)]


def test_leaderboard_history_accumulates_counts_across_hours(run):
    rows = [
        make_post(1, "bb", HOUR - 1),
        make_post(2, "aa aa", HOUR),
        make_post(3, None, 3 * HOUR),
    ]
    result = run(words.leaderboard_history, posts=rows)
    later_rows = [
        (timestamp_at(hour * HOUR), *entry)
        for hour in (1, 3)
        for entry in [(1, "aa", 2), (2, "bb", 1)]
    ]
    assert result == [(MONDAY, 1, "bb", 1), *later_rows]


def test_top_words_by_language_treats_null_as_undetermined(run):
    rows = [
        make_post(1, "bb aa"),
        make_post(2, "cc cc", lang="und"),
        make_post(3, "aa", lang="EN"),
    ]
    result = run(words.top_words_by_language, posts=rows)
    assert result[0] == ("EN", 1, "aa", 1, 1.0)
    assert result[1:] == [
        ("und", 1, "cc", 2, 0.5),
        ("und", 2, "aa", 1, 0.25),
        ("und", 3, "bb", 1, 0.25),
    ]


def test_top_words_by_keyword_excludes_only_the_keyword_itself(run):
    texts = ["SPAIN spain ukraine aa", "#Spain, aa", "Spains bb", "_usa cc"]
    assert run(
        words.top_words_by_keyword,
        posts=[make_post(*entry) for entry in enumerate(texts)],
    ) == [
        ("Spain", 1, "aa", 2),
        ("Spain", 2, "ukraine", 1),
        ("Ukraine", 1, "spain", 2),
        ("Ukraine", 2, "aa", 1),
    ]


def test_top_words_by_authors_ignores_reposts_and_duplicates(run):
    author_a, author_b = {"id": 1}, {"id": 2}
    rows = [
        make_post(1, "aa aa bb", user=author_a),
        make_post(2, "aa", id=1, user=author_a),
        make_post(3, "aa", user=author_a),
    ]
    rows += [
        make_post(4, "bb", user=author_b),
        make_post(5, "aa", user=author_b, retweeted_status={"id": 1}),
        make_post(6, "aa"),
    ]
    assert run(words.top_words_by_authors, posts=rows) == [
        (1, "bb", 2, 2),
        (2, "aa", 1, 2),
    ]


def test_rising_words_compares_with_previous_calendar_day(run):
    rows = [
        make_post(1, "bb gone"),
        make_post(2, "bb bb bb aa", DAY),
        make_post(3, "bb", 3 * DAY),
    ]
    assert run(words.rising_words, posts=rows) == [
        (date(2024, 3, 5), 1, "bb", 3, 1, 2.0),
        (date(2024, 3, 5), 2, "aa", 1, 0, 2.0),
        (date(2024, 3, 7), 1, "bb", 1, 0, 2.0),
    ]


def test_word_companions_count_each_post_once(run):
    result = run(
        words.word_companions,
        posts=[
            make_post(1, "aa aa bb"),
            make_post(2, "aa"),
            make_post(3),
            make_post(4, "cc"),
        ],
    )
    assert result == [("aa", 1, "bb", 1, 2.0), ("bb", 1, "aa", 1, 2.0)]


def test_token_filter_report_classifies_every_token(run):
    result = run(
        words.token_filter_report,
        posts=[make_post(1, "THE  café a\tb x_1"), make_post(2, None, lang="en")],
    )
    assert result == [
        ("und", "kept", 1, 0.25),
        ("und", "non_word", 2, 0.5),
        ("und", "stop_word", 1, 0.25),
    ]


def test_idle_gaps_span_connections_and_ignore_error_bodies(run):
    attempts = [(1, 7, MONDAY, 200), (2, 7, MONDAY, 503), (3, 7, MONDAY, 200)]
    chunks = [
        (1, 0, timestamp_at(100), b"x"),
        (1, 1, timestamp_at(190), b""),
        (2, 0, timestamp_at(200), b"error"),
        (3, 0, timestamp_at(281), b"x"),
    ]
    result = run(
        feed.feed_idle_gaps, feed_connections=attempts, feed_chunks=chunks + chunks
    )
    assert result == [(7, timestamp_at(190), timestamp_at(281), 91 * SECOND_US)]


def test_outages_group_consecutive_failed_attempts(run):
    attempts = [
        (2, 7, timestamp_at(0), 420),
        (1, 7, timestamp_at(0), 503),
        (3, 7, timestamp_at(9), 200),
        (4, 7, timestamp_at(20), None),
        (5, 8, timestamp_at(30), 200),
    ]
    assert run(feed.feed_connection_outages, feed_connections=attempts) == [
        (7, 1, timestamp_at(0), 2, 420, timestamp_at(9), 9 * SECOND_US),
        (7, 4, timestamp_at(20), 1, None, None, None),
    ]


def test_reconnect_backoff_doubles_until_success(run):
    attempts = [
        (1, 7, timestamp_at(0), 503, timestamp_at(1)),
        (2, 7, timestamp_at(4), 503, timestamp_at(5)),
        (3, 7, timestamp_at(10), 200, timestamp_at(50)),
        (4, 7, timestamp_at(54), 200),
    ]
    assert run(
        feed.reconnect_backoff_audit,
        feed_connections=[*attempts, (5, 7, timestamp_at(60), 200)],
    ) == [
        (7, 2, 1, 3 * SECOND_US, 3 * SECOND_US, "on_time"),
        (7, 3, 2, 5 * SECOND_US, 6 * SECOND_US, "early"),
        (7, 4, 1, 4 * SECOND_US, 3 * SECOND_US, "late"),
    ]


def test_post_entities_preserves_positions_and_nulls(run):
    tags = [{"text": "Tag", "indices": [1, 5]}, {"indices": [9]}]
    entities = {"hashtags": tags, "user_mentions": [{"screen_name": "me"}]}
    rows = [
        make_post(1, entities=entities),
        make_post(2),
        make_post(3, entities={"urls": [{"url": "u"}]}),
    ]
    assert run(posts.post_entities, posts=rows) == [
        (1, "hashtag", 1, "Tag", 1, 5),
        (1, "hashtag", 2, None, 9, None),
        (1, "mention", 1, "me", None, None),
        (3, "url", 1, "u", None, None),
    ]


def test_routing_matches_whole_terms_with_ascii_only_case_folding(run):
    terms = [
        (1, " Rain "),
        (1, "RAIN"),
        (1, "new york"),
        (2, "c++"),
        (3, "É"),
        (3, ""),
        (3, None),
    ]
    rows = [
        make_post(1, "rain in New York!"),
        make_post(2, "rainy new  york é"),
        make_post(3, "C++ É", id=1),
        make_post(4),
    ]
    assert run(posts.route_posts_to_lists, posts=rows, track_terms=terms) == [
        (1, 1, 1, 2),
        (2, 3, 1, 1),
        (3, 3, 1, 1),
    ]


def test_late_posts_are_detected_per_feed(run):
    times = ["00:10:00 +0000", "99:00:00 +0000", "01:09:00 +0100", "00:10:00 +0000"]
    rows = [
        make_post(arrival_no, created_at=f"Mon Mar 04 {time} 2024")
        for arrival_no, time in enumerate(times)
    ]
    rows.append(make_post(9, feed_id=2, created_at="Mon Mar 04 00:00:00 +0000 2024"))
    assert run(posts.late_posts, posts=rows) == [(2, 1, timestamp_at(540), 60)]


def test_engagement_counts_each_reacting_post_once(run):
    rows = [
        make_post(1, quoted_status_id=1),
        make_post(
            2,
            None,
            30,
            quoted_status_id=1,
            in_reply_to_status_id=1,
            user={"id": 5, "followers_count": 10},
        ),
        make_post(
            3,
            None,
            10,
            retweeted_status={"id": 1},
            quoted_status_id=99,
            user={"id": 5, "followers_count": 40},
        ),
        make_post(
            4, None, 20, in_reply_to_status_id=1, user={"followers_count": 1_000}
        ),
        make_post(5, None, 40, in_reply_to_status_id=1, user={"id": 6}),
        make_post(6, None, 50, id=2, in_reply_to_status_id=98),
    ]
    assert run(posts.post_engagement, posts=rows) == [
        (1, True, 1, 1, 3, 2, 40, timestamp_at(10), timestamp_at(20), timestamp_at(40)),
        (
            99,
            False,
            0,
            1,
            0,
            1,
            40,
            timestamp_at(10),
            timestamp_at(10),
            timestamp_at(10),
        ),
    ]


def test_density_map_prefers_valid_coordinates_to_bounding_boxes(run):
    place = {
        "bounding_box": {
            "coordinates": [[[-2, 10], [0, 95], "bad", [1, 11.5]], None, 7]
        }
    }
    records = [
        make_feed_record(1, coordinates={"coordinates": [-0.5, 10]}, user={"id": 1}),
        make_feed_record(
            2, coordinates={"coordinates": ["3", 4]}, place=place, user={"id": 1}
        ),
        make_feed_record(
            3, coordinates={"coordinates": [3, 4, 5]}, place=place, user={"id": "2"}
        ),
        make_feed_record(
            4, coordinates={"coordinates": [179.999999999, -90]}, place=place
        ),
        make_feed_record(5, coordinates={"coordinates": [181, 0]}),
        make_feed_record(6, id=5, place=place),
    ]
    result = run(feed.post_density_map, feed_records=records)
    assert result == [
        (MONDAY.date(), -1, 10, 3, 1, 1),
        (MONDAY.date(), 180, -90, 1, 1, 0),
    ]


def test_trending_hashtags_excludes_filtered_tokens_and_quoted_posts(run):
    entities = {
        "hashtags": [
            {"text": tag}
            for tag in ("Rain", "rain", "the", "café", "", 7, None, "b b", "aa")
        ]
    }
    records = [
        make_feed_record(1, entities=entities, quoted_status={"entities": entities})
    ]
    records.append(make_feed_record(2, text=None, entities=entities))
    assert run(live_feed.trending_hashtags_from_files, feed_records=records) == [
        (1, "rain", 2),
        (2, "aa", 1),
    ]


def test_gateway_orders_are_assigned_ids_in_arrival_order(run):
    def make_message(arrival_no, message_type="order", **fields):
        body = {
            "orderType": 0,
            "executionPrice": 1.005,
            "symbol": "IBM",
            "userId": 7,
            "quantity": 5,
            **fields,
        }
        return arrival_no, timestamp_at(arrival_no), message_type, json.dumps(body)

    messages = [
        make_message(9, quantity=2),
        make_message(1, orderId=55),
        make_message(2, "ping"),
        make_message(3, userId="7"),
    ]
    assert run(exchange.process_gateway_orders, gateway_messages=messages) == [
        (1, timestamp_at(1), "MARKET", 5, Decimal("1.01"), "IBM", 7, None, 3, 0),
        (2, timestamp_at(9), "MARKET", 2, Decimal("1.01"), "IBM", 7, None, 0, 0),
    ]


def test_fill_count_includes_zero_quantity_fills(run):
    order_specs = [("STOP", 3), ("STOP", 3), ("STOP", None), ("stop", 300)]
    requests = [
        {"arrival_no": i, "order_type": order_type, "quantity": quantity}
        for i, (order_type, quantity) in enumerate(order_specs)
    ]
    assert run(exchange.process_orders_fill_count, order_requests=requests) == [
        (3, 3, 6)
    ]


def test_resent_orders_match_on_all_order_fields_except_id(run):
    def make_request(arrival_no, seconds, symbol="IBM", price="1.001"):
        return (
            arrival_no,
            timestamp_at(seconds),
            arrival_no,
            None,
            None,
            Decimal(price),
            symbol,
        )

    requests = [
        make_request(1, 5),
        make_request(2, 9),
        make_request(3, 4),
        make_request(4, 9, "ibm"),
        make_request(5, 9, price="1.002"),
    ]
    assert run(orders.resent_orders, order_requests=requests) == [
        (2, 1, 2, 4 * SECOND_US),
        (3, 1, 3, -SECOND_US),
    ]


def test_fill_status_sorts_quantities_by_execution_id(run):
    fills = [
        (3, 1, timestamp_at(1), 20),
        (1, 1, timestamp_at(5), 90),
        (2, 1, None, None),
        (4, 9, timestamp_at(1), 5),
    ]
    result = run(
        orders.order_fill_status,
        order_log=[make_order(1), make_order(2, quantity=None)],
        order_executions=fills,
    )
    assert result == [
        (1, 100, 3, [90, 20], 110, -10, timestamp_at(5)),
        (2, None, 0, [], 0, None, None),
    ]


def test_id_gaps_start_at_one_and_end_at_max_id(run):
    fills = [
        (execution_id, order_id)
        for execution_id, order_id in enumerate([0, 3, 5, 5, 10**12 + 1])
    ]
    result = run(
        orders.order_id_gaps,
        order_log=[make_order(-5), make_order(3), make_order(4), make_order(10**12)],
        order_executions=fills,
    )
    assert result == [(1, 2, 2, 0), (5, 10**12 - 1, 10**12 - 5, 2)]


def test_daily_totals_distinguish_null_groups_from_subtotals(run):
    fills = [
        (1, 1, timestamp_at(0), 10),
        (2, 1, timestamp_at(5), -3),
        (3, 9, timestamp_at(5), 4),
        (4, 1, None, None),
    ]
    assert run(
        orders.daily_trade_totals,
        order_log=[make_order(1, price="1.25")],
        order_executions=fills,
    ) == [
        ("all", None, None, 4, 11, Decimal("8.75")),
        ("day", None, None, 1, 0, 0),
        ("day", MONDAY.date(), None, 3, 11, Decimal("8.75")),
        ("symbol", None, "IBM", 1, 0, 0),
        ("symbol", MONDAY.date(), None, 1, 4, 0),
        ("symbol", MONDAY.date(), "IBM", 2, 7, Decimal("8.75")),
    ]


def test_hourly_bars_select_open_and_close_by_time_then_id(run):
    order_log = [
        make_order(1, price="2.00"),
        make_order(2, price="8.00"),
        make_order(3, price="1.00"),
        make_order(4, price=None),
    ]
    fills = [
        (9, 1, timestamp_at(0), 2),
        (1, 3, timestamp_at(7), 4),
        (2, 2, timestamp_at(7), 2),
        (3, 3, timestamp_at(9), 0),
        (4, 4, timestamp_at(9), 5),
        (5, 1, None, 5),
    ]
    result = run(orders.symbol_hourly_bars, order_log=order_log, order_executions=fills)
    assert result == [("IBM", MONDAY, 2, 8, 1, 8, 3, 8, 3.0)]


def test_top_traders_count_only_positive_fills(run):
    order_log = [
        make_order(1, user_id=8),
        make_order(2),
        make_order(3),
        make_order(4),
        make_order(5, user_id=None),
    ]
    fill_specs = [(1, 3), (1, 3), (2, 2), (3, 4), (4, -9), (5, 9)]
    fills = [
        (execution_id, order_id, None, quantity)
        for execution_id, (order_id, quantity) in enumerate(fill_specs)
    ]
    result = run(
        orders.top_traders_by_symbol, order_log=order_log, order_executions=fills
    )
    assert result == [("IBM", 1, 7, 6, 2, 0.5), ("IBM", 2, 8, 6, 1, 0.5)]


def test_user_running_quantity_sorts_null_timestamps_last(run):
    fills = [
        (1, 1, None, -2),
        (2, 2, timestamp_at(9), None),
        (3, 1, timestamp_at(1), 5),
        (4, 3, timestamp_at(1), 5),
    ]
    order_log = [make_order(1), make_order(2, "YAH"), make_order(3, user_id=None)]
    result = run(
        orders.user_running_quantity, order_log=order_log, order_executions=fills
    )
    assert result == [(1, 7, 3, -2, 3), (2, 7, 2, None, 5), (3, 7, 1, 5, 5)]


def test_even_sum_avoids_int32_overflow(run):
    requests = [
        {"quantity": value} for value in (2**31 - 2, 2**31 - 2, 0, -4, -3, None)
    ]
    assert run(telemetry.even_sum, order_requests=requests) == [
        ("quantities", 4, 2**32 - 8),
        ("range", 50, 2550),
    ]


def test_heartbeats_restart_after_inactivity_gap(run):
    samples = [(1, 7, None), (1, 7, None), (1, 90_007, 0.5), (1, 180_008, 0.5)]
    heartbeats = [
        ("heartbeat", 1, time, None) for time in (*range(7, 90_008, 5_000), 180_008)
    ]
    result = run(telemetry.samples_with_heartbeats, sensor_samples=samples)
    assert result == heartbeats + [("sample", *row) for row in samples]


def test_latest_status_breaks_timestamp_ties_by_max_value(run):
    statuses = [
        (1, 5, "z"),
        (1, 5, "é"),
        (1, 6, None),
        (1, 10, "later"),
        (2, 0, "other"),
    ]
    samples = [(1, 4, 0.5), (1, 5, None), (1, 9, 0.5), (1, 9, 0.5)]
    result = run(
        telemetry.samples_with_latest_status,
        sensor_samples=samples,
        status_messages=statuses,
    )
    assert result == [
        (1, 4, 0.5, None, None),
        (1, 5, None, 5, "é"),
        *[(1, 9, 0.5, 5, "é")] * 2,
    ]
