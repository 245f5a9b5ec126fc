"""Tests that every plan with an exact result matches its reference query in DuckDB SQL."""

import pytest

from feedmill.operators.tracking import route_posts
from feedmill.plans import (
    exchange,
    exchange_sql,
    feed,
    feed_sql,
    live_feed,
    live_feed_sql,
    orders,
    orders_sql,
    posts,
    posts_sql,
    telemetry,
    telemetry_sql,
    words,
    words_sql,
)
from feedmill.sources.tables import read_table
from tests.support import assert_same_result, run_sql

PLAN_SQL_PAIRS = [
    (words.top_words, words_sql.TOP_WORDS),
    (words.post_word_counts, words_sql.POST_WORD_COUNTS),
    (words.ranked_vocabulary, words_sql.RANKED_VOCABULARY),
    (words.word_count_history, words_sql.WORD_COUNT_HISTORY),
    (words.leaderboard_history, words_sql.LEADERBOARD_HISTORY),
    (words.top_words_by_language, words_sql.TOP_WORDS_BY_LANGUAGE),
    (words.top_words_by_keyword, words_sql.TOP_WORDS_BY_KEYWORD),
    (words.top_words_by_authors, words_sql.TOP_WORDS_BY_AUTHORS),
    (words.rising_words, words_sql.RISING_WORDS),
    (words.word_companions, words_sql.WORD_COOCCURRENCES),
    (words.token_filter_report, words_sql.TOKEN_FILTER_REPORT),
    (feed.ingest_posts, feed_sql.INGESTED_POSTS),
    (feed.rejected_feed_records, feed_sql.REJECTED_RECORDS),
    (feed.feed_stage_metrics, feed_sql.STAGE_COUNTS),
    (feed.embedded_posts, feed_sql.EMBEDDED_POSTS),
    (feed.feed_field_census, feed_sql.FIELD_PROFILE),
    (feed.post_density_map, feed_sql.POST_DENSITY),
    (feed.upsert_post_store, feed_sql.CURRENT_POSTS),
    (feed.feed_idle_gaps, feed_sql.IDLE_GAPS),
    (feed.feed_connection_outages, feed_sql.CONNECTION_OUTAGES),
    (feed.reconnect_backoff_audit, feed_sql.RECONNECT_PAUSES),
    (posts.post_previews, posts_sql.POST_PREVIEWS),
    (posts.post_entities, posts_sql.POST_ENTITIES),
    (posts.tracked_posts, posts_sql.TRACKED_POSTS),
    (posts.route_posts_to_lists, posts_sql.ROUTED_POSTS),
    (posts.late_posts, posts_sql.LATE_POSTS),
    (posts.upsert_author_profiles, posts_sql.AUTHOR_PROFILES),
    (posts.merge_daily_word_counts, posts_sql.DAILY_WORD_COUNTS),
    (posts.reply_threads, posts_sql.REPLY_THREADS),
    (posts.post_engagement, posts_sql.POST_ENGAGEMENT),
    (posts.repost_influence, posts_sql.REPOST_INFLUENCE),
    (posts.hashtag_clusters, posts_sql.HASHTAG_CLUSTERS),
    (live_feed.trending_words_from_files, live_feed_sql.TRENDING_WORDS),
    (live_feed.trending_tracked_words, live_feed_sql.TRENDING_TRACKED_WORDS),
    (live_feed.trending_hashtags_from_files, live_feed_sql.TRENDING_HASHTAGS),
    (live_feed.monitor_live_trending, live_feed_sql.HOURLY_FEED_METRICS),
    (live_feed.retract_edited_and_deleted_posts, live_feed_sql.CURRENT_WORD_COUNTS),
    (live_feed.word_counts_after_restart, live_feed_sql.WORD_COUNTS),
    (live_feed.stream_feed_leaderboards, live_feed_sql.FEED_LEADERBOARDS),
    (live_feed.stream_hourly_top_words, live_feed_sql.HOURLY_TOP_WORDS),
    (live_feed.stream_first_deliveries, live_feed_sql.FIRST_DELIVERIES),
    (live_feed.stream_capped_word_counts, live_feed_sql.CAPPED_WORD_COUNTS),
    (live_feed.stream_sliding_hashtag_counts, live_feed_sql.SLIDING_HASHTAG_COUNTS),
    (live_feed.stream_feed_sessions, live_feed_sql.FEED_SESSIONS),
    (live_feed.live_idle_alarm, live_feed_sql.IDLE_ALARMS),
    (exchange.parse_gateway_orders, exchange_sql.GATEWAY_ORDERS),
    (exchange.process_orders, exchange_sql.PROCESSED_ORDERS),
    (exchange.process_gateway_orders, exchange_sql.PROCESSED_GATEWAY_ORDERS),
    (exchange.process_orders_with_fill_feed, exchange_sql.PUBLISHED_FILLS),
    (exchange.process_orders_fill_count, exchange_sql.FILL_COUNT),
    (exchange.process_orders_traded_quantity, exchange_sql.TRADED_QUANTITY),
    (exchange.process_first_hundred_orders, exchange_sql.FIRST_HUNDRED_ORDERS),
    (exchange.process_orders_pooled, exchange_sql.POOLED_ORDERS),
    (exchange.process_orders_after_crash, exchange_sql.RECOVERED_ORDERS),
    (exchange.process_orders_onto_existing_logs, exchange_sql.EXTENDED_ORDER_LOG),
    (exchange.close_completed_orders, exchange_sql.CLOSED_ORDERS),
    (exchange.repair_missing_fills, exchange_sql.REPAIRED_ORDERS),
    (exchange.load_logs_into_database, exchange_sql.DATABASE_ROWS),
    (exchange.log_orders_to_existing_database, exchange_sql.EXTENDED_DATABASE_LOG),
    (exchange.stream_symbol_totals, exchange_sql.SYMBOL_TOTALS),
    (exchange.stream_match_fills_to_orders, exchange_sql.MATCHED_FILLS),
    (orders.number_orders, orders_sql.NUMBERED_ORDERS),
    (orders.rejected_orders, orders_sql.REJECTED_ORDERS),
    (orders.resent_orders, orders_sql.DUPLICATE_ORDERS),
    (orders.throttle_orders, orders_sql.THROTTLED_ORDERS),
    (orders.order_fill_status, orders_sql.FILL_STATUS),
    (orders.reconcile_order_logs, orders_sql.LOG_PROBLEMS),
    (orders.order_id_gaps, orders_sql.ID_GAPS),
    (orders.daily_trade_totals, orders_sql.DAILY_TOTALS),
    (orders.symbol_hourly_bars, orders_sql.HOURLY_BARS),
    (orders.top_traders_by_symbol, orders_sql.TOP_TRADERS),
    (orders.user_running_quantity, orders_sql.USER_STATEMENTS),
    (telemetry.even_sum, telemetry_sql.EVEN_SUMS),
    (telemetry.merge_samples_and_status, telemetry_sql.MERGED_TELEMETRY),
    (telemetry.stream_sensor_minutes, telemetry_sql.SENSOR_MINUTES),
    (telemetry.samples_with_heartbeats, telemetry_sql.SAMPLES_WITH_HEARTBEATS),
    (telemetry.samples_with_latest_status, telemetry_sql.SAMPLES_WITH_STATUS),
]


@pytest.mark.parametrize(
    ("plan", "sql"), PLAN_SQL_PAIRS, ids=[plan.__name__ for plan, _ in PLAN_SQL_PAIRS]
)
def test_plan_matches_reference_sql(spark, data_dir, plan, sql):
    assert_same_result(plan(spark, data_dir).toArrow(), run_sql(data_dir, sql))


def test_routing_without_broadcast_matches_reference_sql(spark, data_dir):
    routed_df = route_posts(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "track_terms"),
        broadcast_bytes=0,
    )
    assert_same_result(routed_df.toArrow(), run_sql(data_dir, posts_sql.ROUTED_POSTS))


def test_printed_lines_round_trip_to_merged_telemetry(spark, data_dir):
    printed_df = telemetry.print_live_telemetry(spark, data_dir).drop("line")
    assert_same_result(
        printed_df.toArrow(), run_sql(data_dir, telemetry_sql.MERGED_TELEMETRY)
    )
