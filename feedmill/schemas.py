"""Schemas for the input tables and the post JSON payload. All timestamps are in UTC."""

from __future__ import annotations

# Terminates each record in a feed.
RECORD_DELIMITER = "\r\n"

# Order constants: types in ordinal order, the placeholder id used until an order is logged, and column limits.
ORDER_TYPES = ("MARKET", "LIMIT", "STOP", "STOP_LIMIT", "WITH_OR_WITHOUT")
UNASSIGNED_ID = -1
PRICE_TYPE = "decimal(5,2)"
MAX_TYPE_LENGTH = 30
MAX_SYMBOL_LENGTH = 10

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "posts": """
        arrival_no bigint, feed_id bigint, received_at timestamp_ntz, id bigint, created_at string,
        text string, lang string, source string, truncated boolean,
        user struct<id bigint, screen_name string, location string, followers_count int, verified boolean>,
        entities struct<
            hashtags array<struct<text string, indices array<int>>>,
            urls array<struct<url string, indices array<int>>>,
            user_mentions array<struct<id bigint, screen_name string, indices array<int>>>>,
        in_reply_to_status_id bigint, in_reply_to_user_id bigint, quoted_status_id bigint,
        retweeted_status struct<id bigint, user struct<id bigint, screen_name string>, retweet_count int>,
        place struct<country_code string, full_name string, place_type string>,
        coordinates struct<type string, coordinates array<float>>""",
    "feed_records": "arrival_no bigint, feed_id bigint, received_at timestamp_ntz, payload string",
    "feed_connections": """
        conn_id bigint, feed_id bigint, requested_at timestamp_ntz, status int, closed_at timestamp_ntz""",
    "feed_chunks": "conn_id bigint, seq bigint, received_at timestamp_ntz, chunk binary",
    "track_terms": "list_id bigint, keyword string",
    "gateway_messages": "arrival_no bigint, received_at timestamp_ntz, kind string, body string",
    "order_requests": """
        arrival_no bigint, received_at timestamp_ntz, order_id bigint, execution_date timestamp_ntz,
        order_type string, execution_price decimal(12,6), symbol string, user_id bigint, quantity int""",
    "order_log": """
        order_id bigint, execution_date timestamp_ntz, order_type string, quantity int,
        execution_price decimal(5,2), symbol string, user_id bigint, complete_batch_date date""",
    "order_executions": "execution_id bigint, order_id bigint, execution_date timestamp_ntz, quantity int",
    "sensor_samples": "sensor_id bigint, time_ms bigint, reading float",
    "status_messages": "sensor_id bigint, time_ms bigint, text string",
}

# The schemas below mirror the field names and types of the feed's JSON format.
_SIZE_SCHEMA = "struct<h int, w int, resize string>"

_ENTITIES_SCHEMA = f"""struct<
    hashtags array<struct<indices array<int>, text string>>,
    media array<struct<
        display_url string, expanded_url string, id bigint, id_str string, indices array<int>,
        media_url string, media_url_https string,
        sizes struct<thumb {_SIZE_SCHEMA}, large {_SIZE_SCHEMA}, medium {_SIZE_SCHEMA}, small {_SIZE_SCHEMA}>,
        source_status_id bigint, source_status_id_str string, type string, url string>>,
    urls array<struct<display_url string, expanded_url string, indices array<int>, url string>>,
    user_mentions array<struct<id bigint, id_str string, indices array<int>, name string, screen_name string>>>"""

_PLACE_SCHEMA = """struct<
    attributes map<string, string>, bounding_box struct<coordinates array<array<array<float>>>, type string>,
    country string, country_code string, full_name string, id string, name string, place_type string,
    url string>"""

_USER_SCHEMA = """struct<
    contributors_enabled boolean, created_at string, default_profile boolean, default_profile_image boolean,
    description string, entities {entities}, favourites_count int, follow_request_sent boolean,
    following boolean, followers_count int, friends_count int, geo_enabled boolean, id bigint, id_str string,
    is_translator boolean, lang string, listed_count int, location string, name string, notifications boolean,
    profile_background_color string, profile_background_image_url string,
    profile_background_image_url_https string, profile_background_tile boolean, profile_banner_url string,
    profile_image_url string, profile_image_url_https string, profile_link_color string,
    profile_sidebar_border_color string, profile_sidebar_fill_color string, profile_text_color string,
    profile_use_background_image boolean, protected boolean, screen_name string,
    show_all_inline_media boolean, status {post}, statuses_count int, time_zone string, url string,
    utc_offset int, verified boolean, withheld_in_countries string, withheld_scope string>"""

_POST_SCHEMA = """struct<
    annotations string, contributors array<struct<id bigint, id_str string, screen_name string>>,
    coordinates struct<coordinates array<float>, type string>, created_at string,
    current_user_retweet map<string, string>, entities {entities}, favorite_count int, favorited boolean,
    filter_level string, geo string, id bigint, id_str string, in_reply_to_screen_name string,
    in_reply_to_status_id bigint, in_reply_to_status_id_str string, in_reply_to_user_id bigint,
    in_reply_to_user_id_str string, lang string, place {place}, possibly_sensitive boolean,
    quoted_status_id bigint, quoted_status_id_str string, quoted_status {post}, scopes map<string, string>,
    retweet_count int, retweeted boolean, retweeted_status {post}, source string, text string,
    truncated boolean, user {user}, withheldCopyright boolean, withheldInCountries array<string>,
    withheldScope string>"""


def post_schema(depth: int = 1) -> str:
    """Return the DDL schema of a post, with nested posts expanded ``depth`` levels deep.

    Deeper posts are kept as JSON strings, as are the free-form ``annotations`` and ``geo`` fields. A
    post nests in three places, so each additional level triples the number of columns.
    """
    nested_schema = post_schema(depth - 1) if depth > 0 else "string"
    user_schema = _USER_SCHEMA.format(entities=_ENTITIES_SCHEMA, post=nested_schema)
    return _POST_SCHEMA.format(
        entities=_ENTITIES_SCHEMA,
        place=_PLACE_SCHEMA,
        user=user_schema,
        post=nested_schema,
    )
