"""DuckDB SQL equivalents of the plans in :mod:`feedmill.plans.feed`."""

from feedmill.plans.common_sql import (
    SUCCESSFUL_CHUNKS,
    RAW_POSTS,
    classify_records_sql,
    json_integer,
    json_string,
    words_sql,
)

_RECORDS = classify_records_sql("feed_records")
_IS_BLANK = r"regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*')"

INGESTED_POSTS = f"""
    SELECT arrival_no, id, coalesce(doc ->> 'created_at', '') AS created_at, text, doc ->> 'lang' AS lang,
        (doc ->> '$.user.id')::BIGINT AS user_id, doc ->> '$.user.screen_name' AS screen_name,
        (doc ->> '$.user.followers_count')::INT AS followers_count,
        doc ->> '$.entities.hashtags[*].text' AS hashtags,
        (doc ->> '$.retweeted_status.id')::BIGINT AS retweeted_id, doc ->> '$.place.country_code' AS country_code,
        (doc ->> '$.coordinates.coordinates[0]')::FLOAT AS longitude
    FROM {RAW_POSTS}"""

REJECTED_RECORDS = f"""
    SELECT arrival_no, feed_id,
        CASE WHEN {_IS_BLANK} THEN 'blank'
            WHEN doc IS NULL OR (id IS NULL AND json_type(doc, '$.id') <> 'NULL')
                OR (text IS NULL AND json_type(doc, '$.text') <> 'NULL') THEN 'malformed'
            ELSE 'missing_field' END AS reason,
        payload
    FROM {_RECORDS} WHERE NOT is_post"""

STAGE_COUNTS = f"""
    WITH words AS {words_sql(RAW_POSTS)}
    SELECT 'received' AS stage, count(*) AS items FROM feed_records
    UNION ALL SELECT 'non_blank', count(*) FROM feed_records WHERE NOT {_IS_BLANK}
    UNION ALL SELECT 'posts', count(*) FROM {RAW_POSTS}
    UNION ALL SELECT 'posts_with_words', count(DISTINCT arrival_no) FROM words
    UNION ALL SELECT 'words', count(*) FROM words"""

EMBEDDED_POSTS = f"""
    WITH RECURSIVE nested AS (
        SELECT arrival_no, NULL::VARCHAR AS path, 0 AS depth, doc::JSON AS post FROM {RAW_POSTS}
        UNION ALL
        SELECT arrival_no, concat_ws('.', path, link), depth + 1, json_extract(post, '$.' || link)
        FROM (SELECT *, unnest(['retweeted_status', 'quoted_status', 'user.status']) AS link FROM nested)
        WHERE json_type(post, '$.' || link) = 'OBJECT')
    SELECT arrival_no, path, depth, {json_integer("post", "id")} AS id, {json_integer("post", "user.id")} AS user_id,
        {json_string("post", "text")} AS text
    FROM nested WHERE depth > 0"""

FIELD_PROFILE = f"""
    SELECT field,
        CASE json_type(doc, '$."' || field || '"')
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
        count(*) AS records, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM (SELECT received_at, doc, unnest(list_distinct(json_keys(doc))) AS field FROM {_RECORDS})
    GROUP BY ALL"""

CURRENT_POSTS = f"""
    SELECT id, max(arrival_no) AS arrival_no, arg_max(text, arrival_no) AS text, count(*) AS deliveries,
        min(received_at) AS first_received_at
    FROM {RAW_POSTS}
    ANTI JOIN (SELECT {json_integer("doc", "delete.status.id")} AS id FROM {_RECORDS} WHERE NOT is_post) USING (id)
    GROUP BY id"""

IDLE_GAPS = f"""
    SELECT feed_id, lag(received_at) OVER (PARTITION BY feed_id ORDER BY received_at) AS gap_start,
        received_at AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS idle_us
    FROM {SUCCESSFUL_CHUNKS} QUALIFY idle_us > 90000000"""

CONNECTION_OUTAGES = """
    WITH attempts AS (
        SELECT *, status IS DISTINCT FROM 200 AS failed, row_number() OVER in_order AS place,
            lead(requested_at) OVER in_order AS next_at
        FROM feed_connections WINDOW in_order AS (PARTITION BY feed_id ORDER BY requested_at, conn_id)),
    failures AS (
        SELECT *, place - row_number() OVER (PARTITION BY feed_id ORDER BY place) AS island FROM attempts WHERE failed)
    SELECT feed_id, arg_min(conn_id, place) AS first_conn_id, min(requested_at) AS started_at, count(*) AS attempts,
        arg_max_null(status, place) AS last_status, arg_max_null(next_at, place) AS recovered_at,
        epoch_us(recovered_at) - epoch_us(started_at) AS outage_us
    FROM failures GROUP BY feed_id, island"""

RECONNECT_PAUSES = """
    WITH attempts AS (
        SELECT *, row_number() OVER in_order AS place,
            epoch_us(requested_at) - epoch_us(lag(closed_at) OVER in_order) AS pause_us
        FROM feed_connections WINDOW in_order AS (PARTITION BY feed_id ORDER BY requested_at, conn_id))
    SELECT own.feed_id, own.conn_id, own.place - coalesce(success.place, 1) AS retry, own.pause_us,
        [3, 6, 12, 24, 30][least(retry, 5)] * 1000000::BIGINT AS due_us,
        CASE WHEN own.pause_us < due_us THEN 'early' WHEN own.pause_us > due_us * 1.2 THEN 'late' ELSE 'on_time' END
            AS verdict
    FROM attempts own ASOF LEFT JOIN (SELECT * FROM attempts WHERE status = 200) success
        ON own.feed_id = success.feed_id AND own.place > success.place
    WHERE own.pause_us IS NOT NULL"""


def _parse_coordinates(json_expr: str) -> str:
    """Return SQL that parses a JSON value as ``[longitude, latitude]``, or null if it is invalid."""
    coords = f"try_cast({json_expr} AS FLOAT[])::DOUBLE[]"
    types = f"[json_type({json_expr}, '$[0]'), json_type({json_expr}, '$[1]')]"
    return f"""CASE WHEN json_array_length({json_expr}) = 2 AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], {types})
        AND abs(({coords})[1]) <= 180 AND abs(({coords})[2]) <= 90 THEN {coords} END"""


def _grid_coordinate(axis: int) -> str:
    corner_coords = f"list_transform(corners, lambda corner: corner[{axis}])"
    return f"floor(coalesce(pin[{axis}], (list_min({corner_coords}) + list_max({corner_coords})) / 2))::INT"


POST_DENSITY = f"""
    WITH firsts AS (
        SELECT received_at::DATE AS day, {json_integer("doc", "user.id")} AS author,
            {_parse_coordinates("(doc -> '$.coordinates.coordinates')")} AS pin,
            list_transform(json_extract(doc, '$.place.bounding_box.coordinates[*][*]'),
                lambda point: {_parse_coordinates("point")}) AS corners
        FROM {RAW_POSTS} QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY id))
    SELECT day, west, south, count(*) AS posts, count(pin) AS pinned_posts, count(DISTINCT author) AS authors
    FROM (SELECT *, {_grid_coordinate(1)} AS west, {_grid_coordinate(2)} AS south FROM firsts) WHERE west IS NOT NULL GROUP BY ALL"""
