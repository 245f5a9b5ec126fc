"""DuckDB SQL equivalents of the final results of the plans in :mod:`feedmill.plans.live_feed`."""

from feedmill.plans.common_sql import (
    CREATION_TIME,
    SUCCESSFUL_CHUNKS,
    MENTIONED_KEYWORDS,
    RAW_POSTS,
    classify_records_sql,
    word_counts_sql,
    json_integer,
    json_string,
    top_k_sql,
    words_sql,
)

TRENDING_WORDS = f"SELECT rank, word, cnt FROM {top_k_sql(word_counts_sql(RAW_POSTS))}"

TRENDING_TRACKED_WORDS = f"""
    WITH tracked AS (SELECT text FROM {RAW_POSTS} WHERE len({MENTIONED_KEYWORDS}) > 0)
    SELECT rank, word, cnt FROM {top_k_sql(word_counts_sql("tracked"))}"""

TRENDING_HASHTAGS = f"""
    WITH tags AS (
        SELECT {json_string("tag", "text")} AS text
        FROM (SELECT unnest(json_extract(doc, '$.entities.hashtags[*]')) AS tag FROM {RAW_POSTS})
        WHERE NOT contains(text, ' '))
    SELECT rank, word AS hashtag, cnt FROM {top_k_sql(word_counts_sql("tags"))}"""

WORD_COUNTS = f"SELECT word, cnt FROM {word_counts_sql('posts')}"

FEED_LEADERBOARDS = f"""
    WITH counts AS (SELECT *, sum(cnt) OVER (PARTITION BY feed_id) AS words FROM {word_counts_sql("posts", "feed_id")})
    SELECT feed_id, string_agg(word || ':' || cnt, '  ' ORDER BY rank) AS line, words::BIGINT AS words
    FROM {top_k_sql("counts", "feed_id")} GROUP BY feed_id, words"""

HOURLY_TOP_WORDS = f"""
    WITH timed AS (
        SELECT date_trunc('hour', {CREATION_TIME}) AS hour_start, text FROM posts WHERE hour_start IS NOT NULL)
    SELECT hour_start, rank, word, cnt FROM {top_k_sql(word_counts_sql("timed", "hour_start"), "hour_start")}"""

FIRST_DELIVERIES = """
    SELECT id, arrival_no, feed_id, received_at, text FROM posts
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY id)"""

CAPPED_WORD_COUNTS = f"""
    WITH RECURSIVE stepped AS (SELECT dense_rank() OVER (ORDER BY received_at::DATE) AS step, text FROM posts),
    added AS {word_counts_sql("stepped", "step")},
    kept AS (
        SELECT 0::BIGINT AS step, 0::BIGINT AS rank, NULL::VARCHAR AS word, 0::BIGINT AS cnt
        UNION ALL
        SELECT step, row_number() OVER (ORDER BY sum(cnt) DESC, word) AS rank, word, sum(cnt)::BIGINT
        FROM (
            SELECT step + 1 AS step, word, cnt FROM kept
            UNION ALL
            SELECT step, word, cnt FROM added WHERE step IN (SELECT step + 1 FROM kept))
        WHERE step <= (SELECT max(step) FROM stepped)
        GROUP BY step, word QUALIFY rank <= 500)
    SELECT rank::INT AS rank, word, cnt FROM kept WHERE step = (SELECT max(step) FROM stepped) AND word IS NOT NULL"""

SLIDING_HASHTAG_COUNTS = """
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start, lower(tag.text) AS hashtag,
        count(*) AS cnt
    FROM (
        SELECT *, unnest([0, 15, 30, 45]) AS back
        FROM (SELECT received_at, unnest(entities.hashtags) AS tag FROM posts))
    WHERE tag.text IS NOT NULL GROUP BY ALL"""

FEED_SESSIONS = f"""
    WITH paused AS (
        SELECT *, received_at > lag(received_at) OVER (PARTITION BY feed_id ORDER BY received_at) + INTERVAL 90 SECOND
            AS after_pause
        FROM {SUCCESSFUL_CHUNKS}),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY feed_id ORDER BY received_at) AS stretch FROM paused)
    SELECT feed_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS chunks,
        sum(octet_length(chunk))::BIGINT AS bytes
    FROM numbered GROUP BY feed_id, stretch"""

IDLE_ALARMS = """
    WITH attempts AS (SELECT *, coalesce(closed_at, 'infinity') AS open_until FROM feed_connections),
    heard AS (
        SELECT feed_id, received_at AS silent_since FROM feed_chunks JOIN attempts USING (conn_id)
        WHERE status = 200 AND octet_length(chunk) > 0
            AND received_at BETWEEN requested_at AND open_until + INTERVAL 90 SECOND
        UNION
        SELECT feed_id, requested_at FROM attempts own WHERE NOT EXISTS (
            FROM attempts other WHERE other.feed_id = own.feed_id AND other.requested_at < own.requested_at
                AND other.open_until + INTERVAL 90 SECOND >= own.requested_at)),
    silences AS (
        SELECT *, lead(silent_since, 1, 'infinity') OVER (PARTITION BY feed_id ORDER BY silent_since) AS ended
        FROM heard)
    SELECT feed_id, silent_since, min(moment) AS due_at, date_trunc('second', due_at) + INTERVAL 1 SECOND AS raised_at
    FROM (
        SELECT *, greatest(silent_since + INTERVAL 90 SECOND, requested_at) AS moment
        FROM silences JOIN attempts USING (feed_id))
    WHERE moment < least(ended, open_until) GROUP BY feed_id, silent_since"""

HOURLY_FEED_METRICS = rf"""
    WITH records AS (
        SELECT *, regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') AS is_blank FROM {classify_records_sql("feed_records")}),
    sizes AS (SELECT arrival_no, count(*) AS size FROM {words_sql(RAW_POSTS)} GROUP BY ALL)
    SELECT feed_id, date_trunc('hour', received_at) AS hour_start, count(*) AS received,
        count(*) FILTER (is_blank) AS blank, count(*) FILTER (is_post) AS posts, received - blank - posts AS rejected,
        coalesce(sum(size), 0)::BIGINT AS words,
        arg_max(coalesce({json_string("doc", "created_at")}, ''), arrival_no) FILTER (is_post) AS last_created_at,
        arg_max(text[:20] || '...', arrival_no) FILTER (is_post) AS last_preview
    FROM records LEFT JOIN sizes USING (arrival_no) GROUP BY 1, 2"""

CURRENT_WORD_COUNTS = f"""
    WITH deletes AS (
        SELECT {json_integer("doc", "delete.status.id")} AS id, min(arrival_no) AS deleted_at
        FROM {classify_records_sql("feed_records")} WHERE NOT is_post GROUP BY 1),
    counted AS (
        SELECT text, deleted_at IS NULL AND arrival_no = max(arrival_no) OVER (PARTITION BY id) AS stands
        FROM {RAW_POSTS} LEFT JOIN deletes USING (id) WHERE deleted_at IS NULL OR arrival_no < deleted_at)
    SELECT word, count(*) AS added, count(*) FILTER (NOT stands) AS retracted, count(*) FILTER (stands) AS cnt
    FROM {words_sql("counted")} GROUP BY word"""
