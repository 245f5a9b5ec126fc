"""DuckDB SQL equivalents of the queries in :mod:`feedmill.plans.words`."""

from feedmill.plans.common_sql import (
    MENTIONED_KEYWORDS,
    STOP_LIST,
    word_counts_sql,
    top_k_sql,
    words_sql,
)

_BY_LANGUAGE = "(SELECT coalesce(lang, 'und') AS lang, text FROM posts)"

TOP_WORDS = f"SELECT rank, word, cnt FROM {top_k_sql(word_counts_sql('documents'))}"

POST_WORD_COUNTS = (
    f"SELECT arrival_no, word, cnt FROM {word_counts_sql('posts', 'arrival_no')}"
)

RANKED_VOCABULARY = f"""
    WITH usage AS (
        SELECT word, count(*) AS cnt, count(DISTINCT arrival_no) AS posts FROM {words_sql("posts")} GROUP BY word)
    SELECT rank, word, cnt, posts, sum(cnt) OVER (ORDER BY rank) / (SELECT sum(cnt) FROM usage) AS coverage
    FROM {top_k_sql("usage", k=500)}"""

WORD_COUNT_HISTORY = f"""
    SELECT arrival_no, word, cnt AS added, (sum(cnt) OVER (PARTITION BY word ORDER BY arrival_no))::BIGINT AS cnt
    FROM ({POST_WORD_COUNTS})"""

LEADERBOARD_HISTORY = f"""
    WITH timed AS (SELECT date_trunc('hour', received_at) AS received_in, text FROM posts),
    so_far AS (
        SELECT hour_start, word, sum(cnt)::BIGINT AS cnt
        FROM (SELECT DISTINCT received_in AS hour_start FROM timed)
        JOIN {word_counts_sql("timed", "received_in")} ON received_in <= hour_start
        GROUP BY ALL)
    SELECT hour_start, rank, word, cnt FROM {top_k_sql("so_far", "hour_start")}"""

TOP_WORDS_BY_LANGUAGE = f"""
    WITH shares AS (SELECT *, cnt / sum(cnt) OVER (PARTITION BY lang) AS share FROM {word_counts_sql(_BY_LANGUAGE, "lang")})
    SELECT lang, rank, word, cnt, share FROM {top_k_sql("shares", "lang")}"""

TOP_WORDS_BY_KEYWORD = f"""
    WITH mentions AS (SELECT unnest({MENTIONED_KEYWORDS}) AS keyword, text FROM posts),
    others AS (SELECT * FROM {word_counts_sql("mentions", "keyword")} WHERE word <> lower(keyword))
    SELECT keyword, rank, word, cnt FROM {top_k_sql("others", "keyword")}"""

TOP_WORDS_BY_AUTHORS = f"""
    WITH own AS (
        SELECT id, posts.user.id AS author, text FROM posts WHERE retweeted_status IS NULL AND author IS NOT NULL),
    reach AS (
        SELECT word, count(DISTINCT author) AS authors, count(DISTINCT id) AS posts
        FROM {words_sql("own")} GROUP BY word)
    SELECT rank, word, authors, posts FROM {top_k_sql("reach", order="authors DESC, word")}"""

RISING_WORDS = f"""
    WITH dated AS (SELECT received_at::DATE AS day, text FROM posts),
    daily AS {word_counts_sql("dated", "day")},
    growing AS (
        SELECT today.*, coalesce(earlier.cnt, 0) AS previous_cnt, (today.cnt + 1) / (previous_cnt + 1) AS growth
        FROM daily today LEFT JOIN daily earlier ON earlier.word = today.word AND earlier.day = today.day - 1
        WHERE today.day > (SELECT min(day) FROM dated))
    SELECT day, rank, word, cnt, previous_cnt, growth
    FROM {top_k_sql("growing", "day", order="growth DESC, cnt DESC, word")}"""

WORD_COOCCURRENCES = f"""
    WITH held AS ({POST_WORD_COUNTS}),
    usage AS (SELECT word, sum(cnt) AS cnt, count(*) AS holders FROM held GROUP BY word),
    pairs AS (
        SELECT a.word, b.word AS companion, count(*) AS together
        FROM held a JOIN held b ON a.arrival_no = b.arrival_no AND a.word <> b.word
        WHERE a.word IN (SELECT word FROM {top_k_sql("usage", k=500)})
        GROUP BY ALL)
    SELECT top.word, rank, companion, together,
        together::DOUBLE * (SELECT count(*) FROM posts) / (a.holders * b.holders) AS lift
    FROM {top_k_sql("pairs", "word", order="together DESC, companion")} top
    JOIN usage a ON a.word = top.word JOIN usage b ON b.word = companion"""

TOKEN_FILTER_REPORT = rf"""
    WITH outcomes AS (
        SELECT lang,
            CASE WHEN NOT regexp_full_match(token, '\w+') THEN 'non_word'
                WHEN lower(token) IN ({STOP_LIST}) THEN 'stop_word' ELSE 'kept' END AS outcome,
            count(*) AS tokens
        FROM (SELECT lang, unnest(string_split(text, ' ')) AS token FROM {_BY_LANGUAGE})
        WHERE token <> '' GROUP BY ALL)
    SELECT *, tokens / sum(tokens) OVER (PARTITION BY lang) AS share FROM outcomes"""
