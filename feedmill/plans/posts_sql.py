"""DuckDB SQL equivalents of the plans in :mod:`feedmill.plans.posts`."""

from string import ascii_lowercase, ascii_uppercase

from feedmill.plans.common_sql import CREATION_TIME, MENTIONED_KEYWORDS, word_counts_sql

_ASCII_CASES = f"'{ascii_uppercase}', '{ascii_lowercase}'"

POST_PREVIEWS = f"""
    SELECT arrival_no, id, {CREATION_TIME} AS created_ts, substring(text, 1, 20) || '...' AS preview FROM posts"""

POST_ENTITIES = " UNION ALL ".join(
    f"""SELECT arrival_no, '{kind}' AS kind, place::INT AS entity_no, entity.{value_field} AS value,
        entity.indices[1] AS span_start, entity.indices[2] AS span_end
    FROM (
        SELECT arrival_no, unnest(entities.{array_field}) AS entity, generate_subscripts(entities.{array_field}, 1) AS place
        FROM posts)"""
    for kind, array_field, value_field in [
        ("hashtag", "hashtags", "text"),
        ("mention", "user_mentions", "screen_name"),
        ("url", "urls", "url"),
    ]
)

TRACKED_POSTS = f"""
    SELECT arrival_no, id, text, array_to_string(found, ',') AS keywords
    FROM (SELECT *, {MENTIONED_KEYWORDS} AS found FROM posts) WHERE len(found) > 0"""

ROUTED_POSTS = rf"""
    SELECT list_id, arrival_no, id, count(*) AS terms
    FROM (SELECT arrival_no, id, translate(text, {_ASCII_CASES}) AS folded FROM posts)
    JOIN (
        SELECT DISTINCT list_id, translate(trim(keyword, ' '), {_ASCII_CASES}) AS term
        FROM track_terms WHERE term <> ''
    ) ON CASE WHEN contains(folded, term) THEN regexp_matches(folded, '(^|\W)' || regexp_escape(term) || '($|\W)') END
    GROUP BY ALL"""

LATE_POSTS = f"""
    SELECT arrival_no, feed_id, created_ts, date_diff('second', created_ts, max(created_ts) OVER (
        PARTITION BY feed_id ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS behind_seconds
    FROM (SELECT *, {CREATION_TIME} AS created_ts FROM posts) QUALIFY behind_seconds > 0"""

AUTHOR_PROFILES = """
    SELECT author.id AS user_id, author.screen_name, author.location, author.followers_count, author.verified,
        id AS last_post_id, count(*) OVER (PARTITION BY author.id) AS deliveries
    FROM (SELECT id, arrival_no, posts.user AS author FROM posts) WHERE author.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY author.id ORDER BY id DESC, arrival_no DESC) = 1"""

DAILY_WORD_COUNTS = f"""
    WITH dated AS (SELECT coalesce({CREATION_TIME}, received_at)::DATE AS day, text FROM posts)
    SELECT day, word, cnt FROM {word_counts_sql("dated", "day")}"""

REPLY_THREADS = """
    WITH RECURSIVE firsts AS (
        SELECT id, arg_min_null(in_reply_to_status_id, arrival_no) AS answers FROM posts GROUP BY id),
    nodes AS (
        SELECT child.*, parent.id AS parent_id
        FROM firsts child LEFT JOIN firsts parent ON parent.id = child.answers AND parent.id < child.id),
    tree AS (
        SELECT id, id AS root_id, 0 AS depth, answers IS NOT NULL AS partial FROM nodes WHERE parent_id IS NULL
        UNION ALL
        SELECT nodes.id, root_id, depth + 1, partial FROM nodes JOIN tree ON parent_id = tree.id)
    SELECT id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS thread_size, partial FROM tree"""

_PAGERANK_ITERATION_CTES = ",".join(f"""
    scores_{iteration + 1} AS MATERIALIZED (
        SELECT user_id, (0.15 + 0.85 * (
                SELECT coalesce(sum(score), 0) FROM scores_{iteration} WHERE user_id NOT IN (SELECT source FROM links)
            )) / (SELECT count(*) FROM users) + 0.85 * coalesce(inflow, 0) AS score
        FROM users LEFT JOIN (
            SELECT target, sum(score * share) AS inflow
            FROM links JOIN scores_{iteration} ON source = user_id GROUP BY target
        ) ON target = user_id)""" for iteration in range(20))

REPOST_INFLUENCE = f"""
    WITH links AS MATERIALIZED (
        SELECT source, target, count(DISTINCT id) / sum(count(DISTINCT id)) OVER (PARTITION BY source) AS share
        FROM (SELECT id, posts.user.id AS source, retweeted_status.user.id AS target FROM posts)
        WHERE source <> target GROUP BY source, target),
    users AS MATERIALIZED (SELECT source AS user_id FROM links UNION SELECT target FROM links),
    scores_0 AS (SELECT user_id, 1 / count(*) OVER () AS score FROM users),{_PAGERANK_ITERATION_CTES}
    SELECT user_id, score, (SELECT count(*) FROM links WHERE target = user_id) AS reposters FROM scores_20"""

HASHTAG_CLUSTERS = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT arrival_no, id, lower(tag.text) AS hashtag
        FROM (SELECT arrival_no, id, unnest(entities.hashtags) AS tag FROM posts WHERE retweeted_status IS NULL)
        WHERE tag.text IS NOT NULL),
    links AS (
        SELECT one.hashtag AS near, other.hashtag AS far
        FROM uses one JOIN uses other ON one.arrival_no = other.arrival_no AND one.hashtag <> other.hashtag
        GROUP BY ALL HAVING count(DISTINCT one.id) >= 2),
    reachable AS (
        SELECT hashtag, hashtag AS origin FROM uses
        UNION
        SELECT far, origin FROM reachable JOIN links ON near = hashtag WHERE origin < far)
    SELECT hashtag, min(origin) AS cluster, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reachable GROUP BY hashtag"""

POST_ENGAGEMENT = """
    WITH firsts AS (FROM posts QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY id)),
    reactions AS (
        FROM (
            SELECT *, unnest(list_distinct([retweeted_status.id, quoted_status_id, in_reply_to_status_id])) AS post_id
            FROM firsts)
        WHERE post_id <> id),
    audiences AS (
        SELECT post_id, sum(followers) AS audience
        FROM (
            SELECT post_id, max("user".followers_count) AS followers FROM reactions WHERE "user".id IS NOT NULL
            GROUP BY post_id, "user".id)
        GROUP BY post_id)
    SELECT post_id, post_id IN (SELECT id FROM posts) AS captured,
        count(*) FILTER (retweeted_status.id = post_id) AS reposts,
        count(*) FILTER (quoted_status_id = post_id) AS quotes,
        count(*) FILTER (in_reply_to_status_id = post_id) AS replies, count(DISTINCT "user".id) AS authors,
        coalesce(any_value(audience), 0)::BIGINT AS audience, min(received_at) AS first_at,
        list_sort(list(received_at))[(count(*) + 1) // 2] AS half_at, max(received_at) AS last_at
    FROM reactions LEFT JOIN audiences USING (post_id) GROUP BY post_id"""
