"""DuckDB SQL fragments shared by the expected-result queries."""

from __future__ import annotations

from collections.abc import Iterable

from feedmill.functions.text import STOP_WORDS
from feedmill.operators.tracking import TRACKED_KEYWORDS
from feedmill.schemas import ORDER_TYPES


def to_sql_literals(values: Iterable[str]) -> str:
    """Format plain words as comma-separated SQL string literals, without escaping."""
    return ", ".join(f"'{value}'" for value in values)


STOP_LIST = to_sql_literals(STOP_WORDS)
TYPE_LIST = to_sql_literals(ORDER_TYPES)
KEYWORD_LIST = to_sql_literals(TRACKED_KEYWORDS)

CREATION_TIME = r"""
    CASE WHEN regexp_full_match(created_at, '[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d\d[0-5]\d \d{4}')
    THEN try_strptime(created_at[5:19] || created_at[26:30], '%b %d %H:%M:%S %Y') - to_minutes(
        try_cast(created_at[21:23] AS INT) * 60 + try_cast(created_at[21] || created_at[24:25] AS INT))
    END"""

MENTIONED_KEYWORDS = rf"""
    list_filter([{KEYWORD_LIST}], lambda keyword:
        list_contains(list_transform(regexp_extract_all(text, '\w+'), lambda run: lower(run)), lower(keyword)))"""


def words_sql(relation: str) -> str:
    """Build a subquery with one row per ``word`` in the ``text`` column of a table or subquery."""
    return rf"""(
        SELECT * EXCLUDE (token), lower(token) AS word
        FROM (SELECT * EXCLUDE (text), unnest(string_split(text, ' ')) AS token FROM {relation})
        WHERE regexp_full_match(token, '\w+') AND lower(token) NOT IN ({STOP_LIST}))"""


def word_counts_sql(relation: str, by: str = "") -> str:
    """Build a subquery that counts each word (``cnt``), optionally grouped by the columns in ``by``."""
    return f"(SELECT {by + ',' if by else ''} word, count(*) AS cnt FROM {words_sql(relation)} GROUP BY ALL)"


def top_k_sql(
    relation: str, by: str = "", k: int = 15, order: str = "cnt DESC, word"
) -> str:
    """Build a subquery that returns the top ``k`` rows per group with their ``rank``."""
    partition_clause = f"PARTITION BY {by}" if by else ""
    return f"""(
        SELECT (row_number() OVER ({partition_clause} ORDER BY {order}))::INT AS rank, * FROM {relation} QUALIFY rank <= {k})"""


def json_integer(document: str, path: str) -> str:
    """Build an expression that extracts the 64-bit integer at a JSON path, or null if there is none."""
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({document}, '$.{path}') AS BIGINT) END"""


def json_string(document: str, path: str) -> str:
    """Build an expression that extracts the string at a JSON path, or null if there is none."""
    return f"""CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR'
        THEN json_extract_string({document}, '$.{path}') END"""


def json_object(text: str) -> str:
    """Build an expression that returns ``text`` if it is a single valid JSON object, or null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def classify_records_sql(relation: str) -> str:
    """Build a subquery that parses ``payload`` and adds ``doc``, ``id``, ``text`` and ``is_post``."""
    return f"""(
        SELECT *, {json_integer("doc", "id")} AS id, {json_string("doc", "text")} AS text,
            id IS NOT NULL AND text IS NOT NULL AS is_post
        FROM (SELECT *, {json_object("payload")} AS doc FROM {relation}))"""


RAW_POSTS = f"(SELECT * FROM {classify_records_sql('feed_records')} WHERE is_post)"

SUCCESSFUL_CHUNKS = """(
    SELECT DISTINCT feed_id, conn_id, seq, received_at, chunk
    FROM feed_chunks JOIN feed_connections USING (conn_id) WHERE status = 200)"""
