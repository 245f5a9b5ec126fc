"""DuckDB SQL queries for the expected results of :mod:`feedmill.plans.exchange`."""

from feedmill.functions.draws import DEFAULT_SEED
from feedmill.plans.common_sql import TYPE_LIST, json_integer, json_object, json_string

# XXH64 prime constants and the hash seed used by Spark.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_HASH_SEED = 42


def _draw(bound: str, *key_parts: str | int) -> str:
    """Build the SQL equivalent of :func:`feedmill.functions.draws.random_int`, with XXH64 in 128-bit arithmetic."""

    def wrap_uint64(value: str) -> str:
        return f"(({value}) % {2**64}::UHUGEINT)"

    def multiply(value: str | int, prime: int) -> str:
        return wrap_uint64(f"({value})::UHUGEINT * {prime}::UHUGEINT")

    def bind_x(value: str, expression: str) -> str:
        return f"list_transform([{value}], lambda x: {expression})[1]"

    def rotate_left(value: str, bits: int) -> str:
        return wrap_uint64(bind_x(value, f"(x << {bits}) | (x >> {64 - bits})"))

    state = f"{_HASH_SEED}::UHUGEINT"
    for part in key_parts:
        unsigned = f"({part} + {2**64}::HUGEINT) % {2**64}::HUGEINT"
        state = f"xor({wrap_uint64(f'{state} + {_P5 + 8}::UHUGEINT')}, {multiply(rotate_left(multiply(unsigned, _P2), 31), _P1)})"
        state = wrap_uint64(
            f"{multiply(rotate_left(state, 27), _P1)} + {_P4}::UHUGEINT"
        )
        state = multiply(bind_x(state, "xor(x, x >> 33)"), _P2)
        state = multiply(bind_x(state, "xor(x, x >> 29)"), _P3)
        state = bind_x(state, "xor(x, x >> 32)")
    return f"(({state} >> 1)::BIGINT % ({bound}))"


_FILL_SIZE = _draw("quantity // 3", DEFAULT_SEED, "order_id", "fill_no")


def _processed_orders_ctes(requests: str) -> str:
    """Build the CTEs for accepted orders (``logged``) and their fills (``filled``)."""
    return f"""
    WITH logged AS (
        SELECT row_number() OVER (ORDER BY arrival_no) AS order_id, * EXCLUDE (order_id),
            CASE WHEN quantity >= 3 THEN 3 ELSE 0 END::BIGINT AS fills
        FROM {requests}
        WHERE order_type IN ({TYPE_LIST}) AND coalesce(length(symbol) <= 10, true)
            AND coalesce(abs(round(execution_price, 2)) < 1000, true)),
    filled AS (
        SELECT order_id, fill_no, {_FILL_SIZE}::INT AS size, greatest(received_at, execution_date) AS filled_at
        FROM (SELECT *, unnest([1, 2, 3]) AS fill_no FROM logged WHERE quantity >= 3))"""


_PROCESSED_CTES = _processed_orders_ctes("order_requests")

_ORDERS_WITH_FILLS = """
    SELECT order_id, execution_date, order_type, quantity, round(execution_price, 2)::DECIMAL(5, 2) AS execution_price,
        symbol, user_id, NULL::DATE AS complete_batch_date, fills, coalesce(sizes, 0)::BIGINT AS filled_quantity
    FROM logged LEFT JOIN (SELECT order_id, sum(size) AS sizes FROM filled GROUP BY order_id) USING (order_id)"""

GATEWAY_ORDERS = rf"""
    WITH typed AS (
        SELECT arrival_no, (-1)::BIGINT AS order_id,
            CASE WHEN (doc ->> 'executionDate') IS NULL THEN received_at
                WHEN regexp_full_match(doc ->> 'executionDate', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_strptime(doc ->> 'executionDate', '%Y-%m-%dT%H:%M:%S') END AS execution_date,
            CASE WHEN (doc ->> 'orderType') IN ({TYPE_LIST}) THEN doc ->> 'orderType'
                WHEN ordinal BETWEEN 0 AND 4 THEN [{TYPE_LIST}][ordinal + 1] END AS order_type,
            CASE WHEN json_type(doc, '$.executionPrice') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'executionPrice' AS DECIMAL(5, 2)) END AS execution_price,
            {json_string("doc", "symbol")} AS symbol,
            try_cast({json_integer("doc", "userId")} AS INT)::BIGINT AS user_id,
            try_cast({json_integer("doc", "quantity")} AS INT) AS quantity
        FROM (
            SELECT *, {json_object("body")} AS doc, {json_integer("doc", "orderType")} AS ordinal
            FROM gateway_messages WHERE kind = 'order'))
    SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL AND length(symbol) <= 10"""

PROCESSED_ORDERS = _PROCESSED_CTES + _ORDERS_WITH_FILLS

PROCESSED_GATEWAY_ORDERS = (
    _processed_orders_ctes(
        f"({GATEWAY_ORDERS}) JOIN gateway_messages USING (arrival_no)"
    )
    + _ORDERS_WITH_FILLS
)

PUBLISHED_FILLS = f"""{_PROCESSED_CTES}
    SELECT order_id, fill_no, (order_id - 1) * 3 + fill_no AS execution_id, size AS quantity,
        filled_at AS execution_date, 1::BIGINT AS feed_copies
    FROM filled"""

FILL_COUNT = f"""{_PROCESSED_CTES}
    SELECT count(*) AS orders_logged, coalesce(max(order_id), 0) AS last_order_id,
        (SELECT count(*) FROM filled) AS fill_count
    FROM logged"""

TRADED_QUANTITY = f"""{_PROCESSED_CTES}
    SELECT (SELECT count(*) FROM logged) AS orders_logged, count(*) AS fills_logged,
        coalesce(sum(size), 0)::BIGINT AS traded_quantity, traded_quantity AS logged_quantity
    FROM filled"""

FIRST_HUNDRED_ORDERS = f"""{_PROCESSED_CTES}
    SELECT order_id, arrival_no, symbol, quantity, fills FROM logged WHERE order_id <= 100"""

POOLED_ORDERS = f"""{_PROCESSED_CTES}
    SELECT order_id, arrival_no, fills, CASE WHEN fills > 0 THEN {_draw("5", "order_id")}::INT END AS writer
    FROM logged"""

RECOVERED_ORDERS = (
    f"{_PROCESSED_CTES} SELECT order_id, arrival_no, quantity, fills FROM logged"
)

EXTENDED_ORDER_LOG = f"""{_PROCESSED_CTES}
    SELECT order_id, false AS is_new, symbol, quantity,
        (SELECT count(*) FROM order_executions fill WHERE fill.order_id = order_log.order_id) AS fills
    FROM order_log
    UNION ALL
    SELECT order_id + greatest(0, (SELECT max(order_id) FROM order_log), (SELECT max(order_id) FROM order_executions)),
        true, symbol, quantity, fills
    FROM logged"""

CLOSED_ORDERS = """
    SELECT order_id, coalesce(order_log.complete_batch_date, completed_on) AS complete_batch_date,
        order_log.complete_batch_date IS NULL AND completed_on IS NOT NULL AS changed
    FROM order_log LEFT JOIN (
        SELECT order_id, max(execution_date)::DATE AS completed_on
        FROM order_executions GROUP BY order_id HAVING count(execution_date) >= 3
    ) USING (order_id)"""

REPAIRED_ORDERS = f"""
    SELECT order_id, fills_before, 3::BIGINT AS fills_after, sum({_FILL_SIZE})::BIGINT AS added_quantity
    FROM (
        SELECT order_id, quantity, unnest([1, 2, 3]) AS fill_no,
            (SELECT count(*) FROM order_executions fill WHERE fill.order_id = order_log.order_id) AS fills_before
        FROM order_log WHERE quantity >= 3)
    WHERE fill_no > fills_before GROUP BY order_id, fills_before"""

DATABASE_ROWS = """
    SELECT 'order' AS log, order_id AS row_id, order_id, execution_date, quantity, order_type, execution_price, symbol,
        user_id, complete_batch_date
    FROM order_log WHERE length(order_type) <= 30 AND coalesce(length(symbol) <= 10, true)
    UNION ALL BY NAME
    SELECT 'execution' AS log, execution_id AS row_id, order_id, execution_date, quantity FROM order_executions"""

SYMBOL_TOTALS = """
    SELECT symbol, count(*) AS fills, coalesce(sum(fill.quantity), 0)::BIGINT AS traded_quantity,
        max(fill.execution_date) AS last_fill_at
    FROM order_executions fill LEFT JOIN order_log USING (order_id) GROUP BY symbol"""

MATCHED_FILLS = """
    SELECT execution_id, fill.order_id, fill.quantity, placed.order_id IS NOT NULL AS matched, symbol, user_id,
        epoch_us(fill.execution_date) - epoch_us(placed.execution_date) AS delay_us
    FROM order_executions fill LEFT JOIN order_log placed ON placed.order_id = fill.order_id
        AND abs(epoch_us(fill.execution_date) - epoch_us(placed.execution_date)) <= 3600000000
    WHERE fill.execution_date IS NOT NULL"""

_USER_FITS = "coalesce(user_id BETWEEN -2147483648 AND 2147483647, true)"

EXTENDED_DATABASE_LOG = f"""{_processed_orders_ctes(f"(FROM order_requests WHERE {_USER_FITS})")},
    earlier AS (
        FROM order_log WHERE length(order_type) <= 30 AND coalesce(length(symbol) <= 10, true) AND {_USER_FITS}),
    taken AS (SELECT order_id FROM earlier UNION ALL SELECT order_id FROM order_executions UNION ALL SELECT 0)
    SELECT order_id, false AS is_new, execution_date, order_type, quantity, execution_price, symbol, user_id,
        complete_batch_date, (SELECT count(*) FROM order_executions WHERE order_id = earlier.order_id) AS fills
    FROM earlier
    UNION ALL
    SELECT order_id + (SELECT max(order_id) FROM taken), true, execution_date, order_type, quantity,
        round(execution_price, 2)::DECIMAL(5, 2), symbol, user_id, NULL, fills
    FROM logged"""
