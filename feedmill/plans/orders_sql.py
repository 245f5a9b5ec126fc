"""DuckDB SQL equivalents of the plans in :mod:`feedmill.plans.orders`."""

from feedmill.plans.common_sql import TYPE_LIST, top_k_sql

NUMBERED_ORDERS = """
    SELECT arrival_no, row_number() OVER (ORDER BY arrival_no) AS order_id, symbol, user_id, quantity
    FROM order_requests"""

REJECTED_ORDERS = f"""
    SELECT arrival_no,
        CASE WHEN order_type IS NULL OR order_type NOT IN ({TYPE_LIST}) THEN 'bad_type'
            WHEN length(symbol) > 10 THEN 'bad_symbol'
            WHEN abs(round(execution_price, 2)) > 999.99 THEN 'bad_price'
            WHEN quantity IS NULL OR quantity < 3 THEN 'unfillable' END AS reason,
        reason = 'unfillable' AS loggable, user_id, quantity
    FROM order_requests WHERE reason IS NOT NULL"""

DUPLICATE_ORDERS = """
    SELECT arrival_no, first(arrival_no) OVER copies AS first_arrival_no, row_number() OVER copies AS copy_no,
        epoch_us(received_at) - epoch_us(first(received_at) OVER copies) AS delay_us
    FROM order_requests
    WINDOW copies AS (
        PARTITION BY execution_date, order_type, execution_price, symbol, user_id, quantity ORDER BY arrival_no)
    QUALIFY copy_no > 1"""

THROTTLED_ORDERS = """
    WITH slotted AS (SELECT *, to_seconds(row_number() OVER (ORDER BY arrival_no)) AS slot FROM order_requests)
    SELECT arrival_no, received_at, max(received_at - slot) OVER (ORDER BY arrival_no) + slot AS release_at,
        epoch_us(release_at) - epoch_us(received_at) AS wait_us
    FROM slotted"""

FILL_STATUS = """
    SELECT order_id, placed.quantity, count(execution_id) AS fills,
        coalesce(list(fill.quantity ORDER BY execution_id) FILTER (fill.quantity IS NOT NULL), []) AS fill_sizes,
        coalesce(sum(fill.quantity), 0)::BIGINT AS filled_quantity, placed.quantity - filled_quantity AS open_quantity,
        max(fill.execution_date) AS last_fill_at
    FROM order_log placed LEFT JOIN order_executions fill USING (order_id) GROUP BY order_id, placed.quantity"""

LOG_PROBLEMS = """
    WITH checked AS (
        SELECT order_id, count(execution_id) - CASE WHEN placed.quantity >= 3 THEN 3 ELSE 0 END AS surplus,
            count(execution_id) FILTER (
                placed.quantity >= 3 AND coalesce(fill.quantity NOT BETWEEN 0 AND placed.quantity // 3 - 1, true)
            ) AS bad_sizes,
            count(*) FILTER (fill.execution_date < placed.execution_date) AS early
        FROM order_log placed LEFT JOIN order_executions fill USING (order_id) GROUP BY order_id, placed.quantity)
    SELECT * FROM (
        SELECT order_id, 'no_order' AS problem, count(*) AS cnt
        FROM order_executions ANTI JOIN order_log USING (order_id) GROUP BY order_id
        UNION ALL SELECT order_id, 'missing_fills', -surplus FROM checked
        UNION ALL SELECT order_id, 'extra_fills', surplus FROM checked
        UNION ALL SELECT order_id, 'bad_size', bad_sizes FROM checked
        UNION ALL SELECT order_id, 'before_order', early FROM checked)
    WHERE cnt > 0"""

ID_GAPS = """
    WITH gaps AS (
        SELECT lag(order_id, 1, 0) OVER (ORDER BY order_id) + 1 AS first_id, order_id - 1 AS last_id
        FROM order_log WHERE order_id >= 1 QUALIFY first_id <= last_id)
    SELECT first_id, last_id, last_id - first_id + 1 AS missing, count(execution_id) AS orphan_fills
    FROM gaps LEFT JOIN order_executions ON order_id BETWEEN first_id AND last_id GROUP BY first_id, last_id"""

DAILY_TOTALS = """
    SELECT CASE grouping(day, symbol) WHEN 0 THEN 'symbol' WHEN 1 THEN 'day' ELSE 'all' END AS level, day, symbol,
        count(*) AS fills, coalesce(sum(size), 0)::BIGINT AS traded_quantity,
        coalesce(sum(size * execution_price), 0)::DECIMAL(28, 2) AS turnover
    FROM (SELECT order_id, execution_date::DATE AS day, quantity AS size FROM order_executions)
    LEFT JOIN order_log USING (order_id) GROUP BY ROLLUP (day, symbol)"""

HOURLY_BARS = """
    SELECT symbol, date_trunc('hour', fill.execution_date) AS hour_start,
        first(execution_price ORDER BY fill.execution_date, execution_id) AS open_price,
        max(execution_price) AS high_price, min(execution_price) AS low_price,
        last(execution_price ORDER BY fill.execution_date, execution_id) AS close_price,
        count(*) AS trades, sum(fill.quantity)::BIGINT AS volume,
        sum(fill.quantity * execution_price)::DOUBLE / volume AS mean_price
    FROM order_executions fill JOIN order_log USING (order_id)
    WHERE fill.quantity > 0 AND fill.execution_date IS NOT NULL AND symbol IS NOT NULL AND execution_price IS NOT NULL
    GROUP BY symbol, hour_start"""

TOP_TRADERS = f"""
    WITH traders AS (
        SELECT symbol, user_id, sum(fill.quantity)::BIGINT AS traded_quantity, count(DISTINCT order_id) AS orders,
            traded_quantity / sum(traded_quantity) OVER (PARTITION BY symbol) AS share
        FROM order_executions fill JOIN order_log USING (order_id)
        WHERE fill.quantity > 0 AND symbol IS NOT NULL AND user_id IS NOT NULL GROUP BY symbol, user_id)
    SELECT symbol, rank, user_id, traded_quantity, orders, share
    FROM {top_k_sql("traders", "symbol", order="traded_quantity DESC, user_id")}"""

USER_STATEMENTS = """
    SELECT execution_id, user_id, row_number() OVER so_far AS fill_seq, fill.quantity,
        (sum(coalesce(fill.quantity, 0)) OVER so_far)::BIGINT AS running_quantity
    FROM order_executions fill JOIN order_log USING (order_id) WHERE user_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY fill.execution_date NULLS LAST, execution_id)"""
