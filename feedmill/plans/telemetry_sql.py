"""DuckDB SQL equivalents of the plans in :mod:`feedmill.plans.telemetry`."""

EVEN_SUMS = """
    SELECT 'range' AS source, 50::BIGINT AS numbers, 2550::BIGINT AS total
    UNION ALL
    SELECT 'quantities', count(*), coalesce(sum(quantity), 0)::BIGINT FROM order_requests WHERE quantity % 2 = 0"""

MERGED_TELEMETRY = """
    SELECT 'sample' AS kind, * FROM sensor_samples UNION ALL BY NAME SELECT 'status' AS kind, * FROM status_messages"""

SENSOR_MINUTES = f"""
    SELECT sensor_id, time_ms - (time_ms % 60000 + 60000) % 60000 AS minute_ms,
        count(*) FILTER (kind = 'sample') AS samples, count(*) FILTER (kind = 'status') AS statuses,
        min(reading) FILTER (isfinite(reading)) AS min_reading, max(reading) FILTER (isfinite(reading)) AS max_reading,
        avg(reading) FILTER (isfinite(reading)) AS mean_reading
    FROM (SELECT DISTINCT * FROM ({MERGED_TELEMETRY})) GROUP BY sensor_id, minute_ms"""

SAMPLES_WITH_HEARTBEATS = """
    WITH paused AS (
        SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY sensor_id ORDER BY time_ms) > 90000 AS after_pause
        FROM sensor_samples),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sensor_id ORDER BY time_ms) AS stretch FROM paused)
    SELECT 'sample' AS kind, * FROM sensor_samples
    UNION ALL
    SELECT 'heartbeat', sensor_id, unnest(generate_series(min(time_ms), max(time_ms), 5000)), NULL
    FROM numbered GROUP BY sensor_id, stretch"""

SAMPLES_WITH_STATUS = """
    SELECT sample.*, message.time_ms AS status_ms, status
    FROM sensor_samples sample ASOF LEFT JOIN (
        SELECT sensor_id, time_ms, max(text) AS status FROM status_messages WHERE text IS NOT NULL GROUP BY ALL
    ) message ON sample.sensor_id = message.sensor_id AND sample.time_ms >= message.time_ms"""
