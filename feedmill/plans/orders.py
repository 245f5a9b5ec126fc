"""Reports on order requests and on the order and execution logs of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators import audit, orders, trades
from feedmill.sources.tables import read_table


def number_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive order IDs to all requests in arrival order."""
    numbered = orders.assign_ids(_read_requests(spark, data_dir))
    return numbered.select("arrival_no", "order_id", "symbol", "user_id", "quantity")


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that cannot be logged or cannot be split into fills, with the rejection reason."""
    invalid_requests = orders.find_invalid_requests(_read_requests(spark, data_dir))
    return invalid_requests.select(
        "arrival_no", "reason", "loggable", "user_id", "quantity"
    )


def resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order requests. Processing gives each duplicate its own ID and fills."""
    return orders.find_duplicate_requests(_read_requests(spark, data_dir))


def throttle_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's release time under a rate limit of one order per second."""
    return orders.throttle(_read_requests(spark, data_dir))


def order_fill_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fills and remaining open quantity of each logged order."""
    return trades.compute_fill_status(*_read_logs(spark, data_dir))


def reconcile_order_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order and execution logs and return orders that violate a processing rule."""
    return audit.reconcile(*_read_logs(spark, data_dir))


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID ranges missing from the order log, whose IDs should be consecutive from 1."""
    return audit.find_id_gaps(*_read_logs(spark, data_dir))


def daily_trade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fills, traded quantity and turnover by day and symbol, with daily subtotals and a grand total."""
    return trades.compute_daily_totals(*_read_logs(spark, data_dir))


def symbol_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly price and volume (OHLCV) bars per symbol."""
    return trades.compute_hourly_bars(*_read_logs(spark, data_dir))


def top_traders_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 users by traded quantity for each symbol."""
    return trades.rank_top_traders(*_read_logs(spark, data_dir))


def user_running_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's fills with a running total of traded quantity."""
    return trades.build_user_statements(*_read_logs(spark, data_dir))


def approx_fill_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of order-to-fill latency per order type."""
    return trades.delay_quantiles(*_read_logs(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_requests")


def _read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_log"), read_table(
        spark, data_dir, "order_executions"
    )
