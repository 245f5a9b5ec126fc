"""Trading reports over the order log and the execution log.

Both logs grow without bound, so neither has a broadcast hint. Fills are pre-aggregated per order
before the join where possible. The remaining reports join two plain scans, which lets adaptive query
execution split a skewed order with many fills across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.aggregates import total
from feedmill.functions.times import truncate_to_hour, micros_between
from feedmill.operators.ranking import LEADERBOARD_SIZE, top_k, with_share
from feedmill.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from feedmill.scratch import materialize

DELAY_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}


def compute_fill_status(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Return each order's fill count, fill sizes, latest fill date, and filled and open quantities."""
    fill_entry = F.when(
        F.col("quantity").isNotNull(), F.struct("execution_id", "quantity")
    )
    per_order = fills.groupBy("order_id").agg(
        F.count("*").alias("fills"),
        F.sort_array(F.collect_list(fill_entry))["quantity"].alias("fill_sizes"),
        F.sum("quantity").alias("filled_quantity"),
        F.max("execution_date").alias("last_fill_at"),
    )
    joined = orders.select("order_id", "quantity").join(per_order, "order_id", "left")
    return joined.fillna(0, ["fills", "filled_quantity"]).select(
        "order_id",
        "quantity",
        "fills",
        F.coalesce("fill_sizes", F.array()).alias("fill_sizes"),
        "filled_quantity",
        (F.col("quantity") - F.col("filled_quantity")).alias("open_quantity"),
        "last_fill_at",
    )


def compute_daily_totals(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Roll up fill count, quantity and exact turnover at each ``level``: ``symbol`` (per day), ``day`` and ``all``."""
    per_order = fills.groupBy(
        "order_id", F.col("execution_date").cast("date").alias("day")
    ).agg(F.count("*").alias("fills"), F.sum("quantity").alias("quantity"))
    priced_fills = per_order.join(
        orders.select("order_id", "symbol", "execution_price"), "order_id", "left"
    )
    symbol_totals = materialize(
        priced_fills.groupBy("day", "symbol").agg(
            F.sum("fills").alias("fills"),
            total("quantity").alias("traded_quantity"),
            total(F.col("quantity") * F.col("execution_price")).alias("turnover"),
        )
    )
    measures = ("fills", "traded_quantity", "turnover")
    sums = [total(name).alias(name) for name in measures]
    rollup = (
        symbol_totals.withColumn("level", F.lit("symbol"))
        .unionByName(
            symbol_totals.groupBy("day").agg(F.lit("day").alias("level"), *sums),
            allowMissingColumns=True,
        )
        .unionByName(
            symbol_totals.agg(F.lit("all").alias("level"), *sums),
            allowMissingColumns=True,
        )
    )
    return rollup.select("level", *symbol_totals.columns).withColumn(
        "turnover", F.col("turnover").cast("decimal(28,2)")
    )


def compute_hourly_bars(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Compute hourly OHLC bars per symbol, with trade count, volume and volume-weighted average price (VWAP).

    A trade is a fill with an execution date and a positive quantity. Its price comes from its order.
    """
    price = F.col("execution_price")
    sort_key = F.struct("execution_date", "execution_id")
    trades = fills.filter((F.col("quantity") > 0) & F.col("execution_date").isNotNull())
    order_prices = orders.filter(
        F.col("symbol").isNotNull() & price.isNotNull()
    ).select("order_id", "symbol", price)
    per_order = trades.groupBy(
        "order_id", truncate_to_hour(F.col("execution_date")).alias("hour_start")
    ).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.count("*").alias("trades"),
        F.sum("quantity").alias("volume"),
    )
    return (
        per_order.join(order_prices, "order_id")
        .groupBy("symbol", "hour_start")
        .agg(
            F.min_by(price, "first").alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            F.max_by(price, "last").alias("close_price"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
            (F.sum(price * F.col("volume")).cast("double") / F.sum("volume")).alias(
                "mean_price"
            ),
        )
    )


def rank_top_traders(
    orders: DataFrame, fills: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` users by traded quantity per symbol, with their order count and ``share``."""
    per_order = (
        fills.filter(F.col("quantity") > 0)
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("traded"))
    )
    user_orders = orders.filter(
        F.col("symbol").isNotNull() & F.col("user_id").isNotNull()
    )
    traders = materialize(
        per_order.join(user_orders, "order_id")
        .groupBy("symbol", "user_id")
        .agg(F.sum("traded").alias("traded_quantity"), F.count("*").alias("orders"))
    )
    top_traders = top_k(traders, k, [-F.col("traded_quantity"), "user_id"], ["symbol"])
    return with_share(top_traders, traders, "traded_quantity", ["symbol"])


def build_user_statements(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Return each user's fills with a sequence number and running quantity in execution date order, nulls last."""
    user_orders = orders.filter(F.col("user_id").isNotNull()).select(
        "order_id", "user_id"
    )
    user_fills = materialize(fills.join(user_orders, "order_id").drop("order_id"))
    statements = with_running_aggregates(
        user_fills.withColumn("undated", F.col("execution_date").isNull()),
        {
            "fill_seq": running_count(),
            "running_quantity": running_sum(F.col("quantity")),
        },
        order=["undated", "execution_date", "execution_id"],
        by=["user_id"],
    )
    return statements.select(
        "execution_id", "user_id", "fill_seq", "quantity", "running_quantity"
    )


def delay_quantiles(
    orders: DataFrame, fills: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate order-to-fill latency quantiles per order type, with a rank error of at most ``1 / accuracy``."""
    order_times = orders.select(
        "order_id", "order_type", F.col("execution_date").alias("placed_at")
    )
    joined = fills.join(order_times, "order_id").filter(
        F.col("placed_at").isNotNull() & F.col("execution_date").isNotNull()
    )
    delay_us = micros_between(F.col("placed_at"), F.col("execution_date"))
    summary = joined.groupBy("order_type").agg(
        F.count("*").alias("fills"),
        F.percentile_approx(delay_us, list(DELAY_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    )
    return summary.select("order_type", "fills", *quantiles)
