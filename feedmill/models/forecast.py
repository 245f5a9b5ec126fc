"""Hourly order forecasts per symbol, based on intraday seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.scratch import materialize_with_metric

HOURS_PER_DAY = 24
# Prior strength: the order count at which a symbol's hourly profile has the same weight as the market's.
MARKET_WEIGHT = 1_000


def forecast_hourly_requests(
    history: DataFrame, market_weight: float = MARKET_WEIGHT
) -> DataFrame:
    """Return the expected request count (``forecast``) for each symbol in ``history`` and each ``hour`` of the day.

    A symbol's mean daily volume is distributed using a weighted average of its own hourly profile and the
    market's. This shrinks the noisy profiles of rarely traded symbols towards the market profile.
    """
    num_days = history.select(F.col("received_at").cast("date")).distinct().count()
    orders_with_symbol = history.filter(F.col("symbol").isNotNull())
    counts, total_orders = materialize_with_metric(
        orders_with_symbol.groupBy("symbol", F.hour("received_at").alias("hour")).agg(
            F.count("*").alias("orders")
        ),
        F.sum("orders"),
    )
    market_profile = counts.groupBy("hour").agg(
        (F.sum("orders") / F.lit(total_orders)).alias("market_share")
    )
    volumes = counts.groupBy("symbol").agg(F.sum("orders").alias("volume"))

    volume = F.col("volume")
    hourly_share = (F.col("orders") + market_weight * F.col("market_share")) / (
        volume + market_weight
    )
    return (
        volumes.withColumn(
            "hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .join(counts, ["symbol", "hour"], "left")
        .join(F.broadcast(market_profile), "hour", "left")
        .fillna(0, ["orders", "market_share"])
        .select("symbol", "hour", (volume / num_days * hourly_share).alias("forecast"))
    )
