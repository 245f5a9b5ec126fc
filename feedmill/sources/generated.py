"""Synthetic sources: random orders for load tests, and clock ticks."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.draws import DEFAULT_SEED, random_int, element_at_index
from feedmill.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
    duration_to_micros,
    utc_now,
)
from feedmill.schemas import ORDER_TYPES, PRICE_TYPE, UNASSIGNED_ID

# Possible values for generated orders; each range excludes its upper bound.
TEST_SYMBOLS = ("APPL", "GOOG", "IBM", "YAH")
TEST_PRICE_LIMIT = 100
TEST_USERS = range(0, 2**31 - 1)
TEST_QUANTITIES = range(100, 600)


def generate_orders(
    spark: SparkSession,
    num_orders: int,
    seed: int = DEFAULT_SEED,
    made_at: datetime | None = None,
) -> DataFrame:
    """Generate ``num_orders`` random orders with unassigned IDs, numbered by ``seq`` from 1.

    Random values depend only on the seed and ``seq``. Orders are timestamped with ``made_at`` (UTC),
    which defaults to the query execution time.
    """
    seq, field_counter = F.col("id"), count()

    def random_below(upper_bound: int) -> Column:
        return random_int(upper_bound, seed, next(field_counter), seq)

    # Sample prices in half cents so that, after rounding, each endpoint is half as likely as any other value.
    cents = F.floor((random_below(TEST_PRICE_LIMIT * 200) + 1) / 2)
    return spark.range(1, num_orders + 1).select(
        seq.alias("seq"),
        F.lit(UNASSIGNED_ID).cast("bigint").alias("order_id"),
        (
            F.lit(made_at.isoformat()).cast("timestamp_ntz") if made_at else utc_now()
        ).alias("execution_date"),
        element_at_index(ORDER_TYPES, random_below(len(ORDER_TYPES))).alias(
            "order_type"
        ),
        (cents.cast("decimal(5,0)") * Decimal("0.01"))
        .cast(PRICE_TYPE)
        .alias("execution_price"),
        element_at_index(TEST_SYMBOLS, random_below(len(TEST_SYMBOLS))).alias("symbol"),
        (TEST_USERS.start + random_below(len(TEST_USERS))).alias("user_id"),
        (TEST_QUANTITIES.start + random_below(len(TEST_QUANTITIES)))
        .cast("int")
        .alias("quantity"),
    )


def stream_wall_clock(spark: SparkSession, every_seconds: int = 1) -> DataFrame:
    """Return a stream that emits the current UTC time as ``tick``, once per interval from its start.

    Union it with another stream as a heartbeat to trigger micro-batches while that stream is idle.
    """
    rate_stream = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", 1)
        .option("numPartitions", 1)
        .load()
    )
    ticks = rate_stream.filter(F.col("value") % every_seconds == 0)
    return ticks.select(from_epoch_micros(F.unix_micros("timestamp")).alias("tick"))


def build_replay_clock(timestamps: DataFrame, horizon: timedelta) -> DataFrame:
    """Generate one ``tick`` per whole second, covering at least ``horizon`` after each input timestamp.

    ``timestamps`` has a single column. Idle periods are skipped, so long gaps do not increase the output size.
    """
    bucket_micros = (
        duration_to_micros(horizon) // MICROS_PER_SECOND + 2
    ) * MICROS_PER_SECOND
    start = floor_to_multiple(epoch_micros(timestamps[0]), bucket_micros)
    buckets = timestamps.select(
        F.explode(F.array(start, start + bucket_micros)).alias("start")
    ).distinct()
    ticks = F.sequence(
        "start", F.col("start") + (bucket_micros - 1), F.lit(MICROS_PER_SECOND)
    )
    return buckets.select(F.explode(ticks).alias("second")).select(
        from_epoch_micros(F.col("second")).alias("tick")
    )
