"""Validation, id assignment and fill generation for incoming orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.draws import DEFAULT_SEED, random_int
from feedmill.functions.times import (
    epoch_micros,
    from_epoch_micros,
    duration_to_micros,
    micros_between,
)
from feedmill.operators.running import (
    number_rows,
    running_count,
    running_max,
    running_min,
    with_running_aggregates,
)
from feedmill.schemas import MAX_SYMBOL_LENGTH, ORDER_TYPES, PRICE_TYPE

FILLS_PER_ORDER = 3

# Requests that match on these columns are duplicates of the same order.
ORDER_CONTENT = (
    "execution_date",
    "order_type",
    "execution_price",
    "symbol",
    "user_id",
    "quantity",
)


def is_fillable(quantity: Column) -> Column:
    """Return whether an order is large enough to be split into fills; false for a null quantity."""
    return quantity.isNotNull() & (quantity >= FILLS_PER_ORDER)


def _rejection_reason(extra_reason: Column | None) -> Column:
    """Return a request's rejection reason, or null if it can be logged. ``extra_reason`` adds log-specific checks."""
    price = F.col("execution_price")
    return (
        F.when(
            F.col("order_type").isNull() | ~F.col("order_type").isin(*ORDER_TYPES),
            "bad_type",
        )
        .when(F.length("symbol") > MAX_SYMBOL_LENGTH, "bad_symbol")
        .when(price.isNotNull() & price.try_cast(PRICE_TYPE).isNull(), "bad_price")
        .otherwise(extra_reason)
    )


def find_invalid_requests(
    requests: DataFrame, extra_reason: Column | None = None
) -> DataFrame:
    """Return invalid requests with their ``reason`` and whether they are still ``loggable``.

    An ``unfillable`` order is assigned an id and logged, but has no fills. Other invalid requests are rejected.
    """
    rejection = _rejection_reason(extra_reason)
    reason = F.coalesce(
        rejection, F.when(~is_fillable(F.col("quantity")), "unfillable")
    )
    return requests.withColumns(
        {"reason": reason, "loggable": rejection.isNull()}
    ).filter(reason.isNotNull())


def filter_accepted_requests(
    requests: DataFrame, extra_reason: Column | None = None
) -> DataFrame:
    """Return the requests that can be logged, with prices rounded to cents (half away from zero)."""
    accepted = requests.filter(_rejection_reason(extra_reason).isNull())
    return accepted.withColumn(
        "execution_price", F.col("execution_price").try_cast(PRICE_TYPE)
    )


def take_until_accepted(requests: DataFrame, limit: int) -> DataFrame:
    """Return the requests that arrive up to and including the ``limit``-th accepted one."""
    first_accepted = (
        filter_accepted_requests(requests)
        .select("arrival_no")
        .orderBy("arrival_no")
        .limit(limit)
    )
    accepted_count, last_arrival = first_accepted.agg(
        F.count("*"), F.max("arrival_no")
    ).first()
    return (
        requests
        if accepted_count < limit
        else requests.filter(F.col("arrival_no") <= F.lit(last_arrival))
    )


def assign_ids(requests: DataFrame, start: int = 1) -> DataFrame:
    """Replace ``order_id`` with consecutive ids in arrival order. Duplicate requests get separate ids."""
    return number_rows(requests, ["arrival_no"], "order_id", start)


def split_into_fills(
    orders: DataFrame,
    filled_at: Column,
    seed: int = DEFAULT_SEED,
    existing_fill_count: Column | int = 0,
) -> DataFrame:
    """Return one row per partial fill of each fillable order: ``order_id``, ``fill_no``, date and ``quantity``.

    Each fill quantity is drawn uniformly from 0 to just under a third of the order, so an order is never filled
    completely. It is deterministic given the seed, order id and fill number. The first
    ``existing_fill_count`` fills of an order are skipped.
    """
    quantity = F.col("quantity")
    fill_no = F.col("fill_no")
    fill_qty = random_int(
        F.floor(quantity / FILLS_PER_ORDER), seed, F.col("order_id"), fill_no
    )
    return (
        orders.filter(is_fillable(quantity))
        .withColumn("fill_no", F.explode(F.lit(list(range(1, FILLS_PER_ORDER + 1)))))
        .filter(fill_no > existing_fill_count)
        .select(
            "order_id",
            "fill_no",
            filled_at.alias("execution_date"),
            fill_qty.cast("int").alias("quantity"),
        )
    )


def find_duplicate_requests(requests: DataFrame) -> DataFrame:
    """Find duplicates of earlier requests, with their occurrence number and delay since the original."""
    aggregates = {
        "copy_no": running_count(),
        "original": running_min(F.struct("arrival_no", "received_at")),
    }
    occurrences = with_running_aggregates(
        requests, aggregates, order=["arrival_no"], by=ORDER_CONTENT
    )
    return occurrences.filter(F.col("copy_no") > 1).select(
        "arrival_no",
        F.col("original.arrival_no").alias("first_arrival_no"),
        "copy_no",
        micros_between(F.col("original.received_at"), F.col("received_at")).alias(
            "delay_us"
        ),
    )


def throttle(
    requests: DataFrame, interval: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Compute each request's release time from a FIFO queue rate-limited to one request per ``interval``.

    Request ``i`` is released at the maximum of ``received(j) + (i - j) * interval`` over all ``j <= i``. This
    reduces to a running maximum of ``received(j) - j * interval``, which avoids simulating the queue row by row.
    """
    received_us = epoch_micros(F.col("received_at"))
    offset_us = F.col("place") * duration_to_micros(interval)
    queue = with_running_aggregates(
        requests.select("arrival_no", "received_at"),
        {"place": running_count()},
        {"head_start": running_max(received_us - offset_us)},
        order=["arrival_no"],
    )
    release_us = F.col("head_start") + offset_us
    return queue.select(
        "arrival_no",
        "received_at",
        from_epoch_micros(release_us).alias("release_at"),
        (release_us - received_us).alias("wait_us"),
    )
