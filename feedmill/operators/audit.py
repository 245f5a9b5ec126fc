"""Reconciliation of the order log with the execution log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.aggregates import total
from feedmill.operators.orders import FILLS_PER_ORDER, is_fillable
from feedmill.operators.running import running_max, with_running_aggregates
from feedmill.scratch import materialize


def reconcile(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Return one row per order id and violated rule (``problem``), with the number of affected fills (``cnt``).

    The problems are ``no_order``, ``missing_fills``, ``extra_fills``, ``bad_size`` and ``before_order``.
    """
    order_qty = F.col("ordered")
    quantity = F.col("quantity")
    order_details = orders.select(
        "order_id",
        quantity.alias("ordered"),
        F.col("execution_date").alias("placed_at"),
    )
    is_valid_size = (
        quantity.isNotNull()
        & (quantity >= 0)
        & (quantity < F.floor(order_qty / FILLS_PER_ORDER))
    )
    checked_fills = fills.join(order_details, "order_id", "left").select(
        "order_id",
        F.lit(1).alias("surplus"),
        (is_fillable(order_qty) & ~is_valid_size).alias("bad_size"),
        (F.col("execution_date") < F.col("placed_at")).alias("before_order"),
    )
    # Add the orders with a union, because a full outer join cannot split a skewed order id across tasks.
    expected_fills = order_details.select(
        "order_id",
        F.when(is_fillable(order_qty), -FILLS_PER_ORDER).otherwise(0).alias("surplus"),
        F.lit(True).alias("logged"),
    )
    is_logged = F.count("logged") > 0
    fill_count_diff = F.sum("surplus")
    violation_counts = {
        "no_order": F.when(~is_logged, fill_count_diff),
        "missing_fills": F.when(is_logged, -fill_count_diff),
        "extra_fills": F.when(is_logged, fill_count_diff),
        "bad_size": F.count_if("bad_size"),
        "before_order": F.count_if("before_order"),
    }
    return (
        checked_fills.unionByName(expected_fills, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(*(count.alias(problem) for problem, count in violation_counts.items()))
        .unpivot("order_id", list(violation_counts), "problem", "cnt")
        .filter(F.col("cnt") > 0)
    )


def find_id_gaps(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Find gaps in the order log's id sequence, starting at 1, and count the orphan fills in each.

    Every id in either log is labelled with the preceding logged id, so a gap is identified by its
    boundaries without enumerating the missing ids.
    """
    order_id = F.col("order_id")
    is_logged = F.col("logged")
    previous_id = F.coalesce("previous", F.lit(0))
    all_ids = orders.select(order_id, F.lit(True).alias("logged")).union(
        fills.select(order_id, F.lit(False))
    )
    id_stats = (
        all_ids.filter(order_id >= 1)
        .groupBy("order_id")
        .agg(
            F.bool_or(is_logged).alias("logged"), F.count_if(~is_logged).alias("fills")
        )
    )
    with_previous_id = with_running_aggregates(
        materialize(id_stats),
        {"previous": running_max(F.when(is_logged, order_id), inclusive=False)},
        order=["order_id"],
    )
    return (
        with_previous_id.filter(~is_logged | (order_id - previous_id > 1))
        .groupBy((previous_id + 1).alias("first_id"))
        .agg(
            F.max(F.when(is_logged, order_id - 1)).alias("last_id"),
            total(F.when(~is_logged, F.col("fills"))).alias("orphan_fills"),
        )
        .filter(F.col("last_id").isNotNull())
        .select(
            "first_id",
            "last_id",
            (F.col("last_id") - F.col("first_id") + 1).alias("missing"),
            "orphan_fills",
        )
    )


def find_underfilled_orders(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Return fillable orders with missing fills, along with their current fill count (``fills``)."""
    fill_counts = fills.groupBy("order_id").agg(F.count("*").alias("fills"))
    orders_with_counts = (
        orders.filter(is_fillable(F.col("quantity")))
        .join(fill_counts, "order_id", "left")
        .fillna(0, ["fills"])
    )
    return orders_with_counts.filter(F.col("fills") < FILLS_PER_ORDER)


def get_completion_dates(fills: DataFrame) -> DataFrame:
    """Return the latest fill date (``completed_on``) for each order id whose fills are all logged and dated."""
    return (
        fills.groupBy("order_id")
        .agg(
            F.count("execution_date").alias("dated"),
            F.max("execution_date").cast("date").alias("completed_on"),
        )
        .filter(F.col("dated") >= FILLS_PER_ORDER)
        .drop("dated")
    )
