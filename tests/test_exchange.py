"""Tests for order processing rules and behaviour across batches, restarts and failures."""

import math
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedmill.folders import empty_dataframe
from feedmill.functions.times import utc_now
from feedmill.operators.audit import reconcile
from feedmill.operators.gateway import parse_orders
from feedmill.operators.orders import split_into_fills, throttle
from feedmill.sinks.database import ORDER_TABLE, configured_database
from feedmill.sources.generated import generate_orders
from tests.support import MONDAY, timestamp_at, make_df, collect_sorted_rows


def make_order_request(arrival_no, quantity=300, order_type="LIMIT"):
    return (
        arrival_no,
        MONDAY,
        -1,
        MONDAY,
        order_type,
        Decimal("10.005"),
        "IBM",
        7,
        quantity,
    )


def make_order_log_row(order_id, seconds=0, symbol="IBM"):
    return (
        order_id,
        timestamp_at(seconds),
        "LIMIT",
        300,
        Decimal("1.50"),
        symbol,
        7,
        None,
    )


def fail_write(df, load_id):
    raise OSError("disk full")


def test_fill_sizes_are_uniform_and_independent(spark):
    orders_df = spark.range(12_800).select(
        F.col("id").alias("order_id"), F.lit(14).alias("quantity")
    )
    fill_sizes_df = (
        split_into_fills(orders_df, utc_now())
        .groupBy("order_id")
        .pivot("fill_no", [1, 2, 3])
        .sum("quantity")
    )
    triple_counts = Counter(row[1:] for row in fill_sizes_df.collect())
    assert set(triple_counts) == {
        (a, b, c) for a in range(4) for b in range(4) for c in range(4)
    }
    assert all(
        abs(count - 200) < 4 * math.sqrt(200) for count in triple_counts.values()
    )


def test_generated_orders_are_deterministic_and_uniformly_distributed(spark):
    size = 20_000
    orders = generate_orders(spark, size, seed=1, made_at=MONDAY).collect()
    assert generate_orders(spark, 7, seed=1, made_at=MONDAY).collect() == orders[:7]
    assert generate_orders(spark, 7, seed=2, made_at=MONDAY).collect() != orders[:7]
    pair_counts = Counter((order.order_type, order.symbol) for order in orders)
    assert len(pair_counts) == 20 and all(
        abs(count - size / 20) <= 1.5 * math.sqrt(size)
        for count in pair_counts.values()
    )
    assert {order.quantity for order in orders} == set(range(100, 600))
    assert all(
        0 <= order.execution_price <= 100 and 0 <= order.user_id < 2**31 - 1
        for order in orders
    )
    assert float(
        sum(order.execution_price for order in orders)
    ) / size == pytest.approx(50, abs=1)


def test_throttle_matches_sequential_queue_simulation(spark):
    arrivals = [
        (arrival_no, timestamp_at(arrival_no * 37 % 23 * 0.5 + arrival_no // 50 * 60))
        for arrival_no in range(400)
    ]
    release_times = [arrivals[0][1]]
    for _, received_at in arrivals[1:]:
        release_times.append(
            max(received_at, release_times[-1] + (timestamp_at(1) - timestamp_at(0)))
        )
    throttled_df = throttle(make_df(spark, "order_requests", arrivals))
    assert collect_sorted_rows(throttled_df, "arrival_no", "release_at") == list(
        enumerate(release_times)
    )


def make_order_message(arrival_no, price):
    body = f'{{"orderType":3,"executionPrice":{price},"symbol":"IBM","userId":7,"quantity":300}}'
    return arrival_no, MONDAY, "order", body


def test_prices_are_rounded_from_exact_decimal_literals(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1005e-3": Decimal("1.01"),
        "1.004" + "9" * 45: Decimal("1.00"),
        "999.994" + "9" * 45: Decimal("999.99"),
        "1e-999999999": Decimal("0.00"),
        "1e999999999": None,
        "999.995": None,
        '"1"': None,
    }
    messages_df = make_df(
        spark,
        "gateway_messages",
        [make_order_message(*entry) for entry in enumerate(expected)],
    )
    assert collect_sorted_rows(
        parse_orders(messages_df), "arrival_no", "execution_price"
    ) == list(enumerate(expected.values()))


def test_order_with_trailing_data_is_malformed(spark):
    *metadata, body = make_order_message(1, 2)
    malformed_rows = [
        (*metadata, body + suffix)
        for suffix in (',{"__end__":true}]} garbage', f'],"items":[{body}')
    ]
    assert (
        collect_sorted_rows(
            parse_orders(make_df(spark, "gateway_messages", malformed_rows)), "reason"
        )
        == [("malformed",)] * 2
    )


def test_database_load_quarantines_oversized_values_and_recovers_from_key_conflict(
    spark, folder, monkeypatch
):
    edge_case_row = (
        2,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        "",
        None,
        None,
        None,
        2**40,
        date(2024, 3, 10),
    )
    orders_df = make_df(
        spark,
        "order_log",
        [
            make_order_log_row(1),
            edge_case_row,
            make_order_log_row(3, symbol="ELEVENCHARS"),
        ],
    )
    with configured_database(spark) as database:
        database.sink(ORDER_TABLE)(orders_df.filter("order_id = 1"), 0)
        # The first read of existing keys misses that row, simulating a task that was lost after committing.
        read_range = database._read_range
        stale_reads = [empty_dataframe(spark, ORDER_TABLE.schema)]
        monkeypatch.setattr(
            database,
            "_read_range",
            lambda *args: stale_reads.pop() if stale_reads else read_range(*args),
        )
        database.load_logs(
            orders_df, make_df(spark, "order_executions", []), folder, "monday"
        )
        assert collect_sorted_rows(database.read(ORDER_TABLE)) == [
            make_order_log_row(1),
            edge_case_row,
        ]
    assert collect_sorted_rows(
        spark.read.parquet((folder / "order_log").path), "order_id", "reason"
    ) == [(3, "symbol_too_long")]
