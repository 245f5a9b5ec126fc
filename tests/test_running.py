"""Test that blockwise running aggregates match a standard window without sending an entire key to one task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedmill.operators import running
from feedmill.operators.running import (
    number_rows,
    running_count,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tests.support import get_final_plan, collect_sorted_rows, settings


@pytest.fixture
def events(spark):
    """Return skewed events: half share a null key and one timestamp, a quarter share another key, the rest vary."""
    return spark.range(6_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 4 = 1 THEN 'busy' ELSE string(id % 401) END AS key",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000007' + make_dt_interval(0, 0, 0, id % 2 * hash(id) % 50) AS time",
        "nullif(hash(id, 1) % 9, 0) AS amount",
    )


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("rows_per_block", [running.ROWS_PER_BLOCK, 25])
def test_running_aggregates_match_window_functions(
    events, by, rows_per_block, monkeypatch
):
    monkeypatch.setattr(running, "ROWS_PER_BLOCK", rows_per_block)
    amount = F.col("amount")
    actual_df = with_running_aggregates(
        events,
        {
            "place": running_count(),
            "sum": running_sum(amount),
            "lowest_before": running_min(amount, inclusive=False),
        },
        {"peak": running_max(F.col("sum"))},
        order=["time", "id"],
        by=by,
    )
    window = Window.partitionBy(*by).orderBy("time", "id")
    expected_df = events.select(
        "*",
        F.row_number().over(window).alias("place"),
        F.coalesce(F.sum(amount).over(window), F.lit(0)).alias("sum"),
        F.min(amount)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("lowest_before"),
    ).withColumn("peak", F.max("sum").over(window))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_hot_key_is_split_across_partitions(spark, events):
    with settings(spark, adaptive_coalescePartitions_enabled=False):
        counted_df = with_running_aggregates(
            events, {"place": running_count()}, order=["time", "id"], by=["key"]
        )
        partition_counts = (
            counted_df.filter("place > 0")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 3_000


def test_aggregation_steps_share_one_shuffle(events):
    wide_df = events.withColumn("payload", F.sha1(F.col("id").cast("string")))
    steps = {"place": running_count()}, {
        "peak": running_max(F.col("place") * F.col("amount"))
    }
    plan = get_final_plan(with_running_aggregates(wide_df, *steps, order=["id"]))
    main_branch = plan[: plan.index("BroadcastQueryStage")]
    assert main_branch.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("size", [0, 1, 45, 1_000])
def test_row_numbers_are_consecutive_from_start_value(spark, size):
    df = (
        spark.range(size)
        .select((F.col("id") * F.col("id") - 500).alias("arrival"))
        .repartition(5)
    )
    assert collect_sorted_rows(number_rows(df, ["arrival"], "number", 11)) == [
        (i * i - 500, i + 11) for i in range(size)
    ]
