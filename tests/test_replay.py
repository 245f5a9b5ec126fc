"""Test that replays and loads deliver every row exactly once, in the requested order."""

import pytest
from pyspark.sql import functions as F

from feedmill.operators.loads import estimate_load_count, split_into_loads
from feedmill.sources.replay import Replay, replay_loads
from tests.support import collect_sorted_rows


@pytest.fixture
def shuffled(spark):
    """Return an unordered DataFrame in which a third of the rows have the same position."""
    return (
        spark.range(900)
        .select("id", F.expr("if(id % 3 = 0, 0, hash(id))").alias("position"))
        .repartition(3)
    )


def assert_ordered_and_complete(loads, source_df):
    assert sorted(row for load in loads for row in load) == collect_sorted_rows(
        source_df
    )
    positions = [[position for _, position in load] for load in loads if load]
    assert len(positions) > 1
    assert all(
        max(earlier) < min(later) for earlier, later in zip(positions, positions[1:])
    )


@pytest.mark.parametrize("count", [2, 7])
def test_split_into_loads_is_ordered_and_complete(shuffled, count):
    assert_ordered_and_complete(
        [
            collect_sorted_rows(load)
            for load in split_into_loads(shuffled, "position", count)
        ],
        shuffled,
    )


def test_replay_emits_one_micro_batch_per_load(shuffled, folder):
    replay = Replay.in_order(shuffled, F.col("position"), loads=4)
    batches = []
    writer = replay.stream().writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
    )
    for _ in replay_loads(replay):
        writer.option("checkpointLocation", folder.path).trigger(
            availableNow=True
        ).start().awaitTermination()
    assert len(batches) == len(replay.loads)
    assert_ordered_and_complete(batches, shuffled)


def test_load_count_is_estimated_from_table_size(spark, shuffled, folder, monkeypatch):
    table_dir = folder / "a table"
    shuffled.write.parquet(table_dir.path)
    monkeypatch.setattr(
        "feedmill.operators.loads.default_batch_bytes",
        lambda _: table_dir.size() // 10 + 1,
    )
    assert estimate_load_count(spark.read.parquet(table_dir.path)) == 10
