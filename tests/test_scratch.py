"""Test that jobs clean up unused intermediate storage and broadcast only small tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmill.operators.graphs import connected_components, pagerank
from feedmill.operators.words import add_counts
from feedmill.scratch import SHARED_FOLDER_SETTING, materialize_lookup, release
from feedmill.sinks.tables import KeyedTable
from feedmill.stores.posts import DailyWordCounts
from tests.support import (
    timestamp_at,
    get_final_plan,
    make_df,
    collect_sorted_rows,
    settings,
)


def list_scratch_tables(spark):
    return set(Path(spark.conf.get(SHARED_FOLDER_SETTING)).glob("*/step-*"))


@pytest.mark.parametrize(
    ("algorithm", "kept"),
    [(lambda edges_df: pagerank(edges_df, 6), 2), (connected_components, 1)],
)
def test_iterative_algorithms_retain_fixed_number_of_scratch_tables(
    spark, algorithm, kept
):
    existing_tables = list_scratch_tables(spark)
    edges_df = spark.range(20).selectExpr(
        "id AS source", "id + 1 AS target", "1 AS weight", "id AS a", "id + 1 AS b"
    )
    assert algorithm(edges_df).count() >= 20
    assert len(list_scratch_tables(spark) - existing_tables) == kept


def test_only_scratch_tables_are_released(spark, folder):
    spark.range(3).write.parquet((folder / "table").path)
    stored_df = spark.read.parquet((folder / "table").path)
    release(stored_df)
    assert stored_df.count() == 3


@pytest.mark.parametrize(
    ("rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_threshold(
    spark, monkeypatch, rows, join
):
    monkeypatch.setattr("feedmill.scratch.MAX_BROADCAST_ENTRIES", 10)
    with settings(spark, autoBroadcastJoinThreshold=-1):
        assert join in get_final_plan(
            spark.range(100).join(materialize_lookup(spark.range(rows)), "id")
        )


def test_compaction_limits_directory_count_and_preserves_idempotency(spark, folder):
    table = KeyedTable(folder, "word string, cnt bigint", add_counts, fold_every=2)
    batch_df = spark.range(1, numPartitions=1).selectExpr("'aa' AS word", "1L AS cnt")
    for batch_id in [*range(32), 0, 17, 31]:
        table.merge(batch_df, batch_id)
    assert collect_sorted_rows(table.read()) == [("aa", 32)]
    assert sum(path.is_dir() for path in Path(folder.path).rglob("*")) < 10


def test_daily_loads_scan_posts_once(spark, folder):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    posts_df = make_df(
        spark,
        "posts",
        [{"received_at": timestamp_at(day * 86_400), "text": "aa"} for day in range(5)],
    )
    table = DailyWordCounts(folder)
    for day, counts_df in 2 * list(
        table.daily_loads(
            posts_df.mapInArrow(count_scanned_rows, posts_df.schema)
        ).items()
    ):
        table.add(counts_df, day)
    assert collect_sorted_rows(
        table.read().agg(F.count("*").alias("days"), F.max("cnt").alias("most"))
    ) == [(5, 1)]
    assert rows_scanned.value == 5
