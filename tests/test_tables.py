"""Test persistent tables and scratch storage under batch retries and failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmill import scratch
from feedmill.sinks.branches import fan_out
from feedmill.sinks.tables import BatchLog, KeyedTable, PartitionedTable, SnapshotStore
from feedmill.stores.posts import AuthorProfiles, DailyWordCounts, PostStore
from tests.support import MONDAY, timestamp_at, make_df, collect_sorted_rows

WORD_COUNTS_SCHEMA = "word string, cnt bigint"


def test_batch_log_ignores_duplicate_batch_ids(spark, folder):
    log = BatchLog(folder / "log", WORD_COUNTS_SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    for batch_id, word in [(0, "a"), ("late-1", "b"), (0, "c")]:
        log.append(make_df(spark, WORD_COUNTS_SCHEMA, [(word, 1)]), batch_id)
    assert collect_sorted_rows(log.read()) == [("a", 1), ("b", 1)]
    assert collect_sorted_rows(log.read_batches("late-1")) == [("b", 1)]


def test_failed_batch_commits_no_rows(spark, folder):
    log = BatchLog(folder, "id bigint")
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "lost task").isNull()
    )
    with pytest.raises(Exception, match="lost task"):
        log.append(failing_df, 0)
    assert not log.has(0)
    log.append(spark.range(100), 0)
    assert spark.read.parquet(folder.path).count() == 100


@pytest.mark.parametrize("name", ["", "../up", "a/b", "x=y", "*"])
def test_batch_log_rejects_unsafe_batch_names(spark, folder, name):
    with pytest.raises(ValueError, match="batch name"):
        BatchLog(folder, "id bigint").append(spark.range(1), name)


def test_snapshot_store_expires_only_snapshots_from_current_run(spark, folder):
    SnapshotStore(folder, "id bigint").save(spark.range(1), 8)
    snapshots = SnapshotStore(folder, "id bigint")
    for batch_id in (9, 10, 11):
        snapshots.save(spark.range(batch_id, batch_id + 1), batch_id)
    assert snapshots.numbers() == [8, 10, 11]
    assert (
        collect_sorted_rows(snapshots.latest()),
        collect_sorted_rows(snapshots.latest(before=11)),
    ) == ([(11,)], [(10,)])


def test_keyed_table_compacts_and_handles_duplicate_and_late_batches(spark, folder):
    def open_table():
        return KeyedTable(
            folder,
            WORD_COUNTS_SCHEMA,
            lambda df: df.groupBy("word").agg(F.sum("cnt").alias("cnt")),
            2,
        )

    table = open_table()
    for batch_id in (0, 1, 1, 6, 3, 0, 2):
        table.merge(
            make_df(spark, WORD_COUNTS_SCHEMA, [("all", 1), (f"w{batch_id % 2}", 10)]),
            batch_id,
        )
    expected = [("all", 5), ("w0", 30), ("w1", 20)]
    assert collect_sorted_rows(open_table().read()) == expected
    assert len({Path(path).parent for path in open_table().read().inputFiles()}) == 2
    table.compact()
    assert collect_sorted_rows(open_table().read()) == expected


def test_partition_overwrite_from_same_table_is_idempotent(spark, folder):
    table = PartitionedTable(folder, WORD_COUNTS_SCHEMA, "word")
    table.replace(make_df(spark, WORD_COUNTS_SCHEMA, [("a", 1), ("b", 1)]), "start")
    original_df = table.read()
    for _ in range(2):
        table.replace(
            table.read().filter("word = 'a'").withColumn("cnt", F.col("cnt") * 2),
            "doubling",
        )
    assert collect_sorted_rows(
        PartitionedTable(folder, WORD_COUNTS_SCHEMA, "word").read()
    ) == [("a", 2), ("b", 1)]
    assert collect_sorted_rows(original_df) == [("a", 1), ("b", 1)]


def test_late_post_rewrites_only_its_day_partition(spark, folder):
    def make_post(day, text):
        return {
            "created_at": f"Mon Mar 0{day} 10:00:00 +0000 2024",
            "received_at": MONDAY,
            "text": text,
        }

    table = DailyWordCounts(folder)
    table.apply(
        make_df(spark, "posts", [make_post(4, "old old"), make_post(5, "next")]),
        "first",
    )
    unaffected_files = {
        path for path in table.read().inputFiles() if "day=2024-03-05" in path
    }
    for _ in range(2):
        table.apply(make_df(spark, "posts", [make_post(4, "old late")]), "second")
    expected = [
        (date(2024, 3, 4), "late", 1),
        (date(2024, 3, 4), "old", 3),
        (date(2024, 3, 5), "next", 1),
    ]
    assert collect_sorted_rows(table.read()) == expected
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


def test_deletes_persist_across_loads(spark, folder):
    def make_post(arrival_no, post_id, text):
        return (
            arrival_no,
            1,
            timestamp_at(arrival_no),
            f'{{"id":{post_id},"text":"{text}"}}',
        )

    def make_delete(arrival_no, post_id):
        return (
            arrival_no,
            1,
            timestamp_at(arrival_no),
            f'{{"delete":{{"status":{{"id":{post_id}}}}}}}',
        )

    loads = [
        [make_post(9, 1, "newer"), make_post(2, 2, "doomed"), make_delete(3, 3)],
        [
            make_post(4, 1, "older"),
            make_delete(5, 2),
            make_post(6, 3, "deleted in advance"),
        ],
    ]
    for batch_id in (0, 1, 1):
        PostStore(folder).apply(
            make_df(spark, "feed_records", loads[batch_id]), batch_id
        )
        PostStore(folder).compact()
    assert collect_sorted_rows(PostStore(folder).read()) == [
        (1, 9, "newer", 2, timestamp_at(4))
    ]


def test_late_post_does_not_overwrite_newer_profile(spark, folder):
    loads = [
        [{"arrival_no": 1, "id": 20, "user": {"id": 7, "screen_name": "new"}}],
        [
            {
                "arrival_no": 2,
                "id": 10,
                "user": {"id": 7, "screen_name": "old", "location": "Oldtown"},
            }
        ],
    ]
    for batch_id in (0, 1, 1):
        AuthorProfiles(folder).apply(make_df(spark, "posts", loads[batch_id]), batch_id)
    assert collect_sorted_rows(AuthorProfiles(folder).read()) == [
        (7, "new", None, None, None, 20, 2)
    ]


def test_fan_out_sends_same_rows_to_all_sinks_and_propagates_errors(spark):
    received_batches = []

    def record_batch(batch_df, batch_id):
        received_batches.append((batch_id, collect_sorted_rows(batch_df)))

    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        fan_out(spark.range(3), 7, [record_batch, fail_batch, record_batch])
    assert received_batches == [(7, [(0,), (1,), (2,)])] * 2


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_path = get_first_input_file(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope():
        scoped_path = get_first_input_file(scratch.materialize(spark.range(1)))
        assert (
            scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_path.exists()
        )
    assert outer_path.exists() and not scoped_path.exists()


def test_scratch_folder_raises_on_cluster_without_shared_storage(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.feedmill.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.scratch_folder(spark, "step")
