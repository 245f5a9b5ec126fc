"""Tests for the command-line interface, using synthetic input."""

import json

import pytest

from feedmill.cli import main
from feedmill.plans.catalog import all_plans
from feedmill.stores.posts import DailyWordCounts
from tests.support import MONDAY, FileStreamSource, collect_sorted_rows


@pytest.fixture
def run_job(spark, job_folders):
    output, checkpoint = job_folders
    return lambda *args: main(
        [*args, "--output", output.path, "--checkpoint", checkpoint.path], spark
    )


def test_list_describes_every_plan(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_plans())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_plan_result(spark, data_root, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "ranked_vocabulary",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            output,
        ],
        spark,
    )
    assert spark.read.parquet(output).count() == 500


def test_trending_prints_top_words_of_tracked_posts(run_job, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a").write_bytes(
        b'{"id":1,"text":"Rain in Spain, rain"}\r\n{"id":2,"text":"sun"}\r\n'
    )
    run_job("trending", "--input", str(tmp_path / "inbox"), "--track", "spain")
    assert capsys.readouterr().out.startswith("rain:2\n")


def test_trending_wire_reassembles_chunked_posts(run_job, folder, capsys):
    chunks = FileStreamSource(folder, "feed_chunks")
    connections = FileStreamSource(folder, "feed_connections")
    chunks.land([(1, 0, MONDAY, b'{"id":1,"text":"ra'), (1, 1, MONDAY, b'in"}\r\n')])
    connections.land([(1, 1, MONDAY, 200)])
    run_job("trending-wire", "--input", chunks.path, "--connections", connections.path)
    assert capsys.readouterr().out.startswith("rain:1\n")


def test_match_fills_flushes_pending_fills_on_close(spark, run_job, folder):
    fills = FileStreamSource(folder, "order_executions")
    orders = FileStreamSource(folder, "order_log")
    export_path = (folder / "export").path
    fills.land([(1, 99, MONDAY, 5)])
    run_job(
        "match-fills",
        "--fills",
        fills.path,
        "--orders",
        orders.path,
        "--close",
        "--export",
        export_path,
    )
    assert collect_sorted_rows(
        spark.read.parquet(export_path), "execution_id", "matched"
    ) == [(1, False)]


def test_job_exports_result_as_plain_parquet(spark, run_job, folder):
    source = FileStreamSource(folder, "posts")
    export_path = (folder / "export").path
    source.land([{"text": "rain rain"}])
    run_job("word-counts", "--input", source.path, "--export", export_path)
    assert collect_sorted_rows(spark.read.parquet(export_path)) == [("rain", 2)]


def test_merge_is_idempotent_per_load_id(spark, folder):
    source = FileStreamSource(folder, "posts")
    table = folder / "counts"
    source.land([{"received_at": MONDAY, "text": "rain"}])
    for load_id in ("1", "2", "2"):
        main(
            [
                "merge-daily-counts",
                "--input",
                source.path,
                "--output",
                table.path,
                "--load",
                load_id,
            ],
            spark,
        )
    assert collect_sorted_rows(DailyWordCounts(table).read()) == [
        (MONDAY.date(), "rain", 2)
    ]


def test_generate_orders_accepts_size_and_seed(spark, tmp_path):
    main(
        [
            "generate-orders",
            "--size",
            "99",
            "--seed",
            "3",
            "--output",
            str(tmp_path / "orders"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "orders")).count() == 99
