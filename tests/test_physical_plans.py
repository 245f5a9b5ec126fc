"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedmill.models.topics import fit_topics
from feedmill.operators import audit, graphs, social, tracking, trades
from feedmill.operators.combining import look_up
from feedmill.operators.feed_health import compute_activity_spans
from feedmill.operators.ranking import build_leaderboard
from feedmill.operators.records import classify_records, is_post
from feedmill.operators.words import count_words
from feedmill.plans import posts, words
from feedmill.sources.tables import read_table
from feedmill.streaming.trending import TrendingFromWire
from tests.support import get_final_plan, collect_sorted_rows, settings


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def scaled_down(spark):
    """Disable auto-broadcast joins and lower AQE thresholds so a few thousand rows behave like a large table."""
    with settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_coalescePartitions_initialPartitionNum=32,
        adaptive_skewJoin_skewedPartitionThresholdInBytes=1_000,
        adaptive_advisoryPartitionSizeInBytes=1_000,
    ):
        yield


@pytest.fixture
def skewed_fills(spark):
    return spark.range(30_000).selectExpr(
        "id AS execution_id",
        "if(id % 3 = 0, 1, id) AS order_id",
        "TIMESTAMP_NTZ '2024-03-04 00:00:00' + make_dt_interval(0, 0, 0, abs(hash(id)) / 10000) AS execution_date",
        "abs(hash(id)) AS quantity",
    )


def test_word_counts_read_one_column_and_shuffle_once(spark, large_dir):
    plan = get_final_plan(words.top_words(spark, large_dir))
    assert "ReadSchema: struct<text:string>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "plan",
    [
        words.post_word_counts,
        posts.post_entities,
        posts.tracked_posts,
        posts.post_previews,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, large_dir, plan):
    assert not re.search("Exchange|Python", get_final_plan(plan(spark, large_dir)))


def test_record_json_is_parsed_once(spark, small_dir):
    classified = classify_records(read_table(spark, small_dir, "feed_records"))
    assert (
        get_final_plan(classified.filter(is_post()).select("id", "text")).count(
            "from_json"
        )
        == 1
    )


def test_grouped_leaderboards_apply_limit_before_shuffle(spark, small_dir):
    leaderboards = build_leaderboard(
        count_words(read_table(spark, small_dir, "posts"), ["lang"]), by=["lang"]
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_final_plan(leaderboards))


def test_look_up_uses_skew_join_for_hot_key(scaled_down, skewed_fills):
    assert "skew=true" in get_final_plan(
        look_up(skewed_fills, skewed_fills.groupBy("order_id").count(), "order_id")
    )


@pytest.mark.parametrize("report", [audit.reconcile, trades.delay_quantiles])
def test_reports_use_skew_join_for_hot_order_id(
    spark, small_dir, scaled_down, skewed_fills, report
):
    assert "skew=true" in get_final_plan(
        report(read_table(spark, small_dir, "order_log"), skewed_fills)
    )


@pytest.fixture
def split_keys(spark, scaled_down, monkeypatch):
    """Collect the first join key of each skew-optimized join across all of the test's Parquet writes."""
    join_keys = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        join_keys.update(
            re.findall(r"Join\(skew=true\) \[(\w+)", get_final_plan(writer._df))
        )
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    # Lower the skew factor: with so few partitions, the skewed one compresses to less than five times the median size.
    # Cap records per file: AQE can only split a partition fed by multiple map tasks, which requires multi-file tables.
    with settings(
        spark, adaptive_skewJoin_skewedPartitionFactor=2, files_maxRecordsPerFile=5_000
    ):
        yield join_keys


def to_tagged_posts(rows):
    tags_expr = "transform(array(order_id, -quantity), tag -> named_struct('text', string(tag)))"
    entities_expr = f"struct({tags_expr} AS hashtags) AS entities"
    return rows.selectExpr(
        "execution_id AS arrival_no",
        "quantity AS id",
        "NULL AS retweeted_status",
        entities_expr,
    )


def routed(rows):
    posts_df = rows.selectExpr(
        "execution_id AS arrival_no", "quantity AS id", "'w' || order_id AS text"
    )
    return tracking.route_posts(
        posts_df,
        rows.selectExpr("1L AS list_id", "'w' || execution_id AS keyword"),
        broadcast_bytes=0,
    )


def make_skewed_edges(rows):
    return rows.selectExpr("order_id AS a", "quantity AS b").union(
        rows.sparkSession.sql("VALUES (1, 2), (2, 4)")
    )


def make_bidirectional_edges(rows):
    edges = rows.selectExpr(
        "order_id AS source", "execution_id AS target", "quantity AS weight"
    )
    return edges.union(edges.select("target", "source", "weight"))


SKEWED_JOBS = {
    "root_id": lambda rows: graphs.find_forest_roots(
        rows.selectExpr("execution_id id", "nullif(order_id, id) parent")
    ),
    "low": lambda rows: graphs.connected_components(make_skewed_edges(rows)),
    "node target": lambda rows: graphs.pagerank(
        make_bidirectional_edges(rows), iterations=1
    ),
    "word": lambda rows: fit_topics(
        rows.selectExpr("order_id || ' ' || quantity AS text"), topics=2, iterations=1
    ),
    "tag": lambda rows: social.cluster_hashtags(to_tagged_posts(rows)),
    "piece": routed,
    "order_id": lambda rows: trades.build_user_statements(
        rows.selectExpr("execution_id order_id", "quantity user_id"), rows
    ),
}


@pytest.mark.parametrize("keys", SKEWED_JOBS)
def test_jobs_use_skew_join_for_hot_keys(split_keys, skewed_fills, folder, keys):
    SKEWED_JOBS[keys](skewed_fills).write.parquet((folder / "result").path)
    assert set(keys.split()) <= split_keys


def to_file_stream(rows, folder):
    rows.write.parquet(folder.path)
    return rows.sparkSession.readStream.schema(rows.schema).parquet(folder.path)


def test_trending_from_wire_uses_skew_join_for_hot_conn_id(
    split_keys, skewed_fills, folder, job_folders
):
    chunks = skewed_fills.selectExpr(
        "order_id AS conn_id",
        "execution_id AS seq",
        "binary(string(quantity)) AS chunk",
    )
    attempts = skewed_fills.selectExpr(
        "execution_id AS conn_id", "1L AS feed_id", "200 AS status"
    )
    TrendingFromWire(*job_folders, lambda: attempts, linger=None).drain(
        to_file_stream(chunks, folder / "chunks")
    )
    assert "conn_id" in split_keys


def test_hot_connection_is_aggregated_to_one_span_per_time_bucket_before_join(spark):
    chunks = spark.range(90_000).select(
        F.lit(1).alias("conn_id"), F.col("id").alias("time")
    )
    connections = spark.range(1, 2).selectExpr(
        "id AS conn_id", "7 AS feed_id", "200 AS status"
    )
    spans = compute_activity_spans(chunks, connections, gap=30_000)
    assert collect_sorted_rows(spans) == [
        (start, start + 29_999, 7) for start in (0, 30_000, 60_000)
    ]
