"""Batch-by-batch tests for the feed streaming jobs. All posts are synthetic.

To simulate a crash, each job is replaced between batches by a new instance that must replay the last batch.
"""

import json
import random
import time
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from feedmill.operators.combining import union_tagged
from feedmill.sinks.branches import console
from feedmill.sources.generated import stream_wall_clock
from feedmill.sources.tables import stream_feed_files
from feedmill.streaming.bounded_counts import CappedWordCounts, FrequentWords
from feedmill.streaming.deliveries import FirstDeliveries
from feedmill.streaming.feed_activity import FeedSessions
from feedmill.streaming.idle_alarm import IdleAlarm
from feedmill.streaming.standing_words import CurrentWordCounts
from feedmill.streaming.telemetry import (
    MergedTelemetry,
    PrintedTelemetry,
    SensorMinutes,
)
from feedmill.streaming.trending import (
    MonitoredTrending,
    TrendingFromWire,
    TrendingWords,
)
from feedmill.streaming.word_counts import (
    FeedLeaderboards,
    HourlyTopWords,
    SlidingHashtagCounts,
    WordCounts,
)
from tests.support import (
    MONDAY,
    FileStreamSource,
    timestamp_at,
    delete_last_commit,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture
def with_crashes(folder, job_folders):
    def run(job_class, table, batches, *args, **kwargs):
        source = FileStreamSource(folder, table)
        for rows in batches:
            job = job_class(*job_folders, *args, **kwargs)
            job.drain(source.land(rows))
            delete_last_commit(job.checkpoint)
        return job

    return run


@pytest.fixture
def connections(spark):
    return lambda: make_df(
        spark,
        "feed_connections",
        [(1, 1, MONDAY, 200), (2, 1, MONDAY, 200), (3, 1, MONDAY, 503)],
    )


@contextmanager
def stopping(*queries):
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def wait_until(query, condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert not query.awaitTermination(0.2) and time.monotonic() < deadline


def make_text_batches(*texts):
    return [[{"text": text}] for text in texts]


def test_leaderboard_is_emitted_after_each_size_limited_batch(
    spark, tmp_path, job_folders
):
    input_dir, lines = tmp_path / "inbox", []
    input_dir.mkdir()
    for i, text in enumerate(["aa aa bb", "cc", "cc cc"]):
        Path(input_dir, str(i)).write_bytes(
            f"{json.dumps({'id': 1, 'text': text})}\r\ncut {i}\r\n".encode()
        )
        time.sleep(0.02)
    job = TrendingWords(*job_folders, k=2, announce=lines.append)
    job.drain(stream_feed_files(spark, str(input_dir), batch_bytes=1))
    assert lines == ["aa:2  bb:1", "aa:2  bb:1", "cc:3  aa:2"]
    assert collect_sorted_rows(job.rejects(), "reason", "payload") == [
        ("malformed", f"cut {i}") for i in range(3)
    ]


def test_partial_records_persist_across_batches_and_crashes(with_crashes, connections):
    error_chunk = (3, 0, MONDAY, b'{"id":1,"text":"error"}\r\n')
    second_chunk = (1, 5, MONDAY, b'\xa9 two"}\r')
    batches = [
        [
            (1, 0, MONDAY, b'{"id":1,"text":"one"}\r\n{"id":2,"text":"\xc3'),
            (2, 0, MONDAY, b'{"id":3,'),
            error_chunk,
        ],
        [second_chunk],
        [
            second_chunk,
            (1, 6, MONDAY, b'\n{"id":4,"text":"unterminated"}'),
            (2, 1, MONDAY, b'"text":"two"}\r\n<p>\r\n'),
        ],
    ]
    job = with_crashes(TrendingFromWire, "feed_chunks", batches, connections)
    assert collect_sorted_rows(job.result()) == [(1, "two", 2), (2, "one", 1)]
    assert collect_sorted_rows(job.rejects()) == [
        ("connection 2, up to chunk 1", "malformed", "<p>")
    ]


def make_feed_record(arrival_no, **fields):
    return arrival_no, 1, timestamp_at(arrival_no), json.dumps(fields)


def test_trending_batch_updates_only_its_own_words_and_retains_no_text(
    folder, job_folders
):
    source = FileStreamSource(folder, "feed_records")
    job = TrendingWords(*job_folders, k=1)
    parse_query, count_query = job.start(source.stream(), every="0 seconds")
    with stopping(parse_query, count_query):
        for text in [" ".join(f"w{i}" for i in range(30_000)), *["w7"] * 4]:
            source.land([make_feed_record(1, id=1, text=text)])
            parse_query.processAllAvailable()
        progress = [
            progress for progress in count_query.recentProgress if progress.numInputRows
        ][-1]
    (state,) = progress.stateOperators
    assert (progress.numInputRows, state.numRowsUpdated, state.numRowsTotal) == (
        1,
        1,
        30_000,
    )
    assert collect_sorted_rows(job.result()) == [(1, "w7", 5)]
    assert [
        len((job.output / table).names()) for table in ("records", "relayed", "board")
    ] == [1, 1, 2]


def test_partial_record_of_closed_connection_expires(spark, folder, job_folders):
    attempts_df = make_df(
        spark,
        "feed_connections",
        [(1, 1, MONDAY, 200, timestamp_at(5)), (2, 2, MONDAY, 200, None)],
    )
    source = FileStreamSource(folder, "feed_chunks")
    job = TrendingFromWire(*job_folders, lambda: attempts_df, timedelta(hours=1))
    job.drain(
        source.land([(1, 0, timestamp_at(1), b"cut"), (2, 0, timestamp_at(1), b"be")])
    )
    job.drain(source.land([(2, 1, timestamp_at(4_000), b"gun")]))
    assert collect_sorted_rows(
        spark.read.parquet((job.output / "records").path), "conn_id", "bytes"
    ) == [(2, b"begun")]


def test_monitoring_records_metrics_without_affecting_leaderboard(with_crashes):
    batches = [
        [
            make_feed_record(1, id=1, text="aa the bb", created_at="then"),
            (2, 1, timestamp_at(2), " \r"),
            (3, 2, timestamp_at(3), "cut {"),
        ],
        [
            make_feed_record(
                4, id=2, text="aa 😀 and twenty-odd letters", created_at=7
            ),
            make_feed_record(5, limit=1),
        ],
    ]
    job = with_crashes(MonitoredTrending, "feed_records", batches, k=1)
    assert collect_sorted_rows(job.figures()) == [
        (1, MONDAY, 4, 1, 2, 1, 4, "", "aa 😀 and twenty-odd ..."),
        (2, MONDAY, 1, 0, 0, 1, 0, None, None),
    ]
    assert collect_sorted_rows(job.trail(), "payload") == sorted(
        (row[3],) for rows in batches for row in rows
    )
    assert collect_sorted_rows(job.result()) == [(1, "aa", 2)]


def test_edits_and_deletes_retract_words_across_batches(with_crashes):
    def make_delete_record(arrival_no, post_id):
        return make_feed_record(arrival_no, delete={"status": {"id": post_id}})

    batches = [
        [
            make_feed_record(1, id=1, text="aa bb"),
            make_feed_record(2, id=2, text="aa"),
            make_delete_record(3, 3),
            make_feed_record(4, id=3, text="never"),
        ],
        [
            make_feed_record(5, id=1, text="cc"),
            make_feed_record(6, id=1, text="cc"),
            make_delete_record(7, 2),
            make_feed_record(8, id=3, text="never"),
        ],
    ]
    job = with_crashes(CurrentWordCounts, "feed_records", batches)
    assert collect_sorted_rows(job.result()) == [
        ("aa", 2, 2, 0),
        ("bb", 1, 1, 0),
        ("cc", 2, 1, 1),
    ]


def test_current_word_counts_keep_state_across_idle_batches_without_python_workers(
    folder, job_folders, capsys
):
    batches = [
        [
            make_feed_record(1, id=1, text="zz"),
            make_feed_record(2, id=2, text="bb"),
            make_feed_record(3, delete={"status": {"id": 3}}),
        ],
        [make_feed_record(4, limit=1)],
        [
            make_feed_record(5, id=1, text="aa"),
            make_feed_record(6, id=3, text="never"),
            make_feed_record(7, delete={"status": {"id": 2}}),
        ],
        [
            make_feed_record(8, id=1, text="cc cc"),
            make_feed_record(9, id=2, text="never"),
            make_feed_record(10, id=3, text="never"),
        ],
    ]
    source = FileStreamSource(folder, "feed_records")
    job = CurrentWordCounts(*job_folders)
    prepare_query, stateful_query = job.start(source.stream(), every="0 seconds")
    with stopping(prepare_query, stateful_query):
        for rows in batches:
            source.land(rows)
            prepare_query.processAllAvailable()
        stateful_query.explain()
    assert collect_sorted_rows(job.result()) == [
        ("aa", 1, 1, 0),
        ("bb", 1, 1, 0),
        ("cc", 2, 0, 2),
        ("zz", 1, 1, 0),
    ]
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan


def test_word_counts_do_not_reread_processed_files(folder, job_folders):
    source = FileStreamSource(folder, "posts")
    WordCounts(*job_folders).drain(source.land([{"text": "aa bb"}, {"text": None}]))
    Path(source.path, "0.parquet").write_bytes(b"no longer readable")
    WordCounts(*job_folders).drain(source.land([{"text": "AA"}]))
    assert collect_sorted_rows(WordCounts(*job_folders).result()) == [
        ("aa", 2),
        ("bb", 1),
    ]


def test_word_enters_feed_leaderboard_with_cumulative_count(with_crashes):
    batches = [
        [
            {"feed_id": 1, "text": "aa aa aa bb bb cc"},
            {"feed_id": 2, "text": "zz"},
            {"feed_id": 3, "text": "the"},
        ],
        [{"feed_id": 1, "text": "cc cc"}],
    ]
    job = with_crashes(FeedLeaderboards, "posts", batches, k=2)
    assert collect_sorted_rows(job.result()) == [(1, "aa:3  cc:3", 8), (2, "zz:1", 1)]


def test_late_post_updates_its_hourly_window(with_crashes):
    def make_post(hour, text):
        return {"created_at": f"Mon Mar 04 {hour}:30:00 +0000 2024", "text": text}

    batches = [
        [make_post("00", "aa aa bb"), make_post("09", "cc")],
        [make_post("00", "bb bb"), make_post("99", "lost")],
    ]
    job = with_crashes(HourlyTopWords, "posts", batches, k=1)
    assert collect_sorted_rows(job.result()) == [
        (timestamp_at(0), 1, "bb", 3),
        (timestamp_at(9 * 3600), 1, "cc", 1),
    ]
    assert collect_sorted_rows(job.unreadable(), "text") == [("lost",)]


def test_sliding_windows_count_hashtags_regardless_of_lateness(with_crashes):
    entities = {"hashtags": [{"text": "Tag"}] * 2}
    batches = [
        [{"received_at": timestamp_at(hours * 3600), "entities": entities}]
        for hours in (1, 6, 1)
    ]
    expected = [
        (timestamp_at(quarter * 900), "tag", 4 if quarter < 5 else 2)
        for quarter in (1, 2, 3, 4, 21, 22, 23, 24)
    ]
    job = with_crashes(SlidingHashtagCounts, "posts", batches)
    assert collect_sorted_rows(job.result()) == expected
    assert not (job.checkpoint / "count" / "state").exists()


def test_evicted_word_count_restarts_from_zero(with_crashes):
    job = with_crashes(
        CappedWordCounts,
        "posts",
        make_text_batches("aa aa bb bb", "cc", "cc", "cc"),
        capacity=2,
        k=1,
    )
    assert collect_sorted_rows(job.result()) == [(1, "aa", 2), (2, "bb", 2)]
    assert collect_sorted_rows(job.boards()) == [
        (step, 1, "aa", 2) for step in range(4)
    ]


def test_frequent_words_error_bounds_hold_after_summary_is_emptied(with_crashes):
    rng = random.Random(2)
    tied_words = " ".join(f"w{i}" for i in range(40))
    texts = [
        tied_words,
        *(
            " ".join(f"w{int(rng.paretovariate(0.9))}" for _ in range(200))
            for _ in range(2)
        ),
    ]
    exact_counts = Counter(" ".join(texts).split())
    result = collect_sorted_rows(
        with_crashes(
            FrequentWords, "posts", make_text_batches(*texts), capacity=8
        ).result()
    )
    approx_counts = Counter({word: cnt for word, cnt, _ in result})
    assert 0 < len(result) <= 8 and {total for _, _, total in result} == {440}
    assert all(
        0 <= cnt - approx_counts[word] <= 440 / 8 for word, cnt in exact_counts.items()
    )


def test_deduplicates_post_ids_across_batches(with_crashes):
    def make_delivery(arrival_no, post_id, text):
        return {"arrival_no": arrival_no, "id": post_id, "text": text}

    batches = [
        [make_delivery(2, 5, "again"), make_delivery(1, 5, None)],
        [make_delivery(3, 5, "edited"), make_delivery(4, 6, "new")],
    ]
    job = with_crashes(FirstDeliveries, "posts", batches)
    assert collect_sorted_rows(job.result(), "id", "arrival_no", "text") == [
        (5, 1, None),
        (6, 4, "new"),
    ]


def test_session_spans_batches_and_connections(with_crashes, connections):
    first_chunk = (1, 0, timestamp_at(0), b"abc")
    batches = [
        [first_chunk],
        [
            first_chunk,
            (2, 0, timestamp_at(90), b""),
            (3, 0, timestamp_at(130), b"error"),
        ],
        [(2, 1, timestamp_at(181), b"z")],
    ]
    job = with_crashes(FeedSessions, "feed_chunks", batches, connections)
    assert collect_sorted_rows(job.result()) == [
        (1, timestamp_at(0), timestamp_at(90), 2, 3),
        (1, timestamp_at(181), timestamp_at(181), 1, 1),
    ]


def test_seen_chunks_expire_after_retention_period(folder, job_folders, connections):
    source = FileStreamSource(folder, "feed_chunks")
    job = FeedSessions(*job_folders, connections, memory=timedelta(hours=1))
    for seq in range(2):
        job.drain(source.land([(1, seq, timestamp_at(seq * 7_200), b"x")]))
    assert job.result().count() == 2 and len((job.output / "seen").names()) == 1


def test_idle_alarm_fires_only_for_running_feeds_and_always_notifies(
    folder, job_folders, capsys
):
    chunk_source, attempt_source, clock_source = (
        FileStreamSource(folder, table)
        for table in ("feed_chunks", "feed_connections", "posts")
    )

    def run(new_chunks, new_attempts, seconds):
        ticks_df = clock_source.land(
            [{"received_at": timestamp_at(second)} for second in seconds]
        ).selectExpr("received_at AS tick")
        job = IdleAlarm(*job_folders, notify=console)
        job.drain(
            chunk_source.land(new_chunks), attempt_source.land(new_attempts), ticks_df
        )
        return job

    # Feed 1 is stopped and restarted. Feed 2 reaches the idle timeout between two attempts. The others never send data.
    silent_attempts = [
        (feed_id, feed_id, timestamp_at(0), 200, timestamp_at(200))
        for feed_id in range(10, 35)
    ]
    initial_attempts = [
        (1, 1, timestamp_at(0), 200, None),
        (2, 2, timestamp_at(0), 503, timestamp_at(80)),
        *silent_attempts,
    ]
    delete_last_commit(
        run([(1, 0, timestamp_at(5), b"x")], initial_attempts, range(50)).checkpoint
    )
    run(
        [],
        [
            (1, 1, timestamp_at(0), 200, timestamp_at(60)),
            (3, 2, timestamp_at(100.5), None, timestamp_at(300)),
        ],
        range(50, 5_000),
    )
    job = run(
        [(4, 0, timestamp_at(9_995), b"x")],
        [(4, 1, timestamp_at(9_990), 200, None)],
        range(5_000, 10_000),
    )

    expected = [
        (2, timestamp_at(0), timestamp_at(100.5), timestamp_at(101)),
        *(
            (feed_id, timestamp_at(0), timestamp_at(90), timestamp_at(91))
            for feed_id in range(10, 35)
        ),
    ]
    assert collect_sorted_rows(job.result()) == expected
    assert capsys.readouterr().out.count("raised_at") == 26
    assert collect_sorted_rows(job.watched_attempts(), "conn_id") == [(4,)]


def test_idle_alarm_fires_once_without_new_input(spark, folder, job_folders):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    last_chunk_at = now + timedelta(seconds=1)
    stalled = (1, 1, now, 200, None)
    silent = (2, 2, now, 200, None)
    stopped = (3, 3, now, 200, last_chunk_at)
    attempts_df = FileStreamSource(folder, "feed_connections").land(
        [stalled, silent, stopped]
    )
    alarms = []
    chunks_df = FileStreamSource(folder, "feed_chunks").land(
        [(1, 0, last_chunk_at, b"x")]
    )
    job = IdleAlarm(
        *job_folders,
        timedelta(seconds=4),
        lambda batch_df, _: alarms.extend(batch_df.collect()),
    )

    (query,) = job.start(
        chunks_df, attempts_df, stream_wall_clock(spark), every="1 second"
    )
    with stopping(query):
        wait_until(query, lambda: len(alarms) >= 2)
        completed_batches = len(query.recentProgress)
        wait_until(query, lambda: len(query.recentProgress) >= completed_batches + 2)
    assert sorted((alarm.feed_id, alarm.silent_since) for alarm in alarms) == [
        (1, last_chunk_at),
        (2, now),
    ]
    assert all(
        alarm.raised_at > alarm.due_at == alarm.silent_since + timedelta(seconds=4)
        for alarm in alarms
    )


def test_telemetry_is_processed_while_one_source_is_idle(folder):
    sample_source = FileStreamSource(folder, "sensor_samples")
    status_source = FileStreamSource(folder, "status_messages")
    merge_job = MergedTelemetry(folder / "merged", folder / "merge-progress")
    summary_job = SensorMinutes(folder / "minutes", folder / "minute-progress")
    sample_source.land([(1, 61_000, 0.25), (1, 0, None)])
    for job in (merge_job, summary_job):
        job.drain(sample_source.stream(), status_source.stream())
        delete_last_commit(job.checkpoint)
    assert collect_sorted_rows(merge_job.result(), "kind") == [("sample",)] * 2

    streams = sample_source.land([(1, 0, None), (1, 60_000, 0.75)]), status_source.land(
        [(1, 59_999, "ok")]
    )
    for job in (merge_job, summary_job):
        job.drain(*streams)
    assert merge_job.result().count() == 5
    assert collect_sorted_rows(summary_job.result()) == [
        (1, 0, 1, 1, None, None, None),
        (1, 60_000, 2, 0, 0.25, 0.75, 0.5),
    ]


def test_each_message_is_printed_untruncated_on_one_line(folder, job_folders, capsys):
    sample_source = FileStreamSource(folder, "sensor_samples")
    status_source = FileStreamSource(folder, "status_messages")
    job = PrintedTelemetry(*job_folders)
    text = '[a "b"\r\n\N{LINE SEPARATOR})]' * 100
    job.drain(
        sample_source.land(
            [(1, time_ms, 0.1) for time_ms in range(30)] + [(-2, 0, None)]
        ),
        status_source.stream(),
    )
    expected = [f"1 Sample({time_ms},0.1)" for time_ms in range(30)] + [
        "-2 Sample(0,null)"
    ]
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(expected)
    job.drain(sample_source.stream(), status_source.land([(3, 4, text), (3, 5, None)]))
    assert sorted(capsys.readouterr().out.splitlines()) == [
        f"3 Status(4,{json.dumps(text)})",
        "3 Status(5,null)",
    ]


def test_live_stream_can_be_merged_with_heartbeats(spark, folder):
    samples_df = FileStreamSource(folder, "sensor_samples").land([(1, 0, 0.5)])
    output_rows = []
    merged_df = union_tagged(
        sample=samples_df, heartbeat=stream_wall_clock(spark, every_seconds=2)
    )
    writer = merged_df.writeStream.option(
        "checkpointLocation", (folder / "progress").path
    )
    query = writer.foreachBatch(
        lambda batch_df, _: output_rows.extend(batch_df.collect())
    ).start()
    with stopping(query):
        wait_until(query, lambda: len(output_rows) >= 3)
    ticks = sorted(row.tick for row in output_rows if row.kind == "heartbeat")
    assert [row.reading for row in output_rows if row.kind == "sample"] == [0.5]
    assert ticks[1] - ticks[0] == timedelta(seconds=2)
