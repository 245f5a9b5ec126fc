"""Command-line interface: ``python -m feedmill COMMAND`` or ``spark-submit feedmill/__main__.py COMMAND``."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedmill.folders import Folder
from feedmill.functions.draws import DEFAULT_SEED
from feedmill.functions.times import utc_now
from feedmill.operators.ranking import LEADERBOARD_SIZE
from feedmill.plans.catalog import all_plans
from feedmill.schemas import TABLES
from feedmill.scratch import scratch_scope
from feedmill.session import build_session
from feedmill.sinks.branches import console
from feedmill.sinks.database import (
    EXECUTION_TABLE,
    ORDER_TABLE,
    URL_SETTING,
    Database,
    SqlTable,
)
from feedmill.sources.generated import generate_orders, stream_wall_clock
from feedmill.sources.tables import stream_feed_files, stream_inbox
from feedmill.stores.exchange import Exchange, ExchangeSettings
from feedmill.stores.posts import (
    AuthorProfiles,
    DailyWordCounts,
    PostArchive,
    PostStore,
)
from feedmill.streaming.bounded_counts import CappedWordCounts, FrequentWords
from feedmill.streaming.deliveries import FirstDeliveries
from feedmill.streaming.feed_activity import FeedSessions
from feedmill.streaming.idle_alarm import IdleAlarm
from feedmill.streaming.job import StreamJob
from feedmill.streaming.orders import (
    FillMatching,
    GatewayIntake,
    OrderProcessing,
    OrdersToDatabase,
    SymbolTotals,
)
from feedmill.streaming.standing_words import CurrentWordCounts
from feedmill.streaming.telemetry import (
    MergedTelemetry,
    PrintedTelemetry,
    SensorMinutes,
)
from feedmill.streaming.trending import (
    MonitoredTrending,
    TrendingFromWire,
    TrendingHashtags,
    TrendingWords,
)
from feedmill.streaming.word_counts import (
    FeedLeaderboards,
    HourlyTopWords,
    SlidingHashtagCounts,
    WordCounts,
)

_TELEMETRY_INPUTS = {"samples": "sensor_samples", "statuses": "status_messages"}

# Streaming jobs configured only by directories: command -> (job class, {input option: table name}).
_STREAM_JOBS: dict[str, tuple[type[StreamJob], dict[str, str]]] = {
    "word-counts": (WordCounts, {"input": "posts"}),
    "feed-leaderboards": (FeedLeaderboards, {"input": "posts"}),
    "hourly-top-words": (HourlyTopWords, {"input": "posts"}),
    "sliding-hashtags": (SlidingHashtagCounts, {"input": "posts"}),
    "capped-words": (CappedWordCounts, {"input": "posts"}),
    "frequent-words": (FrequentWords, {"input": "posts"}),
    "first-deliveries": (FirstDeliveries, {"input": "posts"}),
    "standing-words": (CurrentWordCounts, {"input": "feed_records"}),
    "gateway": (GatewayIntake, {"input": "gateway_messages"}),
    "merge-telemetry": (MergedTelemetry, _TELEMETRY_INPUTS),
    "sensor-minutes": (SensorMinutes, _TELEMETRY_INPUTS),
}

# Batch load targets: command -> (store class, source table name).
_LOAD_TARGETS = {
    "ingest-posts": (PostArchive, "feed_records"),
    "upsert-posts": (PostStore, "feed_records"),
    "upsert-authors": (AuthorProfiles, "posts"),
    "merge-daily-counts": (DailyWordCounts, "posts"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in all_plans().items():
            print(f"{name:36}{_summary(plan)}")
        return
    with scratch_scope():
        options.action(spark or build_session(), options)


def _run_plan(spark: SparkSession, options: Namespace) -> None:
    """Run a plan on a data directory and show or write its result."""
    _write_or_show(all_plans()[options.plan](spark, options.data), options.output)


def _run_trending(spark: SparkSession, options: Namespace) -> None:
    """Maintain a live word or hashtag leaderboard from incoming files of CRLF-delimited JSON posts."""
    job_class = TrendingHashtags if options.hashtags else TrendingWords
    job = job_class(
        *_get_job_folders(spark, options),
        k=options.top,
        keywords=options.track,
        announce=print,
    )
    _run_job(job, options, stream_feed_files(spark, options.input, options.batch_bytes))


def _run_trending_wire(spark: SparkSession, options: Namespace) -> None:
    """Maintain a live word leaderboard from incoming network chunks."""
    read_connections = _connections(spark, options)
    job = TrendingFromWire(
        *_get_job_folders(spark, options),
        read_connections,
        k=options.top,
        keywords=options.track,
        announce=print,
    )
    _run_job(job, options, _inbox(spark, options, "feed_chunks"))


def _run_trending_monitor(spark: SparkSession, options: Namespace) -> None:
    """Maintain a live word leaderboard from incoming feed records, with an audit trail and hourly metrics per feed."""
    job = MonitoredTrending(
        *_get_job_folders(spark, options),
        k=options.top,
        keywords=options.track,
        announce=print,
    )
    _process_streams(job, options, _inbox(spark, options, "feed_records"))
    _write_or_show(job.figures(), options.export)


def _run_feed_sessions(spark: SparkSession, options: Namespace) -> None:
    """Sessionize each feed's activity from incoming network chunks."""
    job = FeedSessions(*_get_job_folders(spark, options), _connections(spark, options))
    _run_job(job, options, _inbox(spark, options, "feed_chunks"))


def _run_idle_alarm(spark: SparkSession, options: Namespace) -> None:
    """Print and store an alarm whenever a running feed has been idle for 90 seconds of wall-clock time."""
    job = IdleAlarm(*_get_job_folders(spark, options), notify=console)
    # Read the whole backlog in one batch so the clock does not advance past unprocessed chunks.
    options.batch_bytes = options.batch_bytes or sys.maxsize
    connections_df = _inbox(spark, options, "feed_connections", "connections")
    _run_job(
        job,
        options,
        _inbox(spark, options, "feed_chunks"),
        connections_df,
        stream_wall_clock(spark),
    )


def _run_orders(spark: SparkSession, options: Namespace) -> None:
    """Assign ids to incoming order requests, log and fill them, and report the final totals."""
    order_sinks = []
    fill_sinks = (
        [partial(console, shown=options.print_fills)]
        if options.print_fills != 0
        else []
    )
    if options.to_database:
        database = Database(spark, spark.conf.get(URL_SETTING))
        order_sinks.append(database.sink(ORDER_TABLE))
        fill_sinks.append(database.sink(EXECUTION_TABLE))
    settings = ExchangeSettings(
        options.seed,
        options.limit,
        not options.no_fill_log,
        options.writers,
        order_sinks,
        fill_sinks,
    )
    job = OrderProcessing(*_get_job_folders(spark, options), settings, options.name)
    _run_job(job, options, _inbox(spark, options, "order_requests"))


def _run_orders_to_database(spark: SparkSession, options: Namespace) -> None:
    """Assign ids to incoming orders, fill them and write directly to existing SQL tables, which generate fill ids."""
    database = Database(spark, spark.conf.get(URL_SETTING))
    job = OrdersToDatabase(
        *_get_job_folders(spark, options),
        database,
        *_build_sql_tables(options),
        options.seed,
    )
    _run_job(job, options, _inbox(spark, options, "order_requests"))


def _match_fills(spark: SparkSession, options: Namespace) -> None:
    """Match incoming fills to incoming orders."""
    job = FillMatching(*_get_job_folders(spark, options))
    streams = _inbox(spark, options, "order_executions", "fills"), _inbox(
        spark, options, "order_log", "orders"
    )
    _process_streams(job, options, *streams)
    if options.close:
        job.close()
    _write_or_show(job.result(), options.export)


def _print_telemetry(spark: SparkSession, options: Namespace) -> None:
    """Print incoming samples and status messages, one per line."""
    job = PrintedTelemetry(
        *_get_job_folders(spark, options),
        options.destination and Folder(spark, options.destination),
    )
    _process_streams(
        job,
        options,
        *(
            _inbox(spark, options, table, option)
            for option, table in _TELEMETRY_INPUTS.items()
        ),
    )
    if options.export:
        _write_or_show(job.result(), options.export)


def _run_symbol_totals(spark: SparkSession, options: Namespace) -> None:
    """Maintain running totals per symbol from incoming fills."""
    job = SymbolTotals(
        *_get_job_folders(spark, options),
        lambda: _read(spark, options.orders, "order_log"),
    )
    _run_job(job, options, _inbox(spark, options, "order_executions"))


def _run_stream_command(spark: SparkSession, options: Namespace) -> None:
    job_class, inputs = _STREAM_JOBS[options.command]
    streams = (
        _inbox(spark, options, table, option) for option, table in inputs.items()
    )
    _run_job(job_class(*_get_job_folders(spark, options)), options, *streams)


def _apply_load(spark: SparkSession, options: Namespace) -> None:
    store_class, table = _LOAD_TARGETS[options.command]
    store_class(Folder(spark, options.output)).apply(
        _read(spark, options.input, table), options.load
    )


def _generate_orders(spark: SparkSession, options: Namespace) -> None:
    """Write a reproducible table of random orders."""
    generate_orders(spark, options.size, options.seed).write.parquet(options.output)


def _repair_fills(spark: SparkSession, options: Namespace) -> None:
    """Append missing fills for the exchange's logged orders."""
    Exchange(Folder(spark, options.exchange)).repair_fills(options.load, utc_now())


def _close_orders(spark: SparkSession, options: Namespace) -> None:
    """Set the completion date of the exchange's fully filled orders."""
    print(
        Exchange(Folder(spark, options.exchange)).close_completed(options.load).count(),
        "orders closed",
    )


def _load_database(spark: SparkSession, options: Namespace) -> None:
    """Insert the exchange's logs into the database configured by spark.feedmill.jdbc.url."""
    exchange = Exchange(Folder(spark, options.exchange))
    database = Database(spark, spark.conf.get(URL_SETTING))
    logs = exchange.orders.read(), exchange.executions.read()
    database.load_logs(
        *logs, exchange.folder / "set_aside", options.load, _build_sql_tables(options)
    )


def _build_sql_tables(options: Namespace) -> tuple[SqlTable, SqlTable]:
    schema = ORDER_TABLE.schema.replace(
        "user_id bigint", f"user_id {options.user_id_type}"
    )
    return (
        replace(
            ORDER_TABLE,
            name=options.order_table,
            schema=schema,
            stored_names=dict(options.order_columns),
        ),
        replace(
            EXECUTION_TABLE,
            name=options.execution_table,
            stored_names=dict(options.execution_columns),
        ),
    )


def _run_job(job: StreamJob, options: Namespace, *streams: DataFrame) -> None:
    _process_streams(job, options, *streams)
    _write_or_show(job.result(), options.export)


def _process_streams(job: StreamJob, options: Namespace, *streams: DataFrame) -> None:
    if options.every:
        job.wait(job.start(*streams, every=options.every))
    else:
        job.drain(*streams)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=False)


def _get_job_folders(spark: SparkSession, options: Namespace) -> tuple[Folder, Folder]:
    return Folder(spark, options.output), Folder(spark, options.checkpoint)


def _inbox(
    spark: SparkSession, options: Namespace, table: str, path_option: str = "input"
) -> DataFrame:
    return stream_inbox(
        spark, getattr(options, path_option), table, options.format, options.batch_bytes
    )


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return (
        spark.read.schema(TABLES[table])
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def _connections(spark: SparkSession, options: Namespace) -> Callable[[], DataFrame]:
    return lambda: _read(spark, options.connections, "feed_connections")


def _summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="feedmill")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the plans.")

    def add_command(
        name: str, action: Callable, doc_source: object = None
    ) -> ArgumentParser:
        summary = _summary(doc_source or action)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run_plan)
    run_parser.add_argument(
        "plan", choices=all_plans(), metavar="PLAN", help="a name from 'list'"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder that holds each table as <name>.parquet"
    )
    run_parser.add_argument("--output", help="new folder for the result as Parquet")

    trending_parser = _add_leaderboard_arguments(
        _add_stream_arguments(
            add_command("trending", _run_trending), input="CRLF-delimited JSON"
        )
    )
    trending_parser.add_argument(
        "--hashtags", action="store_true", help="count hashtags instead of words"
    )
    chunk_inputs = {"input": "feed_chunks", "connections": "feed_connections"}
    _add_leaderboard_arguments(
        _add_stream_arguments(
            add_command("trending-wire", _run_trending_wire), **chunk_inputs
        )
    )
    _add_leaderboard_arguments(
        _add_stream_arguments(
            add_command("trending-monitor", _run_trending_monitor), input="feed_records"
        )
    )
    _add_stream_arguments(
        add_command("feed-sessions", _run_feed_sessions), **chunk_inputs
    )
    _add_stream_arguments(
        add_command("idle-alarm", _run_idle_alarm), **chunk_inputs
    ).set_defaults(every="1 second")
    _add_stream_arguments(
        add_command("symbol-totals", _run_symbol_totals),
        input="order_executions",
        orders="order_log",
    )
    for name, (cls, inputs) in _STREAM_JOBS.items():
        _add_stream_arguments(add_command(name, _run_stream_command, cls), **inputs)
    match_parser = _add_stream_arguments(
        add_command("match-fills", _match_fills),
        fills="order_executions",
        orders="order_log",
    )
    match_parser.add_argument(
        "--close",
        action="store_true",
        help="the input has ended: write waiting fills as unmatched",
    )
    telemetry_parser = _add_stream_arguments(
        add_command("print-telemetry", _print_telemetry), **_TELEMETRY_INPUTS
    )
    telemetry_parser.add_argument(
        "--destination",
        help="folder for the lines as text files; by default the console",
    )

    database_parser = _add_table_arguments(
        _add_stream_arguments(
            add_command("orders-to-database", _run_orders_to_database),
            input="order_requests",
        )
    )
    database_parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="decides the sizes of the fills"
    )
    orders_parser = _add_stream_arguments(
        add_command("orders", _run_orders), input="order_requests"
    )
    orders_parser.add_argument(
        "--name",
        default=StreamJob.name,
        help="tells this checkpoint's loads from earlier ones",
    )
    orders_parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="decides the sizes of the fills"
    )
    orders_parser.add_argument(
        "--limit", type=int, help="end the run with the order that gets this id"
    )
    orders_parser.add_argument(
        "--writers", type=int, default=1, help="number of shares of the execution log"
    )
    orders_parser.add_argument(
        "--no-fill-log",
        action="store_true",
        help="total the fills without storing them",
    )
    orders_parser.add_argument(
        "--print-fills",
        nargs="?",
        type=int,
        default=0,
        metavar="N",
        help="also print the fills, or N of each batch",
    )
    orders_parser.add_argument(
        "--to-database",
        action="store_true",
        help=f"also insert both logs at {URL_SETTING}",
    )

    for name, (cls, table) in _LOAD_TARGETS.items():
        load_parser = add_command(name, _apply_load, cls.apply)
        load_parser.add_argument(
            "--input",
            required=True,
            help=f"Parquet file or folder with one load of {table}",
        )
        load_parser.add_argument(
            "--output", required=True, help="folder of the stored table"
        )
        load_parser.add_argument(
            "--load", required=True, help="name of the load, such as 2024-03-04"
        )

    generate_parser = add_command("generate-orders", _generate_orders)
    generate_parser.add_argument("--size", type=int, required=True)
    generate_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    generate_parser.add_argument(
        "--output", required=True, help="new folder for the orders"
    )

    maintenance_actions = {
        "repair-fills": _repair_fills,
        "close-orders": _close_orders,
        "load-database": _load_database,
    }
    for name, action in maintenance_actions.items():
        subparser = add_command(name, action)
        subparser.add_argument(
            "--exchange", required=True, help="output folder of the 'orders' command"
        )
        subparser.add_argument(
            "--load",
            required=True,
            help="name of this run; repeat it to finish a broken one",
        )
    _add_table_arguments(subparsers.choices["load-database"])
    return parser


def _add_stream_arguments(parser: ArgumentParser, **inputs: str) -> ArgumentParser:
    for option, description in inputs.items():
        parser.add_argument(
            f"--{option}", required=True, help=f"folder with files of {description}"
        )
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--checkpoint", required=True, help="folder from which the job restarts"
    )
    parser.add_argument(
        "--every",
        help="keep running, such as every '10 seconds'; by default stop when caught up",
    )
    parser.add_argument(
        "--export",
        help="new folder for a plain Parquet copy of the result when the run ends",
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="most input that one batch takes"
    )
    if TABLES.keys() & inputs.values():
        parser.add_argument(
            "--format",
            default="parquet",
            choices=["parquet", "json"],
            help="of the landing files",
        )
    return parser


def _add_leaderboard_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--top", type=int, default=LEADERBOARD_SIZE, help="size of the board"
    )
    parser.add_argument(
        "--track",
        nargs="+",
        default=(),
        metavar="KEYWORD",
        help="count only posts that mention one",
    )
    return parser


def _add_table_arguments(parser: ArgumentParser) -> ArgumentParser:
    for prefix, table in {"order": ORDER_TABLE, "execution": EXECUTION_TABLE}.items():
        parser.add_argument(
            f"--{prefix}-table", default=table.name, metavar="[SCHEMA.]NAME"
        )
        parser.add_argument(
            f"--{prefix}-columns",
            nargs="+",
            type=lambda pair: pair.split("=", 1),
            default=(),
            metavar="OURS=YOURS",
            help="names that differ, such as order_id=orderId",
        )
    parser.add_argument(
        "--user-id-type",
        default="bigint",
        choices=["int", "bigint"],
        help="larger ids are set aside",
    )
    return parser
