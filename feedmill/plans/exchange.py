"""Exchange plans that process order requests into order and execution logs, and maintain those logs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.aggregates import max_id_or_zero, total
from feedmill.functions.times import epoch_micros, utc_now
from feedmill.operators.combining import union_tagged
from feedmill.operators.loads import load_number
from feedmill.operators.orders import take_until_accepted
from feedmill.scratch import job_folders, materialize, scratch_folder
from feedmill.sinks.database import (
    EXECUTION_TABLE,
    ORDER_TABLE,
    Database,
    configured_database,
)
from feedmill.sinks.tables import Batch, BatchLog
from feedmill.sources.generated import generate_orders
from feedmill.sources.replay import Replay, replay_loads
from feedmill.sources.tables import read_table, stream_table
from feedmill.stores.exchange import FILLS_SCHEMA, POOL_SIZE, Exchange, ExchangeSettings
from feedmill.streaming.orders import (
    FillMatching,
    GatewayIntake,
    OrderProcessing,
    OrdersToDatabase,
    SymbolTotals,
)

# Number of orders a gateway with an order limit accepts before closing.
GATEWAY_LIMIT = 100

# Table definitions for an externally provisioned exchange, with its own naming and 32-bit user ids.
EXISTING_ORDER_TABLE = replace(
    ORDER_TABLE,
    name="OrderLog",
    schema=ORDER_TABLE.schema.replace("user_id bigint", "user_id int"),
    stored_names={
        "order_id": "orderid",
        "execution_date": "executionDate",
        "order_type": "orderType",
        "execution_price": "executionPrice",
        "user_id": "userId",
    },
)
EXISTING_EXECUTION_TABLE = replace(
    EXECUTION_TABLE,
    name="OrderExecution",
    stored_names={
        "execution_id": "executionId",
        "order_id": "orderId",
        "execution_date": "executionDate",
    },
)


def parse_gateway_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw gateway messages into typed orders, quarantining invalid order messages."""
    job = GatewayIntake(*job_folders(spark))
    job.drain(stream_table(spark, data_dir, "gateway_messages"))
    return job.result().drop("received_at")


def generate_test_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reproducible table of random orders for load testing, the same size as the real backlog."""
    orders = generate_orders(spark, _read_requests(spark, data_dir).count())
    table = BatchLog(scratch_folder(spark, "test-orders"), orders.schema)
    table.append(orders, "generated")
    return table.read()


def process_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to streamed orders, log and fill them, and return the order log with each order's logged fills."""
    return (
        _process_stream(spark, data_dir)
        .orders_with_fills()
        .drop("arrival_no", "received_at")
    )


def process_gateway_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exchange end to end: one job parses raw gateway messages and a second processes its output."""
    intake_job = GatewayIntake(*job_folders(spark))
    processing_job = OrderProcessing(*job_folders(spark))
    replay = Replay.in_order(
        read_table(spark, data_dir, "gateway_messages"), F.col("arrival_no")
    )
    for _ in replay_loads(replay):
        intake_job.drain(replay.stream())
        processing_job.drain(intake_job.order_stream())
    return processing_job.exchange.orders_with_fills().drop("arrival_no", "received_at")


def process_orders_with_fill_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process orders, publish every fill to a second sink, and return each fill with its row count in that sink."""
    fill_feed = BatchLog(scratch_folder(spark, "fill-feed"), FILLS_SCHEMA)
    exchange = _process_stream(
        spark, data_dir, ExchangeSettings(fill_sinks=[fill_feed.append])
    )
    join_keys = ["order_id", "fill_no", "quantity", "execution_date"]
    feed_counts = (
        fill_feed.read().groupBy(join_keys).agg(F.count("*").alias("feed_copies"))
    )
    fills = (
        exchange.executions.read()
        .join(feed_counts, join_keys, "left")
        .fillna(0, ["feed_copies"])
    )
    return fills.select(
        "order_id",
        "fill_no",
        "execution_id",
        "quantity",
        "execution_date",
        "feed_copies",
    )


def process_orders_fill_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the order stream and report the number of fills generated, without storing the fills."""
    exchange = _process_stream(spark, data_dir, ExchangeSettings(log_fills=False))
    order_stats = exchange.orders.read().agg(
        F.count("*").alias("orders_logged"),
        max_id_or_zero("order_id").alias("last_order_id"),
    )
    return order_stats.withColumn(
        "fill_count", exchange.totals().select("fills").scalar()
    )


def process_orders_traded_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process orders and report the running total of traded quantity alongside totals computed from the logs."""
    exchange = _process_stream(spark, data_dir)
    fill_stats = exchange.executions.read().agg(
        F.count("*").alias("fills"), total("quantity").alias("quantity")
    )
    return fill_stats.select(
        exchange.orders.read().agg(F.count("*")).scalar().alias("orders_logged"),
        F.col("fills").alias("fills_logged"),
        exchange.totals().select("traded_quantity").scalar().alias("traded_quantity"),
        F.col("quantity").alias("logged_quantity"),
    )


def process_first_hundred_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process orders until the gateway closes at its limit of 100."""
    job = OrderProcessing(
        *job_folders(spark), ExchangeSettings(order_limit=GATEWAY_LIMIT)
    )
    # The job stops at the limit, so only the earliest requests need to be sorted into batches.
    earliest_requests = materialize(
        take_until_accepted(_read_requests(spark, data_dir), 2 * GATEWAY_LIMIT)
    )
    job.backfill(Replay.in_order(earliest_requests, F.col("arrival_no")))
    return job.exchange.orders_with_fills().select(
        "order_id", "arrival_no", "symbol", "quantity", "fills"
    )


def process_orders_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog as a single batch, with a pool of five writers for the execution log."""
    exchange = Exchange(
        scratch_folder(spark, "exchange"), ExchangeSettings(writers=POOL_SIZE)
    )
    exchange.process(_read_requests(spark, data_dir), "backlog")
    fill_counts = (
        exchange.executions.read()
        .groupBy("order_id", "writer")
        .agg(F.count("*").alias("fills"))
    )
    orders = (
        exchange.orders.read()
        .join(fill_counts, "order_id", "left")
        .fillna(0, ["fills"])
    )
    return orders.select("order_id", "arrival_no", "fills", "writer")


def process_orders_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise crash recovery: inject one failure between a batch's order and fill writes, then restart and resume."""
    folders = job_folders(spark)
    replay = _replay_requests(spark, data_dir)
    failing_sink = _FailingSink(at_batch=len(replay.loads) // 2)
    job = OrderProcessing(*folders, ExchangeSettings(order_sinks=[failing_sink]))
    for _ in replay_loads(replay):
        try:
            job.drain(replay.stream())
        except StreamingQueryException as exc:
            if _FailingSink.MESSAGE not in str(exc):
                raise
            job = OrderProcessing(*folders)
            job.drain(replay.stream())
    return job.exchange.orders_with_fills().select(
        "order_id", "arrival_no", "quantity", "fills"
    )


def process_orders_onto_existing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the backlog to copies of the existing logs with new ids, submitting it twice to exercise idempotency."""
    exchange = _copy_logs(spark, data_dir)
    for _ in range(2):
        exchange.process(_read_requests(spark, data_dir), "backlog")
    is_new = F.col("arrival_no").isNotNull().alias("is_new")
    return exchange.orders_with_fills().select(
        "order_id", is_new, "symbol", "quantity", "fills"
    )


def close_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the completion date on orders with all three fills logged, in a copy of the order log."""
    exchange = _copy_logs(spark, data_dir)
    closed_orders = exchange.close_completed("closing").withColumn(
        "changed", F.lit(True)
    )
    orders = exchange.orders.read().select("order_id", "complete_batch_date")
    return orders.join(closed_orders, "order_id", "left").fillna(False, ["changed"])


def repair_missing_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing fills of logged orders to a copy of the execution log and return the repaired orders."""
    exchange = _copy_logs(spark, data_dir)
    exchange.repair_fills("repair", utc_now())
    # Imported fills have a null fill_no.
    is_new = F.col("fill_no").isNotNull()
    fill_stats = (
        exchange.executions.read()
        .groupBy("order_id")
        .agg(
            F.count_if(~is_new).alias("fills_before"),
            F.count("*").alias("fills_after"),
            F.sum(F.when(is_new, F.col("quantity"))).alias("added_quantity"),
        )
    )
    return fill_stats.filter(F.col("fills_after") > F.col("fills_before"))


def load_logs_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both logs into keyed SQL tables twice to exercise idempotency, then read the tables back.

    Uses the database configured by ``spark.feedmill.jdbc.url``, or an embedded database if it is unset.
    """
    orders = read_table(spark, data_dir, "order_log")
    fills = read_table(spark, data_dir, "order_executions")
    quarantine_dir = scratch_folder(spark, "set-aside")
    with configured_database(spark) as database:
        for _ in range(2):
            database.load_logs(orders, fills, quarantine_dir, "backfill")
        stored_rows = union_tagged(
            order=database.read(ORDER_TABLE), execution=database.read(EXECUTION_TABLE)
        )
        return materialize(
            stored_rows.select(
                F.col("kind").alias("log"),
                F.coalesce("execution_id", "order_id").alias("row_id"),
                "order_id",
                "execution_date",
                "quantity",
                "order_type",
                "execution_price",
                "symbol",
                "user_id",
                "complete_batch_date",
            )
        )


def log_orders_to_existing_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order stream into SQL tables that contain the existing logs and auto-generate fill ids.

    Uses the database configured by ``spark.feedmill.jdbc.url``, or an embedded database if it is unset.
    """
    with configured_database(spark) as database:
        _set_up_existing_tables(spark, data_dir, database)
        job = OrdersToDatabase(
            *job_folders(spark),
            database,
            EXISTING_ORDER_TABLE,
            EXISTING_EXECUTION_TABLE,
        )
        is_new = (F.col("order_id") > job.last_order_id()).alias("is_new")
        job.backfill(_replay_requests(spark, data_dir))
        orders = job.result().withColumn("user_id", F.col("user_id").cast("bigint"))
        return materialize(orders.select("order_id", is_new, *orders.columns[1:]))


def stream_symbol_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of fills and traded quantity per symbol from the execution stream."""
    job = SymbolTotals(
        *job_folders(spark), lambda: read_table(spark, data_dir, "order_log")
    )
    job.backfill(
        Replay.in_order(
            read_table(spark, data_dir, "order_executions"), F.col("execution_id")
        )
    )
    return job.result()


def stream_match_fills_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each timestamped fill to its order, matching only if they were logged within an hour of each other."""
    has_timestamp = F.col("execution_date").isNotNull()
    fills = read_table(spark, data_dir, "order_executions").filter(has_timestamp)
    orders = read_table(spark, data_dir, "order_log").filter(has_timestamp)
    batch_number = load_number(fills, epoch_micros(F.col("execution_date")))
    job = FillMatching(*job_folders(spark))
    job.backfill(Replay(fills, batch_number), Replay(orders, batch_number))
    job.close()
    return job.result()


class _FailingSink:
    """An order sink that raises an error at the given zero-based batch index."""

    MESSAGE = "recovery drill: failing between the order log and the execution log"

    def __init__(self, at_batch: int):
        self._batches_left = at_batch

    def __call__(self, orders: DataFrame, load: Batch) -> None:
        if self._batches_left == 0:
            raise RuntimeError(self.MESSAGE)
        self._batches_left -= 1


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_requests")


def _replay_requests(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_order(_read_requests(spark, data_dir), F.col("arrival_no"))


def _process_stream(
    spark: SparkSession, data_dir: str, settings: ExchangeSettings | None = None
) -> Exchange:
    job = OrderProcessing(*job_folders(spark), settings)
    job.backfill(_replay_requests(spark, data_dir))
    return job.exchange


def _copy_logs(spark: SparkSession, data_dir: str) -> Exchange:
    exchange = Exchange(scratch_folder(spark, "exchange"))
    exchange.import_logs(
        read_table(spark, data_dir, "order_log"),
        read_table(spark, data_dir, "order_executions"),
    )
    return exchange


def _set_up_existing_tables(
    spark: SparkSession, data_dir: str, database: Database
) -> None:
    orders = read_table(spark, data_dir, "order_log")
    fills = read_table(spark, data_dir, "order_executions")
    next_id = fills.agg(max_id_or_zero("execution_id")).first()[0] + 1
    database.create(
        replace(EXISTING_EXECUTION_TABLE, generated="execution_id"), next_id
    )
    tables = EXISTING_ORDER_TABLE, EXISTING_EXECUTION_TABLE
    database.load_logs(
        orders, fills, scratch_folder(spark, "set-aside"), "earlier", tables
    )
