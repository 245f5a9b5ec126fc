"""Idempotent JDBC loads into the exchange's order and execution tables."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, IntegralType, StructField, TimestampNTZType

from feedmill.folders import Folder, as_struct, empty_dataframe
from feedmill.operators.loads import split_into_loads
from feedmill.schemas import MAX_SYMBOL_LENGTH, MAX_TYPE_LENGTH, TABLES
from feedmill.scratch import materialize_with_metric, scratch_scope
from feedmill.sinks.branches import Sink
from feedmill.sinks.tables import Batch, BatchLog

URL_SETTING = "spark.feedmill.jdbc.url"
# Each write task is one transaction, so large inserts are split into sequential chunks.
ROWS_PER_TRANSACTION = 500_000

_log = logging.getLogger(__name__)
_MAX_ATTEMPTS = 3
_JDBC_BATCH_SIZE = "10000"
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class SqlTable:
    """A SQL table definition: name, Spark schema, primary key and string length limits.

    The key columns are integers. ``name`` may be schema-qualified. ``stored_names`` maps Spark column names to
    database column names where they differ, and ``generated`` is an identity key column populated by the database.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    stored_names: Mapping[str, str] = field(default_factory=dict)
    generated: str | None = None

    @property
    def inserted(self) -> list[StructField]:
        return [
            column for column in as_struct(self.schema) if column.name != self.generated
        ]

    @property
    def range_column(self) -> str:
        """The key column used to range-partition reads and writes."""
        return next(name for name in self.key if name != self.generated)

    def stored_name(self, column: str) -> str:
        return self.stored_names.get(column, column)

    def violation(self, ignored_cols: Collection[str] = ()) -> Column:
        """Return the first column constraint that a row violates, or null if the row is valid."""
        int32_cols = [
            column.name
            for column in self.inserted
            if isinstance(column.dataType, IntegerType)
        ]
        checks = [
            *(
                (name, "missing", F.col(name).isNull())
                for name in (*self.key, *self.required)
            ),
            *(
                (name, "too_long", F.length(name) > limit)
                for name, limit in self.max_lengths.items()
            ),
            *(
                (name, "too_large", ~F.col(name).between(-(2**31), 2**31 - 1))
                for name in int32_cols
            ),
        ]
        skipped = {*ignored_cols, self.generated}
        return F.coalesce(
            *(
                F.when(failed, f"{name}_{error}")
                for name, error, failed in checks
                if name not in skipped
            )
        )


ORDER_TABLE = SqlTable(
    "order_log",
    TABLES["order_log"],
    key=("order_id",),
    required=("order_type",),
    max_lengths={"order_type": MAX_TYPE_LENGTH, "symbol": MAX_SYMBOL_LENGTH},
)
EXECUTION_TABLE = SqlTable(
    "order_execution", TABLES["order_executions"], key=("execution_id", "order_id")
)


class Database:
    """A JDBC database client that uses at most ``connections`` concurrent connections.

    ``properties`` holds connection properties that are not in the URL, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 20,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = min(connections, spark.sparkContext.defaultParallelism)
        self._is_derby = url.startswith("jdbc:derby:")
        self._is_mysql = url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))

    def create(self, table: SqlTable, identity_start: int = 1) -> None:
        """Create a table with its column types and primary key if it does not exist."""
        column_defs = ", ".join(
            self._definition(table, column, identity_start)
            for column in as_struct(table.schema)
        )
        primary_key = ", ".join(map(table.stored_name, table.key))
        with closing(
            _open_connection(self._spark, self._url, self._properties)
        ) as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            schema, _, name = (
                name.lower() if metadata.storesLowerCaseIdentifiers() else name
            ).rpartition(".")
            if not metadata.getTables(
                connection.getCatalog(), schema or connection.getSchema(), name, None
            ).next():
                with closing(connection.createStatement()) as statement:
                    statement.execute(
                        f"CREATE TABLE {table.name} ({column_defs}, PRIMARY KEY ({primary_key}))"
                    )

    def load_logs(
        self,
        orders: DataFrame,
        fills: DataFrame,
        quarantine_folder: Folder,
        batch: Batch,
        tables: tuple[SqlTable, SqlTable] = (ORDER_TABLE, EXECUTION_TABLE),
    ) -> None:
        """Create both tables if needed, then insert the orders followed by the fills.

        Rows that violate a column constraint are written under ``quarantine_folder`` instead, with a ``reason``.
        """
        for table, df in zip(tables, (orders, fills)):
            self.create(table)
            checked_df = df.withColumn("reason", table.violation())
            is_valid = F.col("reason").isNull()
            BatchLog(quarantine_folder / table.name, checked_df.schema).append(
                checked_df.filter(~is_valid), batch
            )
            self.insert(table, checked_df.filter(is_valid))

    def sink(self, table: SqlTable) -> Sink:
        """Create a table if needed and return a sink that inserts each batch into it."""
        self.create(table)
        return lambda df, _: self.insert(table, df)

    def insert(self, table: SqlTable, df: DataFrame) -> None:
        """Insert rows whose keys are not yet in the table, matching columns by name. Existing rows are not updated.

        A task lost just after its commit would violate the primary key on retry. The insert then restarts
        with the rows that are still missing. If the database generates part of the key, rows are matched on
        their other integer columns, and task retries are forced to fail since no key would prevent duplicates.
        """
        for attempt in range(1, _MAX_ATTEMPTS + 1):
            try:
                self._insert_missing(
                    table, df.select(*(column.name for column in table.inserted))
                )
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _MAX_ATTEMPTS:
                    raise
                _log.warning(
                    "attempt %d to load %s failed; loading what is still missing",
                    attempt,
                    table.name,
                )

    def read(self, table: SqlTable) -> DataFrame:
        """Read the whole table in parallel, range-partitioned on a key column."""
        return self._read_range(table, *self.bounds(table, table.range_column))

    def bounds(self, table: SqlTable, column: str) -> tuple[int | None, int | None]:
        """Return the minimum and maximum of a column, computed in the database."""
        name = table.stored_name(column)
        query = (
            f"SELECT MIN({name}) AS lowest, MAX({name}) AS highest FROM {table.name}"
        )
        return tuple(self._reader().option("query", query).load().first())

    @scratch_scope()
    def _insert_missing(self, table: SqlTable, df: DataFrame) -> None:
        key = table.range_column
        stored_df = self._read_range(table, *df.agg(F.min(key), F.max(key)).first())
        missing_df, num_missing = materialize_with_metric(
            _exclude_stored_rows(table, df, stored_df), F.count("*")
        )
        if not num_missing:
            return
        num_chunks = math.ceil(num_missing / (self._connections * ROWS_PER_TRANSACTION))
        for chunk_df in split_into_loads(missing_df, key, num_chunks):
            for part_df in self._insertable_parts(table, chunk_df):
                if table.generated:
                    out_df = _fail_on_task_retry(part_df.coalesce(self._connections))
                else:
                    # Each connection writes its own sorted key range to avoid contention on index pages.
                    out_df = part_df.repartitionByRange(
                        self._connections, *table.key
                    ).sortWithinPartitions(*table.key)
                writer = out_df.toDF(
                    *map(table.stored_name, out_df.columns)
                ).write.option("batchsize", _JDBC_BATCH_SIZE)
                writer.jdbc(self._url, table.name, "append", self._properties)

    def _insertable_parts(self, table: SqlTable, df: DataFrame) -> list[DataFrame]:
        """Split rows so Derby inserts omit null string columns. Spark binds them as CLOBs, which Derby rejects."""
        parts = [df]
        if self._is_derby:
            for name in sorted(table.max_lengths.keys() - set(table.required)):
                is_null = F.col(name).isNull()
                parts = [
                    split
                    for part in parts
                    for split in (
                        part.filter(~is_null),
                        part.filter(is_null).drop(name),
                    )
                ]
        return parts

    def _read_range(
        self, table: SqlTable, lower_bound: int | None, upper_bound: int | None
    ) -> DataFrame:
        if lower_bound is None:
            return empty_dataframe(self._spark, table.schema)
        key = table.stored_name(table.range_column)
        schema = as_struct(table.schema)
        partition_options = {
            "partitionColumn": key,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        df = (
            self._reader()
            .options(
                dbtable=table.name, numPartitions=self._connections, **partition_options
            )
            .load()
        )
        columns = (F.col(table.stored_name(name)).alias(name) for name in schema.names)
        return (
            df.filter(F.col(key).between(lower_bound, upper_bound))
            .select(*columns)
            .to(schema)
        )

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self._url,
            "preferTimestampNTZ": "true",
            "fetchsize": _JDBC_BATCH_SIZE,
            **self._properties,
        }
        return self._spark.read.format("jdbc").options(**options)

    def _definition(
        self, table: SqlTable, column: StructField, identity_start: int
    ) -> str:
        if column.name in table.max_lengths:
            # Derby measures length in UTF-16 code units, and one character may need two.
            sql_type = f"VARCHAR({table.max_lengths[column.name] * (2 if self._is_derby else 1)})"
        elif isinstance(column.dataType, TimestampNTZType):
            sql_type = "DATETIME(6)" if self._is_mysql else "TIMESTAMP"
        else:
            sql_type = column.dataType.simpleString().upper()
        if column.name in (*table.key, *table.required):
            sql_type += " NOT NULL"
        if column.name == table.generated:
            identity_clause = (
                f"GENERATED BY DEFAULT AS IDENTITY (START WITH {identity_start})"
            )
            sql_type += f" {'AUTO_INCREMENT' if self._is_mysql else identity_clause}"
        return f"{table.stored_name(column.name)} {sql_type}"


def _exclude_stored_rows(
    table: SqlTable, df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    if not table.generated:
        return df.join(stored_df, list(table.key), "left_anti")
    # Timestamps are excluded from the join key because the database may round them.
    integer_cols = [
        column.name
        for column in table.inserted
        if isinstance(column.dataType, IntegralType)
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*integer_cols).orderBy(*df.columns)
    )
    incoming_df, stored_df = (
        side.withColumn("copy_no", row_number) for side in (df, stored_df)
    )
    join_conditions = [
        incoming_df[name].eqNullSafe(stored_df[name])
        for name in (*integer_cols, "copy_no")
    ]
    return incoming_df.join(stored_df, join_conditions, "left_anti").drop("copy_no")


def _fail_on_task_retry(df: DataFrame) -> DataFrame:
    def require_first_attempt(batches: Iterator) -> Iterator:
        if TaskContext.get().attemptNumber():
            raise RuntimeError(
                "an earlier attempt at this task may have committed its rows"
            )
        yield from batches

    return df.mapInArrow(require_first_attempt, df.schema)


def _open_connection(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in ``spark.feedmill.jdbc.url``.

    If that is unset, fall back to an embedded in-memory Derby database for the duration of the block.
    Only executors in the same process can reach it, so it is suitable for local test runs, not clusters.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Prevent Derby from writing its log file to the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:exchange{uuid.uuid4().hex}"
    _open_connection(spark, url, {"create": "true"}).close()
    try:
        yield Database(spark, url)
    finally:
        try:
            _open_connection(spark, url, {"drop": "true"})
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
