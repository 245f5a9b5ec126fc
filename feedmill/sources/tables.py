"""Batch and streaming readers for the input tables.

Each table is stored in the data folder as ``<name>.parquet``, either a single file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feedmill.schemas import RECORD_DELIMITER, TABLES

# One full input split per core.
_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a stored table's files without copying them. Order is not guaranteed."""
    # The braces make the path a glob, which lets the file source accept a single file as well as a folder.
    reader = _build_stream_reader(spark).schema(TABLES[name])
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_inbox(
    spark: SparkSession,
    path: str,
    name: str,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream rows of the table ``name`` as files arrive in a folder, oldest files first.

    ``batch_bytes`` limits the micro-batch size and defaults to :func:`default_batch_bytes`.
    """
    return (
        _build_stream_reader(spark, batch_bytes)
        .schema(TABLES[name])
        .format(file_format)
        .load(path)
    )


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CRLF-delimited records in a folder as ``origin`` (the source file path) and ``payload``."""
    return _to_feed_records(
        spark.read.text(path, lineSep=RECORD_DELIMITER, recursiveFileLookup=True)
    )


def stream_feed_files(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_feed_files`. A backlog is processed ``batch_bytes`` at a time."""
    return _to_feed_records(
        _build_stream_reader(spark, batch_bytes).text(path, lineSep=RECORD_DELIMITER)
    )


def default_batch_bytes(spark: SparkSession) -> int:
    """Return a micro-batch size in bytes that gives each core a few tasks."""
    return 4 * _BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _build_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return reader.option(
        "maxBytesPerTrigger", batch_bytes or default_batch_bytes(spark)
    )


def _to_feed_records(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_path").alias("origin"),
        F.make_valid_utf8("value").alias("payload"),
    )
