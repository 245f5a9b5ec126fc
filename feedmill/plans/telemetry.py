"""Unions, joins and aggregations of telemetry streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.combining import union_tagged
from feedmill.operators.sensors import generate_heartbeats, with_latest_status
from feedmill.scratch import job_folders, scratch_folder
from feedmill.sources.tables import read_table, stream_table
from feedmill.streaming.telemetry import (
    EvenSum,
    MergedTelemetry,
    PrintedTelemetry,
    SensorMinutes,
    sum_even,
)


def even_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the even order quantities, and the even integers from 1 to 100 as a control."""
    job = EvenSum(*job_folders(spark))
    job.drain(
        stream_table(spark, data_dir, "order_requests").select(
            F.col("quantity").alias("value")
        )
    )
    control = sum_even(spark.range(1, 101, numPartitions=1).toDF("value"))
    return union_tagged(range=control, quantities=job.result()).withColumnRenamed(
        "kind", "source"
    )


def merge_samples_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sample and status message streams into one table, tagged by kind."""
    job = MergedTelemetry(*job_folders(spark))
    job.drain(*_read_streams(spark, data_dir))
    return job.result()


def print_live_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sample and status streams to text files, one line per message, and read the lines back."""
    job = PrintedTelemetry(
        *job_folders(spark), destination=scratch_folder(spark, "printed")
    )
    job.drain(*_read_streams(spark, data_dir))
    return job.result()


def stream_sensor_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sample and status streams per sensor and minute."""
    job = SensorMinutes(*job_folders(spark))
    job.drain(*_read_streams(spark, data_dir))
    return job.result()


def samples_with_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the samples with heartbeats generated every five seconds while a sensor is active."""
    samples = read_table(spark, data_dir, "sensor_samples")
    return union_tagged(sample=samples, heartbeat=generate_heartbeats(samples))


def samples_with_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample to its sensor's latest status as of the sample time."""
    # The file row index distinguishes exact duplicates, so even heavily duplicated rows are spread across tasks.
    samples = read_table(spark, data_dir, "sensor_samples").select(
        "*", "_metadata.row_index"
    )
    return with_latest_status(
        samples, read_table(spark, data_dir, "status_messages")
    ).drop("row_index")


def _read_streams(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "sensor_samples"), stream_table(
        spark, data_dir, "status_messages"
    )
