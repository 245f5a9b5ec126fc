"""Streaming jobs that merge, summarize and aggregate telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedmill.folders import Folder, empty_dataframe
from feedmill.functions.aggregates import total
from feedmill.functions.times import floor_to_multiple
from feedmill.operators.combining import union_tagged
from feedmill.sinks.branches import print_lines
from feedmill.sinks.tables import KeyedTable, SnapshotStore
from feedmill.streaming.deliveries import DeduplicatedLog
from feedmill.streaming.job import StreamJob

MERGED_SCHEMA = (
    "kind string, sensor_id bigint, time_ms bigint, reading float, text string"
)

_MINUTE_MS = 60_000
_LINE_PATTERN = r"(?s)\A(-?\d+) (Sample|Status)\((-?\d+),(.*)\)\z"
# Unicode line breaks that JSON encoding does not escape.
_UNICODE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


class MergedTelemetry(StreamJob):
    """Writes a stream of samples and a stream of status messages to one table. Neither input blocks the other."""

    def result(self) -> DataFrame:
        return (self.output / "merged").read(MERGED_SCHEMA)

    def _writers(
        self, samples: DataFrame, statuses: DataFrame
    ) -> dict[str, DataStreamWriter]:
        writer = union_tagged(sample=samples, status=statuses).writeStream.format(
            "parquet"
        )
        return {"merge": writer.option("path", (self.output / "merged").path)}


class PrintedTelemetry(StreamJob):
    """Prints every sample and status message on arrival, as a line like ``7 Sample(1000,0.5)``.

    Lines go to the console, or to text files in ``destination`` if given. The files are written in parallel by the
    executors and contain each line exactly once. Neither input blocks the other.
    """

    def __init__(
        self, output: Folder, checkpoint: Folder, destination: Folder | None = None
    ):
        super().__init__(output, checkpoint)
        self._destination = destination

    def result(self) -> DataFrame:
        """Return each ``line`` in the destination with its parsed fields. Empty when printing to the console."""
        exists = self._destination is not None and self._destination.exists()
        lines = (
            self.spark.read.text(self._destination.path)
            if exists
            else empty_dataframe(self.spark, "value string")
        )
        sensor_id, kind, time_ms, value = (
            F.regexp_extract("value", _LINE_PATTERN, group) for group in range(1, 5)
        )
        text = F.get(
            F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>"), 0
        )
        return lines.select(
            F.col("value").alias("line"),
            F.lower(kind).alias("kind"),
            sensor_id.try_cast("bigint").alias("sensor_id"),
            time_ms.try_cast("bigint").alias("time_ms"),
            F.when(kind == "Sample", value.try_cast("float")).alias("reading"),
            F.when(kind == "Status", text).alias("text"),
        )

    def _writers(
        self, samples: DataFrame, statuses: DataFrame
    ) -> dict[str, DataStreamWriter]:
        quoted = F.btrim(F.to_json(F.array("text")), F.lit("[]"))
        for line_break in _UNICODE_BREAKS:
            quoted = F.replace(
                quoted, F.lit(line_break), F.lit(f"\\u{ord(line_break):04x}")
            )
        lines = samples.select(
            F.format_string("%s Sample(%s,%s)", "sensor_id", "time_ms", "reading")
        ).union(
            statuses.select(
                F.format_string("%s Status(%s,%s)", "sensor_id", "time_ms", quoted)
            )
        )
        writer = lines.toDF("line").writeStream
        if self._destination is None:
            return {
                "print": writer.foreachBatch(lambda batch_df, _: print_lines(batch_df))
            }
        return {"print": writer.format("text").option("path", self._destination.path)}


class SensorMinutes(StreamJob):
    """Aggregates both streams per sensor and minute. Rows are deduplicated, and late data is never dropped."""

    def __init__(self, output: Folder, checkpoint: Folder):
        super().__init__(output, checkpoint)
        self._rows = DeduplicatedLog(
            output / "seen",
            MERGED_SCHEMA,
            keys=["time_ms", "sensor_id", "kind", "reading", "text"],
        )
        self._minutes = KeyedTable(
            output / "minutes",
            """sensor_id bigint, minute_ms bigint, samples bigint, statuses bigint, readings bigint,
            reading_sum double, min_reading float, max_reading float""",
            self._add_up,
        )

    def result(self) -> DataFrame:
        """Return the sample and status counts, and the min, max and mean of the finite readings."""
        mean = F.try_divide("reading_sum", "readings")
        return (
            self._minutes.read()
            .withColumn("mean_reading", mean)
            .drop("readings", "reading_sum")
        )

    def _writers(
        self, samples: DataFrame, statuses: DataFrame
    ) -> dict[str, DataStreamWriter]:
        return {
            "summarize": union_tagged(
                sample=samples, status=statuses
            ).writeStream.foreachBatch(self._summarize)
        }

    def _summarize(self, batch_df: DataFrame, batch_id: int) -> None:
        finite_reading = F.when(F.abs("reading") < float("inf"), F.col("reading"))
        partials = self._rows.admit(batch_df, batch_id).select(
            "sensor_id",
            floor_to_multiple(F.col("time_ms"), _MINUTE_MS).alias("minute_ms"),
            (F.col("kind") == "sample").cast("bigint").alias("samples"),
            (F.col("kind") == "status").cast("bigint").alias("statuses"),
            finite_reading.isNotNull().cast("bigint").alias("readings"),
            finite_reading.cast("double").alias("reading_sum"),
            finite_reading.alias("min_reading"),
            finite_reading.alias("max_reading"),
        )
        self._minutes.merge(self._add_up(partials), batch_id)

    @staticmethod
    def _add_up(partials: DataFrame) -> DataFrame:
        return partials.groupBy("sensor_id", "minute_ms").agg(
            *(
                F.sum(name).alias(name)
                for name in ("samples", "statuses", "readings", "reading_sum")
            ),
            F.min("min_reading").alias("min_reading"),
            F.max("max_reading").alias("max_reading"),
        )


def sum_even(numbers: DataFrame) -> DataFrame:
    """Return one row with the count (``numbers``) and sum (``total``) of the even integers in the ``value`` column."""
    return numbers.filter(F.col("value") % 2 == 0).agg(
        F.count("*").alias("numbers"), total("value").alias("total")
    )


class EvenSum(StreamJob):
    """Maintains a running count and sum of the even integers in a stream's ``value`` column."""

    def __init__(self, output: Folder, checkpoint: Folder):
        super().__init__(output, checkpoint)
        self._fold = SnapshotStore(output / "fold", "numbers bigint, total bigint")

    def result(self) -> DataFrame:
        """Return one row with the count and sum, both zero until an even number arrives."""
        return self._add_up(self._fold.latest())

    def _writers(self, numbers: DataFrame) -> dict[str, DataStreamWriter]:
        return {"fold": numbers.select("value").writeStream.foreachBatch(self._step)}

    def _step(self, numbers: DataFrame, batch_id: int) -> None:
        self._fold.save(
            self._add_up(sum_even(numbers).union(self._fold.latest(before=batch_id))),
            batch_id,
        )

    @staticmethod
    def _add_up(partials: DataFrame) -> DataFrame:
        return partials.agg(
            total("numbers").alias("numbers"), total("total").alias("total")
        )
