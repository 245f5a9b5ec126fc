"""Helpers for running Python on executors: Arrow UDFs and broadcast objects."""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")


def map_values(values: Column, func: Callable[[Any], Any], result_type: str) -> Column:
    """Apply ``func`` to each value. Inputs are converted to Python one at a time to limit memory use on long texts."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_type)

    return F.arrow_udf(map_batches, spark_type)(values)


class BroadcastObject(Generic[T]):
    """A broadcast object of bounded size. Unlike a plain broadcast, it uses cloudpickle to ship its class, as UDFs do."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> T:
        return cloudpickle.loads(self._pickled.value)
