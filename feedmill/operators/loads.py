"""Range partitioning of a table into loads of roughly equal size. Rows with equal sort keys share a load."""

from __future__ import annotations

import math
import os.path
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.folders import Folder
from feedmill.sources.tables import default_batch_bytes

# Split even small tables into this many loads, so that a trial run carries state across batches.
MIN_LOADS = 3


def estimate_load_count(df: DataFrame) -> int:
    """Estimate the number of loads as the source table's size divided by the micro-batch size."""
    files = df.inputFiles()
    if not files:
        return MIN_LOADS
    table_path = (
        files[0] if len(files) == 1 else os.path.commonprefix(files).rpartition("/")[0]
    )
    size_bytes = Folder(df.sparkSession, unquote(table_path)).size()
    return max(math.ceil(size_bytes / default_batch_bytes(df.sparkSession)), MIN_LOADS)


def load_number(
    df: DataFrame, sort_key: Column, num_loads: int | None = None
) -> Column:
    """Return an expression for the zero-based load number, increasing with a non-null numeric ``sort_key``."""
    bounds = _bounds(df, sort_key, num_loads)

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(sort_key <= bounds[mid], binary_search(low, mid)).otherwise(
            binary_search(mid + 1, high)
        )

    return binary_search(0, len(bounds))


def split_into_loads(
    df: DataFrame, sort_key: str, num_loads: int | None = None
) -> list[DataFrame]:
    """Split all rows into ranges of a non-null numeric column. Predicate pushdown skips data outside each range."""
    column, loads, remaining = F.col(sort_key), [], df
    for bound in _bounds(df, column, num_loads):
        loads.append(remaining.filter(column <= bound))
        remaining = df.filter(column > bound)
    return [*loads, remaining]


def _bounds(df: DataFrame, sort_key: Column, num_loads: int | None) -> list[int]:
    """Return the inclusive upper bound of every load except the last."""
    num_loads = num_loads or estimate_load_count(df)
    if num_loads == 1:
        return []
    quantiles = [load / num_loads for load in range(1, num_loads)]
    return (
        df.agg(F.percentile_approx(sort_key, quantiles, 30 * num_loads)).first()[0]
        or []
    )
