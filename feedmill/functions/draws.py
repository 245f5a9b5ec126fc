"""Deterministic pseudorandom values derived from a key.

``rand()`` can return different values when the input is repartitioned or a task is retried. Hashing
the row's key gives the same value on every attempt and in every branch of a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_int(upper_bound: Column | int, *key_parts: Column | int) -> Column:
    """Return a uniform bigint in ``[0, upper_bound)``. Different integer keys give independent values."""
    return (
        F.shiftrightunsigned(
            F.xxhash64(*(F.lit(part).cast("bigint") for part in key_parts)), 1
        )
        % upper_bound
    )


def element_at_index(values: Sequence[str], index: Column) -> Column:
    """Return the value at a zero-based index, or null if the index is out of bounds."""
    return F.get(F.lit(list(values)), index.try_cast("int"))
