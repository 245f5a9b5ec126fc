"""Aggregate functions with a default value for empty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def max_id_or_zero(column: Column | str) -> Column:
    """Return the maximum id, with a lower bound of 0, so adding 1 always gives the next id."""
    return F.greatest(F.max(column), F.lit(0))
