"""Helpers that prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it, including inside array lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` to prevent re-evaluation. Use as a top-level expression in ``select`` or ``withColumn``.

    The optimizer inlines a regular column's expression into every downstream filter that references it.
    It does not inline generators, so this single-element ``explode`` avoids repeated parsing.
    """
    return F.explode(F.array(value))
