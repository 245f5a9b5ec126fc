"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans import (
    exchange,
    feed,
    learning,
    live_feed,
    orders,
    posts,
    telemetry,
    words,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            feed,
            live_feed,
            words,
            posts,
            exchange,
            orders,
            telemetry,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
