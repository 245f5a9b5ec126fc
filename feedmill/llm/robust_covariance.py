"""Minimum-covariance-determinant estimates for many groups at once, in built-in functions only.

The estimate of a group is the mean and covariance of that share of its points whose covariance has the least
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from a start at the medians: keep
the points nearest to the present estimate, and estimate anew from them. A step sums moments in thin rings of equal
distance, so it takes one scan, and no task sorts the points of a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.scratch import broadcast_if_small, materialize_with_metric, release

# The group that all points belong to besides their own.
_POOLED_GROUP = 0
# Rings per unit of log(1 + squared distance), which gives a group a few thousand at most.
_DISTANCE_BINS = 256
# The steps end when no determinant shrinks by more than this share.
_TOLERANCE = 0.01
_MAX_STEPS = 50
_STANDARD_NORMAL_IQR = 1.349


def with_robust_distance(
    points: DataFrame, floors: Sequence[float], support: float, min_group_size: int
) -> DataFrame:
    """Add each row's Mahalanobis ``distance`` from the estimate of its ``group``, a bigint.

    The coordinates are the columns ``x0``, ``x1`` and so on. Estimates rest on the share ``support`` of the rows that
    are ``fitted``; a group with fewer than ``min_group_size`` of those is judged by the estimate over all groups. The
    squares of ``floors`` are added to the variances, so that a constant coordinate leaves the covariance regular.
    The distance is null if no row is fitted.
    """
    dimensions = len(floors)
    members = points.filter("fitted").withColumn(
        "group", F.explode(F.array("group", F.lit(_POOLED_GROUP).cast("long")))
    )
    start = _initialise_from_medians(members, floors).filter(
        (F.col("members") >= min_group_size) | (F.col("group") == _POOLED_GROUP)
    )
    estimates, groups = materialize_with_metric(start, F.count("*"))
    entries = groups * dimensions
    for _ in range(_MAX_STEPS):
        previous = estimates
        step = _run_concentration_steps(
            members.join(broadcast_if_small(previous, entries), "group"),
            floors,
            support,
        )
        estimates, gain = materialize_with_metric(
            step, F.max(F.col("previous_log_det") - F.col("log_det"))
        )
        release(previous)
        if gain is None or gain <= _TOLERANCE:
            break

    estimates = broadcast_if_small(estimates, entries)
    known = estimates.select(F.col("group").alias("judged_by"))
    assigned = points.join(known, F.col("group") == F.col("judged_by"), "left").fillna(
        _POOLED_GROUP, "judged_by"
    )
    judged = assigned.join(
        estimates.withColumnRenamed("group", "judged_by"), "judged_by", "left"
    )
    return judged.select(
        *points.columns, F.sqrt(_squared_distance(dimensions)).alias("distance")
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, degrees: int) -> float:
    """The distribution function, by the power series of the incomplete gamma function."""
    half, shape = value / 2, degrees / 2
    terms = range(int(2 * half) + 60)
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in terms
    )


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for j, i in combinations_with_replacement(range(dimensions), 2)]


def _initialise_from_medians(members: DataFrame, floors: Sequence[float]) -> DataFrame:
    """An estimate is the centre ``m<i>`` and the Cholesky factor ``l<i>_<j>`` of the covariance."""
    axes = range(len(floors))
    quartiles = (
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in axes
    )
    spreads = [
        f"hypot((q{i}[2] - q{i}[0]) / {_STANDARD_NORMAL_IQR}, {floors[i]})"
        for i in axes
    ]
    return (
        members.groupBy("group")
        .agg(F.count("*").alias("members"), *quartiles)
        .selectExpr(
            "group",
            "members",
            "double('infinity') AS log_det",
            *(f"q{i}[1] AS m{i}" for i in axes),
            *(
                f"{spreads[i] if i == j else '0D'} AS l{i}_{j}"
                for i, j in _lower_triangle_indices(len(floors))
            ),
        )
    )


def _squared_distance(dimensions: int) -> Column:
    """The squared length of the deviation, whitened by forward substitution."""
    whitened: list[str] = []
    for i in range(dimensions):
        explained = "".join(
            f" - l{i}_{j} * {earlier}" for j, earlier in enumerate(whitened)
        )
        whitened.append(f"((x{i} - m{i}{explained}) / l{i}_{i})")
    return F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def _run_concentration_steps(
    members: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    dimensions = len(floors)
    triangle = _lower_triangle_indices(dimensions)
    moments = {f"m{i}": f"x{i}" for i in range(dimensions)} | {
        f"p{i}_{j}": f"x{i} * x{j}" for i, j in triangle
    }
    ring = F.floor(F.log1p(_squared_distance(dimensions)) * _DISTANCE_BINS).alias(
        "ring"
    )
    rings = members.groupBy("group", "members", "log_det", ring).agg(
        F.count("*").alias("points"),
        *(F.expr(f"sum({value})").alias(name) for name, value in moments.items()),
    )

    # The ring at the edge counts in part, so that the weights add up to the size of the subset exactly.
    subset = F.ceil(F.col("members") * support)
    nearer = F.sum("points").over(Window.partitionBy("group").orderBy("ring")) - F.col(
        "points"
    )
    share = F.least(
        F.greatest((subset - nearer) / F.col("points"), F.lit(0.0)), F.lit(1.0)
    )
    estimates = (
        rings.withColumn("weight", share / subset)
        .groupBy("group", "members", F.col("log_det").alias("previous_log_det"))
        .agg(*(F.expr(f"sum(weight * {name})").alias(name) for name in moments))
    )

    # The inner points of a normal distribution spread less than all of them, by this factor.
    consistency = support / _chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    for i, j in triangle:
        rest = f"{consistency}D * (p{i}_{j} - m{i} * m{j})" + "".join(
            f" - l{i}_{k} * l{j}_{k}" for k in range(j)
        )
        entry = (
            f"sqrt({rest} + pow({floors[i]}, 2))" if i == j else f"({rest}) / l{j}_{j}"
        )
        estimates = estimates.withColumn(f"l{i}_{j}", F.expr(entry))
    return estimates.withColumn(
        "log_det", F.expr(" + ".join(f"2 * ln(l{i}_{i})" for i in range(dimensions)))
    )
