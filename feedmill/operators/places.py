"""Geographic distribution of posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import json_values as J
from feedmill.functions.evaluation import let
from feedmill.operators.records import classify_records, is_post

# Maximum absolute value for each axis, in coordinate order.
_COORDINATE_LIMITS = {"longitude": 180, "latitude": 90}


def compute_post_density(records: DataFrame) -> DataFrame:
    """Count ``posts``, ``pinned_posts`` and ``authors`` per day and one-degree cell, keyed by its south-west corner.

    Posts are deduplicated by id, keeping the first delivery. A post is pinned if it has valid coordinates of its own;
    otherwise the center of its place's bounding box is used. Posts with neither are excluded.
    """
    json = F.col("json")
    coordinates = _parse_coordinates(J.get_path(json["coordinates"], "coordinates"))
    post_fields = F.struct(
        F.col("received_at").cast("date").alias("day"),
        F.coalesce(
            coordinates,
            _bounding_box_center(J.get_path(json["place"], "bounding_box.coordinates")),
        ).alias("position"),
        coordinates.isNotNull().alias("pinned"),
        J.as_integer(J.get_path(json["user"], "id")).alias("author"),
    )
    posts = classify_records(records, ["coordinates", "place", "user"]).filter(
        is_post()
    )
    unique_posts = (
        posts.groupBy("id")
        .agg(F.min_by(post_fields, "arrival_no").alias("first"))
        .select("first.*")
    )
    west, south = (
        F.floor(F.col("position")[axis]).cast("int") for axis in _COORDINATE_LIMITS
    )
    return (
        unique_posts.filter(F.col("position").isNotNull())
        .groupBy("day", west.alias("west"), south.alias("south"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if("pinned").alias("pinned_posts"),
            F.count_distinct("author").alias("authors"),
        )
    )


def _parse_coordinates(value: Column) -> Column:
    """Parse a ``[longitude, latitude]`` pair at 32-bit float precision; return null if malformed or out of range."""

    def as_float(number: Column) -> Column:
        return F.when(
            J.json_type(number) == "number",
            J.cast_variant(number, "float").cast("double"),
        )

    def validate_point(numbers: Column) -> Column:
        longitude, latitude = (
            F.get(numbers, index).alias(axis)
            for index, axis in enumerate(_COORDINATE_LIMITS)
        )
        in_range = (F.abs(longitude) <= _COORDINATE_LIMITS["longitude"]) & (
            F.abs(latitude) <= _COORDINATE_LIMITS["latitude"]
        )
        return F.when((F.size(numbers) == 2) & in_range, F.struct(longitude, latitude))

    return let(
        F.transform(J.cast_variant(value, "array<variant>"), as_float), validate_point
    )


def _bounding_box_center(bounding_box: Column) -> Column:
    def compute_center(corners: Column) -> Column:
        midpoints = (
            ((F.array_min(corners[axis]) + F.array_max(corners[axis])) / 2).alias(axis)
            for axis in _COORDINATE_LIMITS
        )
        return F.when(F.size(corners) > 0, F.struct(*midpoints))

    points = F.flatten(
        F.array_compact(J.cast_variant(bounding_box, "array<array<variant>>"))
    )
    return let(F.array_compact(F.transform(points, _parse_coordinates)), compute_center)
