"""Strict parsing of JSON objects with values of any type.

On its own, ``from_json`` ignores input after the first value, coerces numbers to strings and can
misparse the remaining input after a type mismatch. These helpers read each requested value as a variant,
which preserves its JSON type and cannot mismatch, and wrap the text in an envelope to detect trailing input.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.evaluation import let
from feedmill.session import DUPLICATE_KEYS_SETTING

# Envelope keys are randomized per process so that crafted input cannot close or reopen the envelope.
_ITEMS, _END = (f"{name}_{secrets.token_hex(16)}" for name in ("items", "end"))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key in nested objects instead of rejecting the record.

    Sessions from ``build_session`` already enable this, and an explicit setting is never overridden. Spark reads
    the setting at execution time, so it must remain set on other sessions.
    """
    if spark.conf.get(DUPLICATE_KEYS_SETTING, None) is None:
        spark.conf.set(DUPLICATE_KEYS_SETTING, "true")


def parse_object_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given top-level fields into a struct of variants; null unless the text is exactly one object."""
    fields_ddl = ",".join(f"`{name}`:variant" for name in (*field_names, _END))
    return _parse_single_object(text, f"struct<{fields_ddl}>")


def parse_object_entries(text: Column) -> Column:
    """Parse all top-level ``(key, value)`` pairs as written; null unless the text is exactly one object."""
    return F.map_entries(_parse_single_object(text, "map<string,variant>"))


def _parse_single_object(text: Column, object_type: str) -> Column:
    envelope = F.concat(F.lit(f'{{"{_ITEMS}":['), text, F.lit(f',{{"{_END}":true}}]}}'))
    parsed = F.from_json(
        envelope, f"{_ITEMS} array<{object_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def unwrap(result: Column) -> Column:
        items = result[_ITEMS]
        is_valid = (
            result["corrupt"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_END].isNotNull()
        )
        return F.when(is_valid, F.get(items, 0))

    return let(parsed, unwrap)


def get_path(value: Column, path: str) -> Column:
    """Return the variant at a dot-separated path, or null if the path does not exist."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, using null for any part that cannot be cast."""
    return F.try_variant_get(value, "$", data_type)


def is_absent(value: Column) -> Column:
    """Check whether a value is missing or an explicit JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return cast_variant(value, f"struct<{_END}:boolean>").isNotNull()


def as_integer(value: Column) -> Column:
    """Return the value if it is an integer literal that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", cast_variant(value, "bigint"))


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", cast_variant(value, "string"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, object, array, string, boolean or number."""
    return (
        F.when(is_absent(value), "null")
        .when(is_object(value), "object")
        .when(cast_variant(value, "array<variant>").isNotNull(), "array")
        .when(F.schema_of_variant(value) == "STRING", "string")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )
