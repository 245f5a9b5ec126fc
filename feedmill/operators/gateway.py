"""Parsing of order gateway JSON messages into typed orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import json_values as J
from feedmill.functions.draws import element_at_index
from feedmill.functions.evaluation import evaluate_once
from feedmill.functions.times import parse_iso_timestamp
from feedmill.schemas import MAX_SYMBOL_LENGTH, ORDER_TYPES, PRICE_TYPE, UNASSIGNED_ID

_ORDER_JSON_KEYS = (
    "orderType",
    "executionPrice",
    "symbol",
    "userId",
    "quantity",
    "executionDate",
)

# Rejection reason for each column that fails to parse, in validation order.
_REJECTION_REASONS = {
    "json": "malformed",
    "order_type": "bad_type",
    "execution_price": "bad_price",
    "symbol": "bad_symbol",
    "user_id": "bad_user",
    "quantity": "bad_quantity",
    "execution_date": "bad_date",
}


def parse_orders(messages: DataFrame) -> DataFrame:
    """Parse messages of kind ``order`` into typed order columns, with a rejection ``reason`` for invalid ones.

    The order type may be a name or an ordinal. Order ids are left unassigned, and a missing execution date
    defaults to ``received_at``. Quoted numbers are invalid.
    """
    J.allow_duplicate_keys(messages.sparkSession)
    json = F.col("json")
    type_name = J.as_string(json["orderType"])
    symbol = J.as_string(json["symbol"])
    date = json["executionDate"]
    type_from_ordinal = element_at_index(ORDER_TYPES, J.as_integer(json["orderType"]))
    columns = {
        "order_id": F.lit(UNASSIGNED_ID).cast("bigint"),
        "execution_date": F.when(J.is_absent(date), F.col("received_at")).otherwise(
            parse_iso_timestamp(J.as_string(date))
        ),
        "order_type": F.when(type_name.isin(*ORDER_TYPES), type_name).otherwise(
            type_from_ordinal
        ),
        "execution_price": _parse_price(json["executionPrice"], F.col("body")),
        "symbol": F.when(F.length(symbol) <= MAX_SYMBOL_LENGTH, symbol),
        "user_id": J.as_integer(json["userId"]).try_cast("int").cast("bigint"),
        "quantity": J.as_integer(json["quantity"]).try_cast("int"),
    }
    return (
        messages.filter(F.col("kind") == "order")
        .withColumn(
            "json",
            evaluate_once(J.parse_object_fields(F.col("body"), _ORDER_JSON_KEYS)),
        )
        .withColumns(columns)
        .withColumn(
            "reason",
            F.coalesce(
                *(
                    F.when(F.col(name).isNull(), reason)
                    for name, reason in _REJECTION_REASONS.items()
                )
            ),
        )
        .drop("json", "kind")
    )


def _parse_price(value: Column, body: Column) -> Column:
    """Round a JSON number's exact decimal value to cents; return null if it is non-numeric or overflows.

    A variant stores scientific notation and very long numbers as doubles, which can misround a half cent.
    These are reparsed as decimals unless their magnitude alone determines the result, because expanding
    a very large exponent would stall the task.
    """
    needs_reparse = (F.schema_of_variant(value) == "DOUBLE") & F.abs(
        J.cast_variant(value, "double")
    ).between(1e-3, 1e3)
    reparsed_price = F.from_json(body, f"executionPrice {PRICE_TYPE}")["executionPrice"]
    price = F.when(needs_reparse, reparsed_price).otherwise(
        J.cast_variant(value, PRICE_TYPE)
    )
    return F.when(J.json_type(value) == "number", price)
