"""Declared schemas of the raw input tables.

Every reader casts to these types by column name, so a file whose physical
types differ slightly (int32 against int64, say) still yields the same
DataFrame schema, and a missing column fails early with the table's name.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _L), ("user_id", _L), ("order_number", _I), ("order_dow", _I),
        ("order_hour_of_day", _I), ("days_since_prior_order", _D),
    ),
    "order_lines": _schema(
        ("order_id", _L), ("product_id", _L), ("add_to_cart_order", _I), ("reordered", _I),
    ),
    "products": _schema(
        ("product_id", _L), ("product_name", _S), ("aisle_id", _I), ("department_id", _I),
    ),
    "aisles": _schema(("aisle_id", _I), ("aisle", _S)),
    "departments": _schema(("department_id", _I), ("department", _S)),
    "shelf_prices": _schema(("product_id", _L), ("price", _D)),
    "cart_requests": _schema(
        ("cart_id", _L), ("user_id", _L), ("requested_at", _TS), ("received_at", _TS),
        ("cart_text", _S),
    ),
    "rule_exports": _schema(
        ("antecedents", _S), ("consequents", _S), ("antecedent_support", _D),
        ("consequent_support", _D), ("support", _D), ("confidence", _D), ("lift", _D),
        ("leverage", _D), ("conviction", _D), ("jaccard", _D), ("kulczynski", _D),
        ("rule_utility", _D), ("expected_revenue", _D),
    ),
    "segment_rule_exports": _schema(
        ("file_name", _S), ("antecedents", _S), ("consequents", _S), ("support", _D),
        ("confidence", _D), ("lift", _D),
    ),
    "scenarios": _schema(
        ("scenario_id", _L), ("monthly_orders", _I), ("adoption_rate", _D), ("discount", _D),
        ("targeted_customers", _I), ("untargeted_customers", _I),
    ),
    "segment_strategies": _schema(
        ("cluster", _I), ("segment_name", _S), ("discount_level", _S), ("goal", _S),
    ),
}

# Columns each job needs; a table may carry more, which pass through.
REQUIRED: dict[str, tuple[str, ...]] = {name: tuple(s.fieldNames()) for name, s in SCHEMAS.items()}
REQUIRED["segment_rule_exports"] = ("file_name", "antecedents", "consequents", "support", "confidence", "lift")
