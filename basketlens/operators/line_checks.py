"""Checks of raw order lines: which lines are sound, and why the others are not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def check_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct line with its ``reason`` for rejection and how many ``lines`` it stands for.

    The first reason that applies counts: ``unknown_order``, ``unknown_product``, ``exact_repeat`` (copies of a
    line beyond the first) and ``repeated_product`` (an order's further lines of a product; the one put first in
    the cart stays).  A sound line has no reason and stands for itself.  Copies are counted before anything else, so
    a line that is sent many times stays one row.
    """
    counted = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    known_orders = orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("has_product", F.lit(True))
    seen = counted.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    first = Window.partitionBy("order_id", "product_id").orderBy(
        F.col("add_to_cart_order").asc_nulls_last(), F.col("reordered").asc_nulls_last()
    )
    unknown = F.when(F.col("has_order").isNull(), "unknown_order").when(F.col("has_product").isNull(), "unknown_product")
    seen = seen.withColumn("place", F.row_number().over(first)).withColumn("unknown", unknown)
    own = F.struct(
        F.coalesce("unknown", F.when(F.col("place") > 1, "repeated_product")).alias("reason"),
        F.when(F.col("unknown").isNotNull(), F.col("n")).otherwise(1).cast("long").alias("lines"),
    )
    copies = F.struct(
        F.lit("exact_repeat").alias("reason"),
        F.when(F.col("unknown").isNotNull(), 0).otherwise(F.col("n") - 1).cast("long").alias("lines"),
    )
    return seen.select(*LINE_COLUMNS, F.inline(F.array(own, copies))).filter("lines > 0")
