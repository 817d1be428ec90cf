"""Baskets: the item sets of orders, in long form ``(order_id, item)`` or as arrays.

Items are product names exactly as stored.  All basket-building shuffles are
keyed on ``order_id``, so the long form and the arrays come out partitioned by
basket and later per-basket joins do not shuffle them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import unit_hash, hash_key
from ..functions.lineage import store
from ..functions.partitions import dealt


def top_items(named: DataFrame, n: int | None, item: str = "product_name") -> DataFrame:
    """The ``n`` names with most lines, ties by name ascending (all names when n is None)."""
    counts = named.groupBy(item).agg(F.count(F.lit(1)).alias("lines"))
    if n is None:
        return counts.select(F.col(item).alias("item"), "lines")
    return counts.orderBy(F.col("lines").desc(), F.col(item).asc()).limit(n).select(F.col(item).alias("item"), "lines")


def basket_items(named: DataFrame, top_n: int | None = None, item: str = "product_name") -> DataFrame:
    """Distinct ``(order_id, item)`` over the top ``top_n`` names (all when None)."""
    pairs = named.select("order_id", F.col(item).alias("item"))
    if top_n is not None:
        # top_n rows at most: a proven bound for the broadcast.
        pairs = pairs.join(F.broadcast(top_items(named, top_n, item).select("item")), "item", "left_semi")
    return pairs.distinct()


def top_basket_items(lines: DataFrame, products: DataFrame, top_n: int) -> DataFrame:
    """:func:`basket_items` over the ``top_n`` names, from lines without names.

    Lines are counted by product first.  Only those of the chosen names then travel to their order, as numbers, and get
    their names there.
    """
    named = products.filter(F.col("product_name").isNotNull()).select("product_id", F.col("product_name").alias("item"))
    sold = store(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")).join(named, "product_id"))
    top = sold.groupBy("item").agg(F.sum("lines").alias("lines")).orderBy(F.col("lines").desc(), "item").limit(top_n)
    # top_n rows at most: a proven bound for the broadcast.
    chosen = store(sold.join(F.broadcast(top.select("item")), "item", "left_semi"))
    rows = chosen.agg(F.sum("lines")).first()[0] or 0
    names = chosen.groupBy("item").agg(F.min("product_id").alias("number"))
    numbers = store(chosen.join(names, "item").select("product_id", "number", "item").distinct())
    pairs = lines.select("order_id", "product_id").join(numbers.select("product_id", "number"), "product_id").select("order_id", "number")
    return dealt(pairs, "order_id", rows).distinct().join(numbers.select("number", "item").distinct(), "number").select("order_id", "item")


def baskets_from_items(items: DataFrame) -> DataFrame:
    """``(order_id, items)`` with the basket's distinct items sorted ascending; no empty baskets."""
    return items.groupBy("order_id").agg(F.array_sort(F.collect_set("item")).alias("items"))


def holdout_split(items: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Split long-form baskets by a keyed hash of ``order_id``: training baskets have
    u < train_fraction.  Validation baskets keep only training items; baskets that
    become empty stay, as ``(order_id, item=NULL)`` rows.
    """
    u = unit_hash("order_id", seed)
    tagged = items.withColumn("_train", u < F.lit(train_fraction))
    train = tagged.filter("_train").drop("_train")
    vocab = train.select("item").distinct()
    val_all = tagged.filter(~F.col("_train")).drop("_train")
    val_orders = val_all.select("order_id").distinct()
    val_kept = val_all.join(vocab, "item", "left_semi")
    val = val_orders.join(val_kept, "order_id", "left").select("order_id", "item")
    return train, val


def sample_baskets(items: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """The ``n`` baskets (all if fewer) with the smallest keyed hash of ``order_id``,
    ties by ``order_id``: an exact-size sample without replacement, repeatable.
    """
    keys = items.select("order_id").distinct().withColumn("_u", hash_key("order_id", seed))
    chosen = keys.orderBy("_u", "order_id").limit(n).select("order_id")
    # at most n rows: a proven bound
    return items.join(F.broadcast(chosen), "order_id", "left_semi")


def item_support(items: DataFrame) -> DataFrame:
    """Per item: baskets holding it and its share of all non-empty baskets."""
    n = items.filter(F.col("item").isNotNull()).select("order_id").distinct().agg(F.count(F.lit(1)).alias("_n"))
    counts = items.filter(F.col("item").isNotNull()).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.crossJoin(F.broadcast(n)).select(
        "item", "baskets", (F.col("baskets") / F.col("_n")).alias("support")
    )
