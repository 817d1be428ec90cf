"""Frequent item set miners: pattern growth, level-wise and id-set intersection.

All three return ``(items array<string> sorted, size int, count long, support double)``
and agree exactly at the same count threshold.

* :func:`fpgrowth` runs MLlib's parallel FP-Growth on basket arrays.
* :func:`apriori` extends each frequent k-set by the items that follow it in a basket, which travel with
  the set, so only the counts of extensions shuffle, after map-side partial aggregation.
* :func:`eclat` keeps a vertical layout: per set, bitmaps of 64 consecutive basket
  ids; a level-(k + 1) count is the popcount of ANDed bitmaps per block.

Each level of the two iterative miners is written to the checkpoint folder
before the next one is counted, then released.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import cut, release

BLOCK_BITS = 6  # 64 baskets per bitmap word


def basket_count(items: DataFrame) -> int:
    """Number of non-empty baskets in long form ``(order_id, item)``."""
    return items.filter(F.col("item").isNotNull()).select("order_id").distinct().count()


def min_count_ceiling(min_support: float, n: int) -> int:
    """Smallest count c with c >= min_support * n, in exact decimal arithmetic."""
    return int((Decimal(str(min_support)) * n).to_integral_value(rounding=ROUND_CEILING))


def min_count_floor(min_support: float, n: int) -> int:
    """max(1, floor(min_support * n)): the rounded-down threshold of the id-set method."""
    return max(1, int((Decimal(str(min_support)) * n).to_integral_value(rounding=ROUND_FLOOR)))


def _finish(counted: DataFrame, n: int) -> DataFrame:
    return counted.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / F.lit(float(n))).alias("support"),
    )


def fpgrowth(baskets: DataFrame, min_count: int, n: int, num_partitions: int | None = None) -> DataFrame:
    """All item sets held by at least ``min_count`` of the ``n`` baskets, by MLlib FP-Growth.

    ``baskets`` has ``items``, an array of distinct items.  MLlib rounds its count
    threshold up from a fraction, so the fraction is set half a basket below
    ``min_count`` and the result filtered on the exact count.
    """
    from pyspark.ml.fpm import FPGrowth

    if n == 0:
        return _finish(baskets.sparkSession.createDataFrame([], "items array<string>, count long"), 1)
    frac = max((min_count - 0.5) / n, 1e-12)
    fp = FPGrowth(itemsCol="items", minSupport=min(frac, 1.0), minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select("items"))
    found = model.freqItemsets.filter(F.col("freq") >= min_count).select("items", F.col("freq").alias("count"))
    return _finish(found, n)


def _frequent_items(items: DataFrame, min_count: int) -> DataFrame:
    return (
        items.filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") >= min_count)
    )


def apriori(
    items: DataFrame, min_count: int | DataFrame, n: int | None = None, max_len: int | None = None, group: str | None = None
) -> DataFrame:
    """Level-wise mining over long-form baskets ``(order_id, item)`` (distinct rows).

    Frequent items are numbered from the rarest on, and each basket is written once as a sorted array of
    these numbers.  Level k keeps ``(sid, rest)`` for every frequent k-set that a basket holds: the set's id and
    the basket's items after its last one.  Exploding ``rest`` gives all extensions, so no level reads the
    baskets again, and the counts shuffle two numbers.  A frequent item comes late in the order and leaves little
    after it.  A set can only be frequent if its k-prefix is, so extending frequent prefixes finds every frequent set.

    With ``group`` (a column of ``items`` naming each basket's group, such as a
    customer segment) ``min_count`` is a DataFrame ``(group, min_count)``, and each group is mined against its own
    baskets.  The result then has the group column and no support.
    """
    keys = [group] if group else []
    clean = items.filter(F.col("item").isNotNull())

    def frequent(counted: DataFrame) -> DataFrame:
        if isinstance(min_count, DataFrame):
            return counted.join(F.broadcast(min_count), keys).filter(F.col("count") >= F.col("min_count")).drop("min_count")
        return counted.filter(F.col("count") >= min_count)

    number = F.monotonically_increasing_id()  # written with the rows, so every re-read sees the same ids
    singles = cut(frequent(clean.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("count"))).orderBy("count", "item").withColumn("sid", number))
    # A basket's items / the least support at most are frequent, which bounds the broadcast.  Baskets stay where they are.
    basket = clean.join(F.broadcast(singles.select(*keys, "item", "sid")), [*keys, "item"]).groupBy(*keys, "order_id").agg(
        F.sort_array(F.collect_list("sid")).alias("rest")
    )

    def extended(held: DataFrame) -> DataFrame:
        """Each extension by an item ``next`` that leaves others to follow."""
        places = held.select("*", F.posexplode(F.expr("slice(rest, 1, size(rest) - 1)")).alias("at", "next"))
        return places.withColumn("rest", F.expr("slice(rest, at + 2, size(rest))")).drop("at")

    held = cut(basket.filter(F.size("rest") > 1).select("rest"))
    occurrences = extended(held).withColumnRenamed("next", "sid")
    current = singles.select(*keys, "sid", F.array("item").alias("items"), "count")
    levels = [current]
    while max_len is None or len(levels) < max_len:
        counts = occurrences.select("sid", F.explode("rest").alias("next")).groupBy("sid", "next").agg(F.count(F.lit(1)).alias("count"))
        if not group:
            counts = frequent(counts)
        grown = counts.join(current.drop("count"), "sid").join(singles.select(F.col("sid").alias("next"), "item"), "next")
        grown = frequent(grown) if group else grown
        found = cut(grown.select(*keys, "sid", "next", "count", F.concat("items", F.array("item")).alias("items"), number.alias("grown")))
        if found.isEmpty():
            break
        current = found.select(*keys, F.col("grown").alias("sid"), "items", "count")
        levels.append(current)
        if max_len is None or len(levels) < max_len:
            longer = extended(occurrences).join(found.select("sid", "next", "grown"), ["sid", "next"])
            last, held = held, cut(longer.select(F.col("grown").alias("sid"), "rest"))
            release(last)
            occurrences = held
    release(held)
    result = reduce(DataFrame.unionByName, [level.drop("sid") for level in levels])
    if group:
        return result.select(group, F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                             F.col("count").cast("long").alias("count"))
    return _finish(result, n or 1)


def eclat(items: DataFrame, min_count: int, n: int, max_len: int | None = None) -> DataFrame:
    """Id-set intersection mining on 64-basket bitmaps.

    Level 1 is ``(items, block, bits)`` with ``block = order_id >> 6`` and bit
    ``order_id & 63`` set for each basket holding the item.  Level k + 1 joins the
    level-k bitmaps of a block with the frequent single-item bitmaps of the same
    block whose item sorts after the set's last item, ANDs them and counts bits.
    """
    spark = items.sparkSession
    clean = items.filter(F.col("item").isNotNull())
    f1 = cut(_frequent_items(clean, min_count))
    bits1 = (
        clean.join(f1.select("item"), "item", "left_semi")
        .groupBy("item", F.shiftright(F.col("order_id"), BLOCK_BITS).alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(cast(1 as bigint), cast(order_id & 63 as int))")).alias("bits"))
    )
    bits1 = cut(bits1.repartition("block"))
    levels = [f1.select(F.array("item").alias("items"), "count")]
    cur = bits1.select(F.array("item").alias("items"), F.col("item").alias("last"), "block", "bits")
    k = 1
    while max_len is None or k < max_len:
        joined = cur.join(
            bits1.select(F.col("item").alias("next"), "block", F.col("bits").alias("nbits")), "block"
        ).filter(F.col("next") > F.col("last"))
        joined = joined.select(
            F.concat("items", F.array("next")).alias("items"),
            F.col("next").alias("last"),
            "block",
            (F.col("bits").bitwiseAND(F.col("nbits"))).alias("bits"),
        ).filter(F.col("bits") != 0)
        counts = cut(
            joined.groupBy("items").agg(F.sum(F.bit_count("bits")).cast("long").alias("count")).filter(F.col("count") >= min_count)
        )
        if counts.isEmpty():
            break
        if max_len is not None and k + 1 >= max_len:
            levels.append(counts)
            break
        held, cur = cur, cut(joined.join(counts.select("items"), "items", "left_semi"))
        if k > 1:
            release(held)
        levels.append(counts)
        k += 1
    result = levels[0]
    for lv in levels[1:]:
        result = result.unionByName(lv)
    return _finish(result, n) if n else _finish(spark.createDataFrame([], "items array<string>, count long"), 1)


def itemset_utility(itemsets: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``itemset_utility`` (sum of the items' prices, 0 for an unpriced item) and
    ``expected_revenue`` = support x utility.  ``prices`` is ``(product_name, price)``,
    one row per name.
    """
    exploded = itemsets.select("items", F.explode("items").alias("product_name"))
    priced = exploded.join(prices.select("product_name", "price"), "product_name", "left")
    # Money is summed in exact cents.
    util = priced.groupBy("items").agg(
        F.sum(F.coalesce(F.col("price"), F.lit(0.0)).cast("decimal(18,2)")).cast("double").alias("itemset_utility")
    )
    return itemsets.join(util, "items", "left").withColumn(
        "itemset_utility", F.coalesce(F.col("itemset_utility"), F.lit(0.0))
    ).withColumn("expected_revenue", F.col("support") * F.col("itemset_utility"))


def itemset_size_profile(itemsets: DataFrame) -> DataFrame:
    """Number of sets and mean support per set size."""
    return itemsets.groupBy("size").agg(
        F.count(F.lit(1)).alias("itemsets"), F.avg("support").alias("mean_support")
    ).orderBy("size")

