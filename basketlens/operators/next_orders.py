"""What customers buy next: order sequences, rules between neighbouring orders, campaign lists and a back test."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from ..functions.lineage import cut, store
from ..functions.partitions import dealt, parts
from .enrich import distinct_orders
from .itemsets import min_count_ceiling
from .rules import confidence_at_least, lift_at_least

#: Popular names that are tried on all carts at once.
NAMES_AT_ONCE = 64
#: Pairs of names that a task compares, about.
COMPARED = 10_000_000


def user_baskets(lines: DataFrame, numbers: DataFrame, orders: DataFrame, rows: int) -> DataFrame:
    """(user_id, order_number, order_id, lines) of every known order that holds a product of ``numbers`` (product_id, number).

    ``lines`` has a struct (product_id, item) for each line, where ``item`` is the product's number.  The orders come dealt by user;
    ``rows`` is the number of order lines.
    """
    numbered = lines.select("order_id", "product_id").join(numbers.withColumnRenamed("number", "item"), "product_id")
    baskets = dealt(numbered, "order_id", rows).groupBy("order_id").agg(F.collect_list(F.struct("product_id", "item")).alias("lines"))
    owners = distinct_orders(dealt(orders.select("user_id", "order_number", "order_id"), "order_id", rows))
    return dealt(owners.join(baskets, "order_id").select("user_id", "order_number", "order_id", "lines"), "user_id", rows)


def with_cart(baskets: DataFrame) -> DataFrame:
    """``baskets`` with ``cart``: for each user's last order the distinct items of the one before it, null for every other order."""
    by_user = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    last = F.lead("order_id").over(by_user).isNull() & F.col("user_id").isNotNull()
    before = F.lag("lines").over(by_user)
    return baskets.select("user_id", "order_id", "lines", F.when(last, F.array_distinct(before["item"])).alias("cart"))


def next_order_rules(
    items: DataFrame, min_support: float = 0.002, min_confidence: float = 0.1, min_lift: float = 1.0
) -> DataFrame:
    """Rules a -> b: customers who buy a often buy b in their very next order.

    Support, confidence and lift are counted over steps from one order to the next.  A step is one row with the items of both
    orders.  Items that are too rare on their side of the step cannot be in a rule, and are dropped before items are paired.
    """
    baskets = items.groupBy("user_id", "order_number", "order_id").agg(F.collect_set("item").alias("earlier"))
    by_user = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    steps = store(baskets.select("earlier", F.lead("earlier").over(by_user).alias("later")).filter("later IS NOT NULL"))
    total = steps.count()
    least = max(1, min_count_ceiling(min_support, total))

    def frequent(side: str, name: str) -> DataFrame:
        counts = steps.select(F.explode(side).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias(f"{name}_count"))
        return cut(counts.filter(F.col(f"{name}_count") >= least))

    n_a, n_b = frequent("earlier", "antecedent"), frequent("later", "consequent")
    # At most (items of a basket) / min_support names are frequent: a proven bound for the broadcasts.
    held = steps.select("later", F.explode("earlier").alias("antecedent")).join(F.broadcast(n_a), "antecedent", "left_semi")
    pairs = held.select("antecedent", F.explode("later").alias("consequent")).join(F.broadcast(n_b), "consequent", "left_semi")
    both = pairs.filter("antecedent != consequent").groupBy("antecedent", "consequent").agg(F.count(F.lit(1)).alias("count"))
    rules = both.filter(F.col("count") >= least).join(n_a, "antecedent").join(n_b, "consequent")
    rules = rules.filter(confidence_at_least(min_confidence) & lift_at_least(min_lift, total))
    n, a, b = (F.col(c).cast("double") for c in ("count", "antecedent_count", "consequent_count"))
    return rules.select(
        "antecedent", "consequent", F.col("count").alias("steps"), (n / float(total or 1)).alias("support"),
        (n / a).alias("confidence"), (n * float(total) / (a * b)).alias("lift"),
    )


def similar_items(names: DataFrame, targets: DataFrame) -> DataFrame:
    """(item, similar): for each item of ``names`` the items of ``targets`` whose name contains its name or lies in it, ignoring case.

    Both tables are (item, name).  ``targets`` are the few hundred names that may be suggested, which bounds their broadcast.
    """
    pairs = names.count() * targets.count()
    own = names.select("item", F.lower("name").alias("own")).repartition(parts(pairs * 1_000_000 // COMPARED), "item")
    other = F.broadcast(targets.select(F.col("item").alias("target"), F.lower("name").alias("other")))
    alike = own.join(other, F.col("own").contains(F.col("other")) | F.col("other").contains(F.col("own")))
    return store(alike.groupBy("item").agg(F.collect_set("target").alias("similar")))


def suggest(carts: DataFrame, rules: DataFrame, names: DataFrame, k: int = 5) -> DataFrame:
    """(user_id, names, places): the up to ``k`` best items that ``rules`` suggest for each cart, and the places of their rules.

    ``carts`` is (user_id, items, known), dealt by user; items that are ``known``, or similar to one in the cart, are left out.
    ``rules`` are (place, antecedent, consequent), best first by ``place``.  Rules and similar items are looked up by the cart's
    items, so that each user's choice is made on one row.
    """
    targets = rules.select(F.col("consequent").alias("item")).distinct().join(names, "item")
    own = rules.groupBy(F.col("antecedent").alias("item")).agg(F.collect_list(F.struct("place", "consequent")).alias("rules"))
    held = carts.select("user_id", F.explode("items").alias("item"))
    met = held.join(store(own), "item", "left").join(similar_items(names, targets), "item", "left").groupBy("user_id").agg(
        F.array_sort(F.flatten(F.collect_list("rules"))).alias("found"), F.flatten(F.collect_list("similar")).alias("similar")
    )
    fresh = F.array_except(F.array_except(F.col("found.consequent"), "similar"), "known")
    chosen = carts.select("user_id", "known").join(met, "user_id").select("user_id", "found", F.slice(fresh, 1, k).alias("names"))
    place = F.transform("names", lambda name: F.element_at(F.filter("found", lambda rule: rule["consequent"] == name), 1)["place"])
    return chosen.select("user_id", "names", place.alias("places"))


def cross_sell(baskets: DataFrame, rules: DataFrame, names: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each user that their latest order suggests and that they have never bought.

    ``baskets`` are those of :func:`user_baskets`; ``rules`` those of :func:`suggest` with their metrics.
    """
    items = baskets.select("user_id", "order_number", "order_id", F.array_distinct("lines.item").alias("items"))
    carts = items.groupBy("user_id").agg(
        F.max(F.struct("order_number", "order_id", "items"))["items"].alias("items"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("known"),
    )
    found = suggest(carts, rules, names, k).select("user_id", F.posexplode("places").alias("at", "place"))
    label = lambda side, out: names.select(F.col("item").alias(side), F.col("name").alias(out))
    labelled = rules.join(label("consequent", "item"), "consequent").join(label("antecedent", "because"), "antecedent")
    return found.join(store(labelled), "place").select(
        "user_id", (F.col("at") + 1).cast("int").alias("rank"), "item", "because", "confidence", "lift", "expected_revenue"
    )


def suggest_popular(carts: DataFrame, popularity: DataFrame, k: int = 5, names: DataFrame | None = None) -> DataFrame:
    """(user_id, names): the ``k`` most bought names that are not similar to one in the user's cart.

    The ranked names (``name``, ``rank`` from 1) are tried in blocks, until every cart is full or the names end.  Carts hold names,
    or the numbers that ``names`` (item, name) gives them; ``popularity`` then has the column ``item`` too.
    """
    if names is None:
        names = cut(carts.select(F.explode("items").alias("item")).distinct().withColumn("name", F.col("item")))
        popularity = popularity.withColumn("item", F.col("name"))
    kind = names.schema["item"].dataType.simpleString()
    none = F.array().cast(f"array<{kind}>")
    done, short, start = None, carts.select("user_id", "items", none.alias("names")), 0
    while True:
        block = popularity.filter(F.col("rank").between(start + 1, start + NAMES_AT_ONCE))
        tried = [r["item"] for r in block.orderBy("rank").collect()]
        held = short.select("user_id", F.explode("items").alias("item")).join(similar_items(names, block), "item")
        similar = held.groupBy("user_id").agg(F.flatten(F.collect_set("similar")).alias("similar"))
        fresh = F.array_except(F.array(*map(F.lit, tried)).cast(f"array<{kind}>"), F.coalesce("similar", none))
        state = cut(short.join(similar, "user_id", "left").select("user_id", "items", F.slice(F.concat("names", fresh), 1, k).alias("names")))
        done = state if done is None else done.filter(F.size("names") == k).unionByName(state)
        short, start = state.filter(F.size("names") < k), start + NAMES_AT_ONCE
        if len(tried) < NAMES_AT_ONCE or short.isEmpty():
            return done.select("user_id", "names")


def score_suggestions(suggested: DataFrame, bought: DataFrame, method: str) -> DataFrame:
    """One row: how many of the names (user_id, names) are among those that the users then ``bought`` (user_id, items)."""
    hits = F.coalesce(F.array_size(F.array_intersect("items", "names")), F.lit(0))
    each = bought.join(suggested, "user_id", "left").select(hits.alias("hits"), F.coalesce(F.array_size("names"), F.lit(0)).alias("given"))
    sums = each.agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("given"), F.lit(0)).cast("long").alias("recommended"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("long").alias("hits"), F.count_if(F.col("hits") > 0).alias("lucky"),
    )
    return sums.select(
        F.lit(method).alias("method"), "customers", "recommended", "hits",
        safe_ratio("hits", "recommended").alias("precision"), safe_ratio("lucky", "customers").alias("hit_rate"),
    )
