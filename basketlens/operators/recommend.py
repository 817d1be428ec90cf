"""Batch recommendation for whole tables of typed carts.

Carts stay one row each, with their items as an array in typed order, so the
skip tests (in the cart, already chosen, or similar to a cart item) are array
expressions on the cart's own row.  Each item looks up the best rules of its text,
and only carts that skip all of those meet the item's other rules.  Popularity
padding uses a short ranked list held as an array literal (top ``pad_depth``
names), and only carts whose skips exhaust that list take a second, exact pass
over the full ranked list, block by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import similar_names
from ..functions.lineage import cut, store
from ..functions.ordering import global_rank, rank_within, top_per_group
from .contained_sets import contained_sets

PAD_DEPTH = 64
#: Best rules of an item that a cart tries at first.
RULE_DEPTH = 64
NO_DEPARTMENT = "\u0000"
BLOCK = 4096


def _trimmed(x: Column) -> Column:
    # Unicode white space at both ends, as a typed list is usually cleaned.
    return F.regexp_replace(x, r"(?U)^\s+|\s+$", "")


def typed_items(text: Column) -> Column:
    """The trimmed, non-empty pieces between the commas of a typed cart, in typed order."""
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), ",", -1), _trimmed), lambda x: x != "")


def cart_items(cart_requests: DataFrame) -> DataFrame:
    """One row per distinct cart: ``(cart_id, user_id, items)`` with the trimmed,
    non-empty comma-separated pieces of its text in typed order.  A re-sent cart
    counts once: its first received copy stands for it."""
    first = cart_requests.groupBy("cart_id").agg(
        F.min(F.struct("received_at", "cart_text", "user_id")).alias("_f")
    ).select("cart_id", "_f.user_id", "_f.cart_text")
    return first.select("cart_id", "user_id", typed_items(F.col("cart_text")).alias("items"))


def parse_carts(cart_requests: DataFrame) -> DataFrame:
    """``(cart_id, pos, item)``: one row per item, numbered 1.. in typed order."""
    return cart_items(cart_requests).select("cart_id", F.posexplode("items").alias("pos", "item")).select(
        "cart_id", (F.col("pos") + 1).cast("int").alias("pos"), "item"
    )


def _excluded(x: Column, items: str = "items", chosen: str = "chosen") -> Column:
    """x is in the cart, already chosen, or similar to a cart item."""
    return (
        F.array_contains(F.col(items), x)
        | F.array_contains(F.col(chosen), x)
        | F.exists(F.col(items), lambda t: similar_names(t, x))
    )


def _order_cols(prefix: str = "") -> list[Column]:
    return [
        F.col(f"{prefix}expected_revenue").desc_nulls_last(), F.col(f"{prefix}lift").desc_nulls_last(),
        F.col(f"{prefix}confidence").desc_nulls_last(), F.col(f"{prefix}consequent").asc(),
    ]


def business_pairs(rules: DataFrame, min_confidence: float | None = 0.1, min_lift: float | None = 1.0) -> DataFrame:
    """One-to-one, not-similar rules as ``(antecedent, consequent, metrics)``, thresholds inclusive."""
    one = rules.filter((F.size("antecedents") == 1) & (F.size("consequents") == 1)).select(
        F.element_at("antecedents", 1).alias("antecedent"), F.element_at("consequents", 1).alias("consequent"),
        "confidence", "lift", "expected_revenue",
    ).filter(~similar_names(F.col("antecedent"), F.col("consequent")))
    cond = F.lit(True)
    if min_confidence is not None:
        cond = cond & (F.col("confidence") >= min_confidence)
    if min_lift is not None:
        cond = cond & (F.col("lift") >= min_lift)
    return one.filter(F.coalesce(cond, F.lit(False)))


def ranked_names(popularity: DataFrame) -> DataFrame:
    """``(name, popularity, prank)``: names by popularity descending, then name."""
    return global_rank(popularity.select(F.col("product_name").alias("name"), "popularity"),
                       [("popularity", False), ("name", True)], "prank")


def _append(state: DataFrame, picked: Column, source: str | Column, k: int) -> DataFrame:
    """Append ``picked`` names (array) with their source, up to k in total.

    The result is stored: each padding step refers to the previous step's arrays several times."""
    src = F.lit(source) if isinstance(source, str) else source
    tagged = F.transform(picked, lambda x: F.struct(x.alias("item"), src.alias("source")))
    out = F.slice(F.concat(F.col("recs"), tagged), 1, k)
    step = state.withColumn("_picked_tmp", out).drop("recs", "chosen").withColumnRenamed("_picked_tmp", "recs")
    return store(step).withColumn("chosen", F.col("recs.item"))


def placed_rules(pairs: DataFrame) -> DataFrame:
    """``(antecedent, consequent, place)``: business pairs with their place by expected revenue, lift, confidence and consequent."""
    best = [("expected_revenue", False), ("lift", False), ("confidence", False), ("consequent", True)]
    return store(global_rank(pairs, best, "place").select("antecedent", "consequent", "place"))


def suggested(carts: DataFrame, wanted: DataFrame, rules: DataFrame, k: int, depth: int = RULE_DEPTH) -> DataFrame:
    """``(cart_id, names)``: for every cart with a rule, the first ``k`` consequents by ``pos`` and ``place`` that pass the skip test.

    ``carts`` is ``(cart_id, items)``, ``wanted`` ``(cart_id, items, pos, key)`` with the keys whose rules a cart may use, and ``rules``
    ``(key, consequent, place)``.  A cart needs no more than ``k`` names of a key.  It looks for them among the key's ``depth`` best rules, which
    come as one row, and only if too few of these pass does it meet the rest.
    """
    def fresh(x: Column) -> Column:
        return ~(F.array_contains("items", x) | F.exists("items", lambda t: similar_names(t, x)))

    best = rules.groupBy("key", "consequent").agg(F.min("place").alias("place"))
    ranked = store(top_per_group(best, ["key"], [F.col("place").asc()], 2**31 - 1, "at"))
    lists = ranked.filter(F.col("at") <= depth).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "consequent"))).alias("listed"))
    passed = F.slice(F.filter("listed", lambda r: fresh(r["consequent"])), 1, k)
    tried = store(wanted.join(lists, "key").select(
        "cart_id", "pos", "key", (F.size("listed") == depth).alias("more"),
        F.transform(passed, lambda r: F.struct(F.col("pos"), r["place"].alias("place"), r["consequent"].alias("consequent"))).alias("found"),
    ))
    found, short = tried.select("cart_id", "found"), tried.filter(F.col("more") & (F.size("found") < k))
    if not short.isEmpty():
        rest = short.select("cart_id", "pos", "key").join(ranked.filter(F.col("at") > depth), "key").join(carts, "cart_id")
        rest = top_per_group(rest.filter(fresh(F.col("consequent"))), ["cart_id", "key", "pos"], [F.col("place").asc()], k, "_r")
        found = found.unionByName(rest.select("cart_id", F.array(F.struct("pos", "place", "consequent")).alias("found")))
    every = found.groupBy("cart_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    return every.select("cart_id", F.slice(F.array_distinct("found.consequent"), 1, k).alias("names"))


def _pad_exact(state: DataFrame, ranked: DataFrame, source: str | Column, k: int, when: Column, depth: int,
               dept_of_cart: DataFrame | None = None, skip=None) -> DataFrame:
    """Second pass for carts (where ``when``) still short after the first ``depth``
    names: join them with the ranked list beyond ``depth`` in blocks of ``BLOCK``
    ranks, keep names that pass the skip test, take what is needed."""
    short = state.filter(when & (F.size("recs") < k))
    if short.isEmpty():
        return state
    beyond = ranked.filter(F.col("prank") > depth)
    if dept_of_cart is None:
        n_blocks = max(1, -(-max(beyond.count(), 1) // BLOCK))
        cands = short.select("cart_id", "items", "chosen", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_blk")).join(
            beyond.withColumn("_blk", F.floor((F.col("prank") - depth - 1) / BLOCK).cast("int")), "_blk"
        )
    else:
        cands = short.select("cart_id", "items", "chosen").join(dept_of_cart, "cart_id").join(beyond, "department")
        cands = cands.dropDuplicates(["cart_id", "name"])
    cands = cands.filter(~(skip or _excluded)(F.col("name")))
    need = short.select("cart_id", (F.lit(k) - F.size("recs")).alias("_need"))
    picked = (
        top_per_group(cands.join(need, "cart_id"), ["cart_id"], [F.col("popularity").desc(), F.col("name").asc()], k, "_r")
        .filter(F.col("_r") <= F.col("_need"))
        .groupBy("cart_id")
        .agg(F.sort_array(F.collect_list(F.struct("_r", "name"))).alias("_p"))
        .select("cart_id", F.transform("_p", lambda p: p["name"]).alias("_picked"))
    )
    merged = state.join(picked, "cart_id", "left")
    merged = _append(merged, F.coalesce(F.col("_picked"), F.array().cast("array<string>")), source, k)
    return merged.drop("_picked")


def recommend_tiered(
    carts: DataFrame,
    rules: DataFrame,
    popularity: DataFrame,
    name_departments: DataFrame,
    top_k: int = 5,
    min_confidence: float = 0.1,
    min_lift: float = 1.0,
    pad_depth: int = PAD_DEPTH,
) -> DataFrame:
    """Tiered recommendations ``(cart_id, rank, item, source)``.

    ``carts`` is :func:`cart_items`; ``rules`` the parsed rule table;
    ``popularity`` ``(product_name, popularity)``; ``name_departments``
    ``(product_name, department)`` for every product name.
    Tier 'rules': cart items in order, rules with exactly that antecedent by
    expected revenue, lift, confidence.  If any rule matched, pad from 'popular';
    otherwise from 'department' (names sharing a department with a known cart
    item, or all names when none is known), then 'popular'.
    """
    pairs = placed_rules(business_pairs(rules, min_confidence, min_lift))
    live = store(carts.filter(F.size("items") > 0).select("cart_id", "items"))
    wanted = live.select("cart_id", "items", F.posexplode("items").alias("pos", "key"))
    chosen = suggested(live, wanted, pairs.withColumnRenamed("antecedent", "key"), top_k)
    recs = F.transform("names", lambda name: F.struct(name.alias("item"), F.lit("rules").alias("source")))
    empty = F.array().cast("array<struct<item:string,source:string>>")
    state = store(live.join(chosen, "cart_id", "left").select(
        "cart_id", "items", F.coalesce(recs, empty).alias("recs"), F.col("names").isNotNull().alias("matched")
    )).withColumn("chosen", F.col("recs.item"))

    ranked = cut(ranked_names(popularity))
    top_names = [r["name"] for r in ranked.filter(F.col("prank") <= pad_depth).orderBy("prank").collect()]

    # Department tier for carts without any matched rule.
    # An unknown (NULL) department is a department of its own: names without one share it.
    depts = name_departments.select(
        F.col("product_name").alias("name"), F.coalesce(F.col("department"), F.lit(NO_DEPARTMENT)).alias("department")
    ).distinct()
    known = state.filter(~F.col("matched")).select("cart_id", F.explode("items").alias("name")).join(depts, "name")
    cart_depts = store(known.groupBy("cart_id").agg(F.array_sort(F.collect_set("department")).alias("_depts")))
    dept_ranked = ranked.join(depts, "name")
    top_by_dept = rank_within(dept_ranked, ["department"], [("prank", True)], "_dr").filter(F.col("_dr") <= pad_depth)
    # The first pad_depth names of the union of per-department top lists are exactly
    # the first pad_depth names of the cart's departments; later ones go to the exact pass.
    # Carts with the same departments share one list.
    dept_lists = (
        cart_depts.select("_depts").distinct().select("_depts", F.explode("_depts").alias("department"))
        .join(top_by_dept, "department")
        .select("_depts", "name", "prank").distinct()
        .groupBy("_depts")
        .agg(F.sort_array(F.collect_list(F.struct("prank", "name"))).alias("_dl"))
        .select("_depts", F.slice(F.transform("_dl", lambda d: d["name"]), 1, pad_depth).alias("_dept_list"))
    )
    state = state.join(cart_depts.join(dept_lists, "_depts", "left"), "cart_id", "left").withColumn("_known", F.col("_depts").isNotNull())
    use_dept = ~F.col("matched")
    dept_known = use_dept & F.col("_known")
    need = F.greatest(F.lit(top_k) - F.size("recs"), F.lit(0))
    picked = F.slice(F.filter(F.coalesce("_dept_list", F.array().cast("array<string>")), lambda x: ~_excluded(x)), 1, need)
    picked = F.when(dept_known, picked).otherwise(F.array().cast("array<string>"))
    state = _append(state.withColumn("_dept_picked", picked).drop("_depts", "_dept_list"), F.col("_dept_picked"), "department", top_k).drop("_dept_picked")
    cart_depts = cart_depts.select("cart_id", F.explode("_depts").alias("department"))
    state = _pad_exact(state, dept_ranked, "department", top_k, dept_known, 0, cart_depts)
    # Carts without a matched rule or a known item: their department tier is every
    # name in popularity order, the same list as the popular tier.
    source = F.when(use_dept & ~F.col("_known"), F.lit("department")).otherwise(F.lit("popular"))
    state = _pad_from_list_simple(state, top_names, source, top_k, F.lit(True))
    state = _pad_exact(state, ranked, source, top_k, F.lit(True), pad_depth)
    return _explode_recs(state)


def _pad_from_list_simple(state: DataFrame, names: list[str], source: str | Column, k: int, when: Column, skip=None) -> DataFrame:
    """Fill carts (where ``when``) from a short ordered list held as a literal array."""
    arr = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    need = F.greatest(F.lit(k) - F.size("recs"), F.lit(0))
    test = skip or _excluded
    picked = F.slice(F.filter(arr, lambda x: ~test(x)), 1, need)
    return _append(state, F.when(when, picked).otherwise(F.array().cast("array<string>")), source, k)


def _explode_recs(state: DataFrame) -> DataFrame:
    return state.select("cart_id", F.posexplode("recs").alias("pos", "r")).select(
        "cart_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.item").alias("item"), F.col("r.source").alias("source")
    )


def _substring_keys(text: Column, width: int = 3) -> Column:
    """Every substring of length min(width, len) of a text: its containment keys."""
    n = F.length(text)
    w = F.least(F.lit(width), n)
    return F.transform(F.sequence(F.lit(1), F.greatest(n - w + 1, F.lit(1))), lambda i: F.substring(text, i, w))


def contains_join(terms: DataFrame, term: str, texts: DataFrame, text: str) -> DataFrame:
    """All (term row, text row) pairs where ``text`` contains ``term`` (both already
    lower-cased, terms non-empty).  Texts are indexed by their substrings of length 1,
    2 and 3; a term joins on its first min(3, len) characters, then the full test runs."""
    keyed = texts.select("*", F.explode(F.array_distinct(F.flatten(F.array(
        _substring_keys(F.col(text), 1), _substring_keys(F.col(text), 2), _substring_keys(F.col(text), 3),
    )))).alias("_key"))
    keyed = keyed.filter(F.length("_key") > 0)
    t = terms.withColumn("_key", F.substring(F.col(term), 1, 3))
    return t.join(keyed, "_key").filter(F.col(text).contains(F.col(term))).drop("_key")


def recommend_fuzzy(
    carts: DataFrame, matches: DataFrame, rules: DataFrame, top_k: int = 5, min_confidence: float = 0.1,
    min_lift: float = 1.0, pad_depth: int = PAD_DEPTH,
) -> DataFrame:
    """Fuzzy recommendations ``(cart_id, rank, item, source)``.

    Cart items are replaced by their matched names (``matches``: item -> matched).
    Candidates are threshold-passing business rules whose lower-cased antecedent
    equals or contains a lower-cased item, ranked across the whole cart; if none
    survive the skip test, the best distinct consequents of all business rules not
    in the cart are returned as 'fallback'.
    """
    live = carts.filter(F.size("items") > 0).select("cart_id", "items")
    norm = (
        live.select("cart_id", F.posexplode("items").alias("pos", "item"))
        .join(matches.select("item", "matched"), "item", "left")
        .select("cart_id", "pos", F.coalesce("matched", "item").alias("item"))
        .groupBy("cart_id")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "item"))).alias("_n"))
        .select("cart_id", F.transform("_n", lambda x: x["item"]).alias("items"))
    )
    norm = store(norm)
    pairs = placed_rules(business_pairs(rules, min_confidence, min_lift)).withColumn("_la", F.lower("antecedent"))
    terms = norm.select("cart_id", "items", F.lit(0).alias("pos"), F.explode(F.array_distinct(F.transform("items", F.lower))).alias("key"))
    # The rules of a term are found and ranked once, not for every cart that holds it.
    hits = contains_join(terms.select("key").distinct(), "key", pairs.select("_la").distinct(), "_la").select("key", "_la").distinct()
    names = store(suggested(norm, terms, hits.join(pairs, "_la"), top_k).filter(F.size("names") > 0))
    picked = names.select("cart_id", F.posexplode("names").alias("pos", "item")).select(
        "cart_id", (F.col("pos") + 1).cast("int").alias("rank"), "item", F.lit("rules").alias("source")
    )
    answered = names.select("cart_id")
    rest = norm.join(answered, "cart_id", "left_anti")
    # Fallback: distinct consequents of all business rules by their best rule.
    all_pairs = business_pairs(rules, None, None)
    by_cons = top_per_group(all_pairs, ["consequent"], _order_cols(), 1, "_d")
    ranked = global_rank(
        by_cons.select(F.col("consequent").alias("name"), "expected_revenue", "lift", "confidence"),
        [("expected_revenue", False), ("lift", False), ("confidence", False), ("name", True)], "prank",
    )
    ranked = cut(ranked)
    top_names = [r["name"] for r in ranked.filter(F.col("prank") <= pad_depth).orderBy("prank").collect()]
    empty = F.array().cast("array<struct<item:string,source:string>>")
    state = rest.select("cart_id", "items", empty.alias("recs"), F.array().cast("array<string>").alias("chosen"))

    def skip(x: Column) -> Column:
        return F.array_contains(F.col("items"), x) | F.array_contains(F.col("chosen"), x)

    state = _pad_from_list_simple(state, top_names, "fallback", top_k, F.lit(True), skip)
    state = _pad_exact(state, ranked.withColumn("popularity", -F.col("prank")), "fallback", top_k, F.lit(True), pad_depth, skip=skip)
    fallback = _explode_recs(state)
    return picked.unionByName(fallback)


def recommend_by_antecedent(carts: DataFrame, rules: DataFrame, top_k: int = 5) -> DataFrame:
    """Rules whose whole antecedent label equals a cart item; consequents by confidence, lift."""
    items = carts.select("cart_id", F.explode("items").alias("antecedents_str")).distinct()
    order = [F.col("confidence").desc_nulls_last(), F.col("lift").desc_nulls_last(), F.col("consequents_str").asc(),
             F.col("antecedents_str").asc()]
    # A cart takes at most top_k rules of one antecedent, so a popular item meets no more than its best ones.
    own = rules.select("antecedents_str", "consequents_str", "confidence", "lift")
    hits = items.join(top_per_group(own, ["antecedents_str"], order, top_k, "_place"), "antecedents_str")
    return top_per_group(hits, ["cart_id"], order, top_k).select(
        "cart_id", "rank", F.col("consequents_str").alias("item"), "confidence", "lift"
    )


def recommend_by_subset(carts: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """Rules whose whole antecedent set lies inside the cart; the k strongest per cart."""
    order = [F.col("confidence").desc_nulls_last(), F.col("lift").desc_nulls_last(), F.col("antecedents_str").asc(),
             F.col("consequents_str").asc()]
    # A cart takes at most k rules of one antecedent set, so only the best ones of each set are joined.
    best = top_per_group(rules.filter(F.size("antecedents") > 0), ["antecedents"], order, k, "_place")
    hits = contained_sets(carts, "cart_id", "items", rules.select("antecedents"))
    return top_per_group(hits.join(best, F.col("contained") == F.col("antecedents")), ["cart_id"], order, k).select(
        "cart_id", "rank", "antecedents_str", "consequents_str", "confidence", "lift"
    )
