"""Line checks, revenue breakdown, next-order jobs and stored results against SQL and plain definitions."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from basketlens.operators.next_orders import similar_items, suggest, suggest_popular
from basketlens.operators.segment_rules import compare_segment_rules

from .oracle import duck


def _orders_by_user(base: str) -> dict[int, list[set[str]]]:
    """Each user's baskets of names, oldest first."""
    rows = duck(base).execute(
        "SELECT o.user_id, o.order_number, o.order_id, p.product_name FROM order_lines l JOIN (SELECT DISTINCT * FROM shop_orders) o"
        " USING (order_id) JOIN products p USING (product_id) WHERE p.product_name IS NOT NULL"
    ).fetchall()
    found = defaultdict(lambda: defaultdict(set))
    for user, number, order, name in rows:
        found[user][number, order].add(name)
    return {user: [orders[k] for k in sorted(orders)] for user, orders in found.items()}


def _similar(a: str, b: str) -> bool:
    return a.lower() in b.lower() or b.lower() in a.lower()


def test_popular_names_go_on_beyond_the_first_block(spark):
    names = spark.range(1, 601).select(F.col("id").alias("rank"), F.format_string("tea %04d", "id").alias("name"))
    names = names.withColumn("name", F.when(F.col("rank") > 598, F.concat(F.lit("jam "), "rank")).otherwise(F.col("name")))
    carts = spark.createDataFrame([(1, ["tea"]), (2, ["milk"])], "user_id long, items array<string>")
    got = dict(suggest_popular(carts, names, 3).collect())
    assert got == {1: ["jam 599", "jam 600"], 2: ["tea 0001", "tea 0002", "tea 0003"]}


def test_suggestions_look_up_similar_names_once(spark):
    """Names are compared before they meet the carts, and each cart is answered from one row."""
    names = spark.createDataFrame([(1, "Tea"), (2, "green tea"), (3, "Jam"), (4, "Milk"), (5, "Rice")], "item long, name string")
    alike = {r["item"]: set(r.similar) for r in similar_items(names, names.filter("item < 4")).collect()}
    assert alike == {1: {1, 2}, 2: {1, 2}, 3: {3}}
    rules = spark.createDataFrame([(1, 1, 2), (2, 4, 3), (3, 1, 3), (4, 1, 5), (5, 4, 5)], "place int, antecedent long, consequent long")
    carts = spark.createDataFrame([(7, [1, 4], [1, 4]), (8, [1], [1, 3])], "user_id long, items array<long>, known array<long>")
    got = {r.user_id: (r.names, r.places) for r in suggest(carts, rules, names, 2).collect()}
    assert got == {7: ([3, 5], [2, 4]), 8: ([5], [4])}


def test_segment_rules_of_both_sides_appear_once(spark):
    kind = "segment string, antecedents array<string>, consequents array<string>, support double, confidence double, lift double"
    mined = spark.createDataFrame([("0", ["a"], ["b"], 0.5, 0.6, 1.0), ("1", ["a"], ["b"], 0.4, 0.6, 1.0)], kind)
    stored = spark.createDataFrame(
        [("0", ["a"], ["b"], 0.2, 0.9, 2.0), ("0", ["a"], ["b"], 0.3, 0.1, None), ("x", ["c"], ["b"], 0.1, 0.1, 1.0)], kind
    )
    got = {(r.segment, r.in_mined, r.in_stored, r.mined_support, r.stored_rows, r.stored_support, r.stored_lift)
           for r in compare_segment_rules(mined, stored).collect()}
    assert got == {("0", True, True, 0.5, 2, 0.3, None), ("1", True, False, 0.4, 0, None, None), ("x", False, True, None, 1, 0.1, 1.0)}
