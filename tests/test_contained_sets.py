"""The search for stored sets within larger ones, against plain set comparison."""

from __future__ import annotations

import random

from basketlens.operators import rule_analytics as A
from basketlens.operators.contained_sets import contained_sets


def test_finds_every_contained_set(spark):
    """One item is in most sets and carts; some carts are empty, null, or hold an item twice."""
    draw = random.Random(3)
    items = [f"i{n}" for n in range(12)]
    pick = lambda most: sorted(set(draw.sample(items, draw.randint(0, most))) | ({"hot"} if draw.random() < 0.8 else set()))
    sets = [pick(3) for _ in range(150)] * 2
    carts = {i: pick(9) for i in range(200)} | {300: [], 301: None, 302: ["hot", "i1", "hot", "unknown", "i2"]}
    stored = spark.createDataFrame([(s,) for s in sets], "items array<string>")
    holders = spark.createDataFrame(list(carts.items()), "cart_id long, cart array<string>")
    found = [(r.cart_id, tuple(r.contained)) for r in contained_sets(holders, "cart_id", "cart", stored).collect()]
    expected = {(i, tuple(s)) for i, cart in carts.items() for s in sets if s and set(s) <= set(cart or [])}
    assert len(expected) > 500 and len(found) == len(expected) and set(found) == expected
    assert contained_sets(holders, "cart_id", "cart", stored.limit(0)).count() == 0


def test_redundancy_of_very_wide_rules(spark):
    """A rule with 40 antecedent items makes the narrower ones redundant that are no more confident."""
    wide = sorted(f"i{n:02d}" for n in range(40))
    rules = [
        (wide, ["c"], 0.5), (wide[:20], ["c"], 0.5), (wide[5:7], ["c"], 0.4), (wide[5:7], ["c"], 0.6), (wide[:1], ["d"], 0.1),
        (["other"], ["c"], 0.1), (wide[:3], ["c", "d"], 0.1), (wide[1:3], ["c", "d"], 0.1), ([], ["c"], 0.1),
    ]
    table = spark.createDataFrame(rules, "antecedents array<string>, consequents array<string>, confidence double")
    flags = {(len(r.antecedents), tuple(r.consequents), r.confidence): r.is_redundant for r in A.with_redundancy(table).collect()}
    assert flags == {
        (len(a), tuple(c), conf): any(c == c2 and a and set(a) < set(a2) and conf2 >= conf for a2, c2, conf2 in rules) for a, c, conf in rules
    }
