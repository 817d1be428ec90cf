"""Recommenders against plain-Python versions of their definitions on the small tables."""

from __future__ import annotations

import difflib
import os
import re

import pytest
from pyspark.sql import functions as F

from basketlens.operators import recommend as K
from basketlens.plans import recommend as jobs
from basketlens.sources.rule_text import import_rules

from .oracle import duck

WS = re.compile(r"^\s+|\s+$")


def _carts(con):
    rows = con.execute(
        "SELECT cart_id, cart_text FROM (SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY received_at) AS r "
        "FROM cart_requests) WHERE r = 1"
    ).fetchall()
    out = {}
    for cid, text in rows:
        pieces = [WS.sub("", p) for p in (text or "").split(",")]
        out[cid] = [p for p in pieces if p]
    return out


def _parse(s):
    return sorted(set(m[1:-1] for m in re.findall(r"""'[^']*'|"[^"]*\"""", s)))


def _rules(con):
    rows = con.execute(
        "SELECT DISTINCT antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift, "
        "leverage, conviction, jaccard, kulczynski, rule_utility, expected_revenue FROM rule_exports"
    ).fetchall()
    parsed = set()
    for r in rows:
        parsed.add((tuple(_parse(r[0])), tuple(_parse(r[1])), *r[2:]))
    return [
        dict(a=list(p[0]), c=list(p[1]), confidence=p[5], lift=p[6], er=p[12]) for p in parsed
    ]


def _similar(a, b):
    a, b = a.lower(), b.lower()
    return a in b or b in a


def _business(rules, thresholds=True):
    out = []
    for r in rules:
        if len(r["a"]) == 1 and len(r["c"]) == 1 and not _similar(r["a"][0], r["c"][0]):
            if not thresholds or (
                r["confidence"] is not None and r["lift"] is not None and r["confidence"] >= 0.1 and r["lift"] >= 1.0
            ):
                out.append(r)
    return out


def _neg(v):
    return (1, 0) if v is None else (0, -v)


def _key(r):
    neg = _neg
    return (neg(r["er"]), neg(r["lift"]), neg(r["confidence"]), r["c"][0])


def _expected_tiered(con, k=5):
    carts = _carts(con)
    rules = _business(_rules(con))
    pop = dict(con.execute(
        "SELECT product_name, count(*) FROM order_lines JOIN products USING (product_id) "
        "WHERE product_name IS NOT NULL GROUP BY 1").fetchall())
    depts = {}
    for name, dept in con.execute(
        "SELECT DISTINCT p.product_name, d.department FROM products p LEFT JOIN departments d USING (department_id) "
        "WHERE p.product_name IS NOT NULL").fetchall():
        depts.setdefault(name, set()).add(dept)
    ranked = sorted(pop, key=lambda n: (-pop[n], n))
    by_ant = {}
    for r in rules:
        by_ant.setdefault(r["a"][0], []).append(r)
    out = {}
    for cid, items in carts.items():
        if not items:
            continue
        chosen = []

        def skip(x):
            return x in items or x in [c for c, _ in chosen] or any(_similar(t, x) for t in items)

        matched = False
        for it in items:
            for r in sorted(by_ant.get(it, []), key=_key):
                matched = True
                if len(chosen) < k and not skip(r["c"][0]):
                    chosen.append((r["c"][0], "rules"))
        if not matched:
            known = [t for t in items if t in depts]
            ds = set().union(*[depts[t] for t in known]) if known else None
            for n in ranked:
                if len(chosen) >= k:
                    break
                if (ds is None or depts.get(n, set()) & ds) and not skip(n):
                    chosen.append((n, "department"))
        for n in ranked:
            if len(chosen) >= k:
                break
            if not skip(n):
                chosen.append((n, "popular"))
        out[cid] = chosen
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_tiered_matches_definition(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    expected = _expected_tiered(duck(base))
    got = {}
    for r in jobs.recommend_tiered(spark, base).collect():
        got.setdefault(r.cart_id, []).append((r.rank, r.item, r.source))
    got = {c: [(i, s) for _, i, s in sorted(v)] for c, v in got.items()}
    assert got.keys() == {c for c, v in expected.items() if v}
    bad = [c for c in got if got[c] != expected[c]]
    assert not bad, (bad[:3], [(got[c], expected[c]) for c in bad[:2]])


def test_tiered_never_repeats_or_returns_cart_items(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    carts = _carts(duck(base))
    seen = {}
    for r in jobs.recommend_tiered(spark, base).collect():
        assert r.item not in carts[r.cart_id]
        assert (r.cart_id, r.item) not in seen
        seen[(r.cart_id, r.item)] = True


def _ratio(t, v):
    return difflib.SequenceMatcher(None, v.lower(), t.lower(), autojunk=False).ratio()


def test_match_items_matches_definition(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    con = duck(base)
    vocab = sorted({n for r in _business(_rules(con), thresholds=False) for n in (r["a"][0], r["c"][0])})
    terms = {t for items in _carts(con).values() for t in items}
    got = {r.item: r for r in jobs.match_cart_items(spark, base).collect()}
    assert got.keys() == terms
    for t in terms:
        best = max(((_ratio(t, v), v) for v in vocab), default=None)
        r = got[t]
        if best is None:
            assert r.score is None and r.matched == t
        elif best[0] >= 0.6:
            assert r.is_match and r.matched == best[1] and r.score == pytest.approx(best[0])
        else:
            assert not r.is_match and r.matched == t and r.score == pytest.approx(best[0])


def test_fuzzy_matches_definition(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    con = duck(base)
    rules = _rules(con)
    allb = _business(rules, thresholds=False)
    cand_rules = _business(rules)
    vocab = sorted({n for r in allb for n in (r["a"][0], r["c"][0])})
    match = {}
    for items in _carts(con).values():
        for t in items:
            best = max(((_ratio(t, v), v) for v in vocab), default=None)
            match[t] = best[1] if best and best[0] >= 0.6 else t
    fallback = []
    for r in sorted(allb, key=_key):
        if r["c"][0] not in fallback:
            fallback.append(r["c"][0])
    expected = {}
    for cid, items in _carts(con).items():
        if not items:
            continue
        norm = [match[t] for t in items]
        lows = [n.lower() for n in norm]
        cands = sorted([r for r in cand_rules if any(lt in r["a"][0].lower() for lt in lows)], key=_key)
        chosen = []
        for r in cands:
            x = r["c"][0]
            if len(chosen) < 5 and x not in norm and x not in chosen and not any(_similar(t, x) for t in norm):
                chosen.append(x)
        if chosen:
            expected[cid] = [(x, "rules") for x in chosen]
        else:
            expected[cid] = [(x, "fallback") for x in [f for f in fallback if f not in norm][:5]]
    got = {}
    for r in jobs.recommend_fuzzy(spark, base).collect():
        got.setdefault(r.cart_id, []).append((r.rank, r.item, r.source))
    got = {c: [(i, s) for _, i, s in sorted(v)] for c, v in got.items()}
    expected = {c: v for c, v in expected.items() if v}
    assert got.keys() == expected.keys()
    bad = [c for c in got if got[c] != expected[c]]
    assert not bad, [(got[c], expected[c]) for c in bad[:2]]


def test_by_antecedent_and_subset(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    con = duck(base)
    carts = _carts(con)
    rules = _rules(con)
    label = ", ".join
    got_a = {}
    for r in jobs.recommend_by_antecedent(spark, base).collect():
        got_a.setdefault(r.cart_id, []).append((r.rank, r.item))
    got_s = {}
    for r in jobs.recommend_by_subset(spark, base).collect():
        got_s.setdefault(r.cart_id, []).append((r.rank, r.antecedents_str, r.consequents_str))
    for cid, items in carts.items():
        hits = [r for r in rules if label(r["a"]) in set(items)]
        hits.sort(key=lambda r: (-r["confidence"], -r["lift"], label(r["c"]), label(r["a"])))
        exp = [label(r["c"]) for r in hits[:5]]
        assert [i for _, i in sorted(got_a.get(cid, []))] == exp
        sub = [r for r in rules if set(r["a"]) <= set(items)]
        sub.sort(key=lambda r: (-r["confidence"], -r["lift"], label(r["a"]), label(r["c"])))
        exp_s = [(label(r["a"]), label(r["c"])) for r in sub[:3]]
        assert [(a, c) for _, a, c in sorted(got_s.get(cid, []))] == exp_s


def test_parse_carts(spark, data_root):
    base = os.path.join(data_root, "odd")
    carts = _carts(duck(base))
    got = {}
    for r in jobs.parse_carts(spark, base).collect():
        got.setdefault(r.cart_id, []).append((r.pos, r.item))
    expected = {c: list(enumerate(v, 1)) for c, v in carts.items() if v}
    assert {c: sorted(v) for c, v in got.items()} == expected


def test_cart_that_skips_the_best_rules_gets_the_others(spark):
    """A short list of rules decides most carts, and the rest of the rules the others: the length changes nothing."""
    carts = spark.createDataFrame([(1, ["Tea", "Mug A", "Mug B"]), (2, ["Tea"]), (3, ["Soap"])], "cart_id long, items array<string>")
    wanted = carts.select("cart_id", "items", F.posexplode("items").alias("pos", "key"))
    rules = spark.createDataFrame([("Tea", name, place) for place, name in enumerate(["Mug A", "Mug B", "Rum", "Milk", "Oats"])],
                                  "key string, consequent string, place int")
    expected = {1: ["Rum", "Milk"], 2: ["Mug A", "Mug B"]}
    for depth in (1, 2, 64):
        assert {r.cart_id: r.names for r in K.suggested(carts, wanted, rules, 2, depth).collect()} == expected


def test_carts_share_the_lists_of_their_departments(spark):
    """Two carts of the same departments, and one of another, are filled from the names of their own."""
    carts = spark.createDataFrame([(1, ["Tea"]), (2, ["Tea"]), (3, ["Soap"])], "cart_id long, items array<string>")
    metrics = "confidence double, lift double, expected_revenue double"
    rules = spark.createDataFrame([], f"antecedents array<string>, consequents array<string>, {metrics}")
    shelf = [("Tea", "drinks", 9), ("Milk", "drinks", 8), ("Soap", "bath", 7), ("Towel", "bath", 6)]
    popularity = spark.createDataFrame([(name, n) for name, _, n in shelf], "product_name string, popularity long")
    departments = spark.createDataFrame([(name, d) for name, d, _ in shelf], "product_name string, department string")
    rows = K.recommend_tiered(carts, rules, popularity, departments, top_k=2).collect()
    found = {(r.cart_id, r["rank"]): (r.item, r.source) for r in rows}
    assert found == {
        (1, 1): ("Milk", "department"), (1, 2): ("Soap", "popular"), (2, 1): ("Milk", "department"), (2, 2): ("Soap", "popular"),
        (3, 1): ("Towel", "department"), (3, 2): ("Tea", "popular"),
    }
