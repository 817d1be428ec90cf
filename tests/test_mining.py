"""Mining jobs: reference SQL for pair rules, agreement of the three miners, brute force."""

from __future__ import annotations

import itertools
import os

import pytest
from basketlens.operators import itemsets as I
from basketlens.plans import mining_sql as sql


def _brute_force(baskets, min_count):
    counts = {}
    for items in baskets:
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), k):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


def _levelwise(baskets, min_count):
    """Plain level-wise counting by set inclusion, for baskets too large to enumerate."""
    sets = [frozenset(b) for b in baskets]
    counts = {}
    for b in sets:
        for x in b:
            counts[(x,)] = counts.get((x,), 0) + 1
    level = {k: v for k, v in counts.items() if v >= min_count}
    out = dict(level)
    while level:
        keys = sorted(level)
        cands = {tuple(sorted(set(a) | set(b))) for i, a in enumerate(keys) for b in keys[i + 1:]
                 if a[:-1] == b[:-1]}
        level = {}
        for c in cands:
            n = sum(1 for b in sets if b.issuperset(c))
            if n >= min_count:
                level[c] = n
        out.update(level)
    return out


def _as_dict(df):
    return {tuple(r["items"]): r["count"] for r in df.collect()}


def test_eclat_rounds_threshold_down():
    assert I.min_count_floor(0.01, 150) == 1
    assert I.min_count_ceiling(0.01, 150) == 2
    assert I.min_count_ceiling(0.002, 250000) == 500
