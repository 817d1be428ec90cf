"""The one-hot basket matrix and the pair counts from its blocks."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from basketlens.operators import basket_matrix as X
from basketlens.plans import mining_sql as sql


def test_small_blocks_and_slices_count_the_same(spark):
    """Repeated lines, names that differ in case, a basket of one, and unnamed lines."""
    baskets = {i: {f"item {j}" for j in range(23) if (i * j) % 7 < 3} | {"É"} for i in range(60)} | {99: {"é"}}
    lines = [(o, item) for o, items in baskets.items() for item in items for _ in range(1 + o % 2)] + [(99, None), (5, None)]
    items = spark.createDataFrame(lines, "order_id long, item string")
    words = X.vocabulary(items)
    names = [r.item for r in sorted(words.collect())]
    assert names == sorted(set().union(*baskets.values())) and [r.column for r in sorted(words.collect())] == list(range(len(names)))
    matrix = X.one_hot(items, words, block=7)
    rows = matrix.collect()
    assert len(rows) > 3
    held = [(o, names[c]) for r in rows for o, c in zip(r.order_ids, r.columns)]
    assert sorted(held) == sorted((o, item) for o, items in baskets.items() for item in items)
    expected = Counter(p for items in baskets.values() for p in combinations_with_replacement(sorted(items), 2))
    for pairs in (1, 100, X.PAIRS):
        assert {(r.item_a, r.item_b): r.baskets for r in X.pair_counts(matrix, words, pairs).collect()} == expected
    assert X.pair_counts(X.one_hot(items.limit(0), words), words).count() == 0


def test_tasks_take_few_blocks(spark):
    """The blocks of one large file are multiplied by several tasks."""
    items = spark.range(400).selectExpr("id AS order_id", "concat('item ', id % 9) AS item")
    matrix = X.one_hot(items, X.vocabulary(items), block=5).coalesce(1)
    tasks = X.spread(matrix, 8).rdd.glom().map(len).collect()
    assert sum(tasks) == matrix.count() > 40 and max(tasks) <= 9
