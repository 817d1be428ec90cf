"""The pruned search for the best name gives what a full comparison gives."""

from __future__ import annotations

import difflib
import random

from basketlens.operators.fuzzy import best_names, match_items


def _plain(term: str, names: list[str]) -> tuple[float, str]:
    return max((difflib.SequenceMatcher(None, n.lower(), term, autojunk=False).ratio(), n) for n in names)


def test_best_names_equal_full_comparison():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeéß 漢😀") for _ in range(draw.randint(0, 12)))
    for _ in range(40):
        names = list({word().title() for _ in range(30)})
        terms = [*{word() for _ in range(20)}, "", "x" * 300, names[0].lower()]
        assert list(best_names(terms, names, [n.lower() for n in names])) == [_plain(t, names) for t in terms]


def test_without_names_items_stay_as_typed(spark):
    typed = spark.createDataFrame([("Milk",), ("Milk",), ("milk",)], "item string")
    found = match_items(typed, spark.createDataFrame([], "name string")).collect()
    assert sorted(map(tuple, found)) == [("Milk", "Milk", None, False), ("milk", "milk", None, False)]
