"""Benchmark items in documents, against a plain comparison of all pairs.  All texts are made up for the test."""

from __future__ import annotations

import random
import re

from basketlens.llm import decontamination as D


def _shingles(text: str) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def _cases() -> tuple[list, list]:
    draw = random.Random(3)
    prose = lambda n: " ".join(draw.choice("abcdefghijklmnop") * draw.randrange(1, 4) for _ in range(n))
    items = [(i, prose(draw.randrange(5, 80))) for i in range(40)] + [(40, "too short"), (41, None), (0, prose(9))]
    docs = [(d, prose(300)) for d in range(30)]
    for d in range(30, 120):
        words = draw.choice(items[:40])[1].split()
        for _ in range(draw.randrange(3)):
            words[draw.randrange(len(words))] = "changed"
        docs.append((d, f"{prose(200)} {' '.join(words).upper()}, {prose(draw.randrange(400))}"))
    return [*docs, (120, None), (121, ""), docs[50]], items


def _found(spark, docs: list, items: list) -> list:
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = D.contained_items(frame, spark.createDataFrame(items, "item_id long, text string"))
    return sorted((r.row.doc_id, r.item_id, round(r.containment, 9)) for r in found.collect())


def test_every_contained_item_is_found(spark, monkeypatch):
    docs, items = _cases()
    want = []
    for d, text in docs:
        held = _shingles(text)
        for i, item in items:
            own = _shingles(item)
            if own and len(own & held) / len(own) >= D.THRESHOLD:
                want.append((d, i, round(len(own & held) / len(own), 9)))
    assert len(want) > 30
    assert _found(spark, docs, items) == sorted(want)
    monkeypatch.setattr(D, "BLOCK_SHINGLES", 400)
    assert _found(spark, docs, items) == sorted(want)


def test_short_and_unspaced_items_are_found(spark):
    items = [(1, "Who wrote Hamlet?"), (2, "水的化学式是什么"), (3, "Ozymandias"), (4, "?!"), (5, "首都はどこ")]
    docs = [
        (1, "Q: who wrote Hamlet - a play"), (2, "Hamlet, who wrote letters"), (3, "请问:水的化学式是什么？谢谢"), (4, "水是什么"),
        (5, "I met Ozymandias."), (6, "日本の首都はどこですか"), (7, "?!"),
    ]
    assert _found(spark, docs, items) == [(1, 1, 1.0), (3, 2, 1.0), (5, 3, 1.0), (6, 5, 1.0)]


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a b c d e f")]) == []
    assert _found(spark, [(1, "a b c d e f")], []) == []
