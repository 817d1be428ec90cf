"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from basketlens.llm import simhash as S
from basketlens.llm.components import connected_components


def test_fingerprint_by_definition():
    for text in (None, " ", "One", "one two", "One two three FOUR five", "a b c " * 50):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert S.fingerprint(text) == want


def _components(prints: list[int], near) -> list[int]:
    own = list(range(len(prints)))
    for i in range(len(prints)):
        for j in np.flatnonzero(near(np.array(prints, np.uint64), np.uint64(prints[i]))):
            a, b = own[i], own[int(j)]
            if a != b:
                own = [min(a, b) if x in (a, b) else x for x in own]
    return own


def test_links_connect_all_prints_within_three_bits(spark):
    draw = random.Random(9)
    prints = {0, 7, 2**64 - 1}
    for _ in range(60):
        at = draw.getrandbits(64)
        prints.add(at)
        for _ in range(draw.randrange(12)):  # a chain of neighbours, up to four bits apart
            for bit in draw.sample(range(64), draw.randrange(1, 5)):
                at ^= 1 << bit
            prints.add(at)
    dense = draw.getrandbits(64)  # one crowded group
    prints |= {dense ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(20)}
    prints = sorted(prints)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    classes = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "print long, doc_id long")
    links = S.near_links(classes).collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 3 for r in links)
    named = dict(connected_components(S.near_links(classes)).collect())
    want = _components(prints, lambda all_, one: np.bitwise_count(all_ ^ one) <= 3)
    assert [named.get(i, i) for i in range(len(prints))] == want


def test_odd_rows(spark):
    rows = [(5, "x y z w"), (3, "X y z w"), (3, "x y z w"), (9, None), (8, " \n"), (None, "x y z w"), (7, "word " * 30_000)]
    found = S.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    names = sorted((str(r.doc_id), r.component_id) for r in found)
    assert names == [("3", 3), ("3", 3), ("5", 3), ("7", 7), ("8", 8), ("9", 8), ("None", 3)]
    assert S.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_long_chain_is_one_component(spark):
    order = random.Random(2).sample(range(1000), 1000)
    edges = [*zip(order, order[1:]), (5, 5), (None, 3), (2000, 2001)]
    named = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert named == {**{i: 0 for i in range(1000)}, 2000: 2000, 2001: 2000}
