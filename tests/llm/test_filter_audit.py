"""The filter audit against a plain run of the filters in every order."""

from __future__ import annotations

import os
import re
from itertools import permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm import filter_audit as A
from basketlens.llm.text import read

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str) -> list[int]:
    words = WORDS.findall(text)
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)), len(text)]


def test_transducer_counts_like_patterns():
    letters = st.text(st.sampled_from("aaB \n\x0b\x1c#é漢🙂" + chr(0x85)), max_size=40)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(letters | st.text(st.characters(exclude_categories=["Cs"])), min_size=1, max_size=8))
    def same(texts):
        assert A.measure([t.encode() for t in texts]).tolist() == [measures(t) for t in texts]

    same()
    long = "x" * 40 + " " + "x" * 39 + "y " + "x" * 40 + " " + "x" * 8 + " " + "x" * 9 + " " + "x" * 16 + " " + "x" * 17 + " x"
    same.hypothesis.inner_test([long, "", long, " ", "word " * 3000, "漢字" * 50_000])


def test_equal_hashes_do_not_make_words_equal(monkeypatch):
    """With one hash for all words longer than sixteen bytes, only the comparison of their bytes tells them apart."""
    monkeypatch.setattr(A, "hash", lambda v: 1, raising=False)
    texts = [" ".join(f"{'long' * 4}{i % 50:03d}" for i in range(200)), f"{'long' * 4}001"]
    assert A.measure([t.encode() for t in texts])[:, 1].tolist() == [50, 1]


def plain(docs: list[tuple], labels: dict[int, tuple]) -> list[tuple]:
    """The report by definition, from (doc_id, source, text) rows with distinct ids."""
    first: dict[str, int] = {}
    for doc_id, _, text in sorted(docs):
        first.setdefault(text or "", doc_id)
    parts: dict[str, list] = {}
    for doc_id, source, text in docs:
        words, different, capitals, symbols, size = measures(text or "")
        tests = [words < 200, 100 * different < 50 * words, 100 * capitals > 2 * size, symbols > 0, first[text or ""] < doc_id]
        failed = {f for f, bad in zip("ABCDE", tests) if bad}
        parts.setdefault(source or "", []).append((failed, *labels.get(doc_id, (None, None))))
    out = []
    for part, rows in parts.items():
        found, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                failing = [r for r in rows if f in r[0]]
                shapley[f] += len(gone)
                found.append((part, order, step, len(left), len(gone), len(failing) - len(gone), sum(r[0] == {f} for r in rows),
                              sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)))
        out += [(*r, shapley[r[1][r[2] - 1]]) for r in found]
    return sorted(out)


def test_documents_with_nulls(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = [tuple(r) for r in read(spark, folder, "documents").select("doc_id", "source", "text").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read(spark, folder, "labels").collect()}
    assert sorted(map(tuple, A.filter_interactions(spark, folder).collect())) == plain(docs, labels)


def test_odd_rows(spark):
    """Rows without an id, rows that share one, and a copy in another part; ``digest`` and ``row`` are columns of the table's own."""
    text = "Many words " * 150_000
    rows = [(None, "s", text), (None, "s", text), (1, "s", text), (1, "t", text), (2, "t", text), (3, None, None), (4, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS digest", "2 AS row", "3 AS n")
    labels = spark.createDataFrame([(2, 1, None), (2, 0, 1), (4, 0, 0)], "doc_id long, quality int, toxic int")
    found = {r.part: r for r in A.audit(A.failures(docs, labels)).collect() if r.filter_order == "EABCD" and r.step == 1}
    assert {p: (r.kept, r.removed, r.good_lost, r.toxic_lost) for p, r in found.items()} == {"s": (3, 0, 0, 0), "t": (1, 1, 1, 1), "": (1, 1, 0, 0)}
    assert A.audit(A.failures(docs.limit(0), labels)).count() == 0
