"""Merkle manifests against a plain tree built in memory."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

from basketlens.llm import merkle as M
from basketlens.llm.text import read


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str], i: int) -> tuple[str, list[str]]:
    """The top of ``nodes``, and the siblings on the way from node ``i``."""
    siblings = []
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        siblings += [n for k, n in enumerate(runs[i // 8]) if k != i % 8]
        nodes, i = [H(*run) for run in runs], i // 8
    return nodes[0], siblings


def plain(rows) -> list[tuple]:
    """The whole manifest by definition: (doc_id, source, lang, n_chars, text) rows with distinct ids."""
    langs: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        langs.setdefault(row[2], []).append(row)
    names = sorted(langs, key=lambda v: (v is not None, (v or "").encode()))
    trees = {name: [leaf(r) for r in langs[name]] for name in names}
    subroots = [climb(trees[name], 0)[0] for name in names]
    out = []
    for k, name in enumerate(names):
        root, above = climb(subroots, k)
        for i, row in enumerate(langs[name]):
            subroot, siblings = climb(trees[name], i)
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] and row[4].encode().lower() != row[4].encode()
            out.append((row[0], trees[name][i], subroot, root, H(*siblings, *above), not changed))
    return out


def found(docs, levels: int = M.LEVELS) -> list[tuple]:
    rows = M.manifest(docs, M.lower_text, levels).collect()
    assert all(r.verified == (r.folded_root == r.root) for r in rows)
    return [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in rows]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_blocks_give_the_plain_tree(spark, levels):
    """Sizes around the borders of nodes and blocks, in ten languages; small blocks make several tiers."""
    sizes = {None: 9, "": 1, "de": 8, "en": 150, "es": 65, "fr": 64, "É": 2, "z": 1, "中": 17, "aa": 3}
    rows = [(int(zlib.crc32(f"{lang} {i}".encode())), None if i % 5 == 0 else "s", lang, i, f"Text {i} É") for lang, n in sizes.items() for i in range(n)]
    assert sorted(found(spark.createDataFrame(rows, SCHEMA), levels)) == sorted(plain(rows))


def test_a_lone_row_is_its_own_root(spark):
    row = (3, None, None, None, None)
    assert found(spark.createDataFrame([row], SCHEMA)) == [(3, leaf(row), leaf(row), leaf(row), H(), True)]


def test_odd_rows(spark):
    rows = [(None, "s", "en", 1, "A"), (7, "s", "en", 1, "A"), (7, "s", "en", 1, "A"), (7, "s", "en", 2, "B" * 3_000_000), (8, "s", None, 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS tree", "2 AS position", "3 AS node")
    result = found(docs)
    assert len(result) == 5 and len({r[3] for r in result}) == 1
    assert sorted(r[1] for r in result) == sorted(map(leaf, rows))
    assert M.manifest(docs.limit(0)).count() == 0


def test_documents_with_nulls(spark, data_root):
    docs = read(spark, os.path.join(data_root, "odd"), "documents")
    rows = [tuple(r) for r in docs.select(*M.FIELDS).collect()]
    assert sorted(found(docs), key=str) == sorted(plain(rows), key=str)
