"""Licence scan: altered notices are found, other text is not.  All texts are made up for the test."""

from __future__ import annotations

from basketlens.llm import licences as L

OTHER = [f"The {a} in the {b} was released by the owner of this house in {i}." for i, (a, b) in enumerate([(a, b) for a in "cat dog bird work text".split() for b in "garden public town file domain".split()] * 8)]


def test_notices_and_odd_rows(spark):
    model = L.fit_licences(OTHER)
    rows = [
        (1, "Some text.\nreleased under the MIT license\nMore."), (2, OTHER[5]), (3, None), (4, ""), (4, "ALL RIGHTS RESERVED"),
        (5, "This work is licensed under the GNU General Public License, version 3"), (6, "word " * 50_000), (7, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."),
    ]
    found = L.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    seen = [[(f.paragraph, f.family) for f in r.found if f.confirmed] for r in found]
    assert seen == [[(1, "MIT")], [], [], [], [(0, "reserved")], [(0, "GPL")], [], [(0, "CC-BY-NC"), (1, "Apache-2.0")]]
