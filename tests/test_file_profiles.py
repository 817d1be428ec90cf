"""Merged file summaries against the exact profile, and updates that read new files only."""

from __future__ import annotations

import os

import numpy as np
import pytest

from basketlens.plans import explore


def test_profile_from_summaries_is_close_to_the_exact_one(spark, data_root):
    base = os.path.join(data_root, "odd")
    exact = {(r.table_name, r.column_name): r for r in explore.table_profile(spark, base).collect()}
    found = {(r.table_name, r.column_name): r for r in explore.approx_table_profile(spark, base).collect()}
    assert set(found) == set(exact)
    for key, row in found.items():
        for name in ("data_type", "rows", "non_null", "min", "max"):
            assert row[name] == exact[key][name], (key, name)
        for name in ("mean", "std"):
            assert row[name] == (None if exact[key][name] is None else pytest.approx(exact[key][name], rel=1e-6)), (key, name)


def test_new_files_extend_the_profile(spark, scratch_dir):
    """The first file is gone when the second one comes.  A column without values and one of text have no quantiles."""
    source, out = (os.path.join(scratch_dir, name) for name in ("source", "out"))
    draw = np.random.default_rng(2)
    parts = [draw.normal(5e11, 1e3, 30_000), draw.normal(5e11 + 4e3, 10, 20_000), np.array([])]
    for i, part in enumerate(parts):
        path = os.path.join(source, str(i))
        spark.createDataFrame([(float(x), None, "a") for x in part], "x double, nothing int, text string").coalesce(1).write.parquet(path)
        profile = {r.column_name: r for r in explore.update_profile(spark, out, {"t": spark.read.parquet(path)}).collect()}
        os.rename(path, path + "-moved")
    every = np.sort(np.concatenate(parts))
    x = profile["x"]
    assert (x.rows, x.non_null, x.min, x.max) == (50_000, 50_000, every[0], every[-1])
    assert x["mean"] == pytest.approx(every.mean()) and x.std == pytest.approx(every.std(ddof=1), rel=1e-6)
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert abs(np.searchsorted(every, x[name]) / len(every) - q) < 0.01
    assert (profile["nothing"].non_null, profile["nothing"].p50, profile["text"].non_null, profile["text"].p50) == (0, None, 50_000, None)
