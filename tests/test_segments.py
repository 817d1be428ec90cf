"""Fixed points of k-means, exact quantiles and release of checkpoint files."""

from __future__ import annotations

import os

import numpy as np
import pytest

from basketlens.functions.lineage import cut, release
from basketlens.functions.stats import exact_quantiles
from basketlens.operators.customers import settle_centers


def test_bad_centers_settle_only_at_a_fixed_point(spark):
    # A chain of points with growing gaps moves the border by a few points at a time.
    xs = [float(i**1.5) for i in range(400)]
    data = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "user_id long, x double").cache()
    centers = np.array(settle_centers(data, ["x"], [[0.0], [1.0], [2.0]])).ravel()
    points = np.array(xs)
    nearest = np.abs(points[:, None] - centers[None]).argmin(axis=1)
    means = np.array([points[nearest == i].mean() for i in range(3)])
    assert np.array_equal(np.abs(points[:, None] - means[None]).argmin(axis=1), nearest)


def test_quantiles_equal_numpy(spark):
    rows = [(i % 7, float(i * i % 101), None) for i in range(500)] + [(None, 3.5, None)]
    df = spark.createDataFrame(rows, "a int, b double, c double")
    found = exact_quantiles(df, ["a", "b", "c"], [0.0, 0.25, 0.9, 1.0])
    for i, name in enumerate(("a", "b")):
        values = [r[i] for r in rows if r[i] is not None]
        assert found[name] == pytest.approx(list(np.quantile(values, [0.0, 0.25, 0.9, 1.0])))
    assert found["c"] == [None] * 4


def test_released_checkpoints_are_deleted(spark):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(root))
    held = cut(spark.range(10))
    assert len(set(os.listdir(root)) - before) == 1
    release(held)
    assert set(os.listdir(root)) == before
