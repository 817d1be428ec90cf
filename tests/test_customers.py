"""Enrichment, catalogue and customer jobs: reference SQL where exact, laws where learned."""

from __future__ import annotations

import os

import numpy as np
import pytest

from basketlens.operators import customers as C
from basketlens.plans import customers_sql as sql


def _is_fixed_point(rows, cols, label="cluster"):
    x = np.array([[r[c] for c in cols] for r in rows], dtype=float)
    lab = np.array([r[label] for r in rows])
    means = {c: x[lab == c].mean(axis=0) for c in np.unique(lab)}
    keys = sorted(means)
    d = np.stack([((x - means[k]) ** 2).sum(axis=1) for k in keys], axis=1)
    own = np.array([d[i, keys.index(lab[i])] for i in range(len(lab))])
    return bool(np.all(own <= d.min(axis=1) + 1e-9))


def test_kmeans_recovers_separated_blobs(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i, centre in enumerate([(0, 0), (10, 10), (-10, 10), (10, -10)]):
        for j in range(50):
            rows.append((i * 1000 + j, float(centre[0] + rng.normal()), float(centre[1] + rng.normal())))
    df = spark.createDataFrame(rows, "user_id long, a double, b double")
    labelled, _ = C.kmeans_fixed_point(df, ["a", "b"], 4)
    got = {}
    for r in labelled.collect():
        got.setdefault(r.user_id // 1000, set()).add(r["_raw"])
    assert all(len(v) == 1 for v in got.values()) and len({next(iter(v)) for v in got.values()}) == 4


def test_fewer_points_than_clusters(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 5.0)], "user_id long, a double")
    labelled, centers = C.kmeans_fixed_point(df, ["a"], 4)
    assert len(centers) == 2


def test_ari_is_one_under_relabelling(spark):
    a = spark.createDataFrame([(i, i % 3) for i in range(30)], "user_id long, cluster int")
    b = spark.createDataFrame([(i, (i % 3 + 1) % 3) for i in range(30)], "user_id long, cluster int")
    assert abs(C.adjusted_rand_index(C.compare_clusterings(a, b)) - 1.0) < 1e-12
