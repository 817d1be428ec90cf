"""Shared k-means passes, stored segment models, and jobs that read stored results."""

from __future__ import annotations

import os

import numpy as np
import pytest

from basketlens.operators import customers as C


def test_stability_of_clear_and_of_missing_clusters(spark):
    """Four far groups are found again in every subsample; evenly spread customers are not."""
    draw = np.random.default_rng(1)

    def table(spread: float):
        rows = [(i, *(50.0 * (i % 4 == j) + spread * draw.normal() for j in range(3))) for i in range(400)]
        return spark.createDataFrame(rows, "user_id long, total_orders double, total_products double, order_gap_std double")

    clear, none = (C.cluster_stability(table(spread), n_iter=4).first() for spread in (0.5, 500.0))
    assert (clear.iterations, clear.mean_ari, clear.std_ari) == (4, 1.0, 0.0)
    assert 0.0 < none.mean_ari < 0.98
    assert C.cluster_stability(table(1.0).limit(0), n_iter=2).first().iterations == 2
