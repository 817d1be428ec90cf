"""Jobs over the bucketed fact give the same rows, without a shuffle by order."""

from __future__ import annotations

import os

import pytest

from basketlens.plans import explore
from basketlens.sources.buckets import read_bucketed, save_bucketed

from .oracle import rows_match


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by-order"))
    explore.write_by_order(spark, os.path.join(data_root, "sf0.001"), folder, buckets=5)
    return folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["basket_size_stats", "basket_variability", "customer_value", "basket_time_profile"])
def test_same_rows_without_a_shuffle_by_order(spark, data_root, stored, monkeypatch, job):
    base = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send around
    try:
        plain, bucketed = getattr(explore, job)(spark, base), getattr(explore, job)(spark, base, results_dir=stored)
        same, difference = rows_match(bucketed.collect(), plain.collect(), plain.columns)
        assert same, difference
        assert "hashpartitioning(order_id" in _plan(plain) and "hashpartitioning(order_id" not in _plan(bucketed)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_folder_named_with_its_file_system(spark, scratch_dir):
    path = f"file:{scratch_dir}/named"
    save_bucketed(spark.range(10).selectExpr("id AS k"), path, "k", 2)
    assert read_bucketed(spark, path).count() == 10


def test_another_layout_replaces_the_first(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    for n, buckets in ((10, 2), (30, 3)):
        save_bucketed(spark.range(n).selectExpr("id % 7 AS k", "id AS `a b`"), path, "k", buckets)
        table = read_bucketed(spark, path)
        assert (table.count(), table.groupBy("k").count().count()) == (n, 7)
        assert "Exchange" not in _plan(table.groupBy("k").count())
