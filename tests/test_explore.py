"""Exploration jobs against their reference SQL at sf0.01 and on the dirty copy of the tables."""

from __future__ import annotations

import os

import pytest

from basketlens.plans import explore as jobs
from basketlens.plans import explore_sql as sql

from .oracle import check, duck

CASES = [
    ("basket_size_stats", sql.BASKET_SIZE_STATS),
    ("basket_size_histogram", sql.BASKET_SIZE_HISTOGRAM),
    ("top_products", sql.TOP_PRODUCTS),
    ("reorder_rate", sql.REORDER_RATE),
    ("orders_per_user", sql.ORDERS_PER_USER),
    ("orders_by_dow", sql.ORDERS_BY_DOW),
    ("orders_by_hour", sql.ORDERS_BY_HOUR),
    ("top_departments", sql.TOP_DEPARTMENTS),
    ("sticky_products", sql.STICKY_PRODUCTS),
    ("product_long_tail", sql.PRODUCT_LONG_TAIL),
    ("basket_diversity", sql.BASKET_DIVERSITY),
    ("order_departments", sql.ORDER_DEPARTMENTS),
    ("customer_value", sql.CUSTOMER_VALUE),
    ("basket_variability", sql.BASKET_VARIABILITY),
    ("first_orders", sql.FIRST_ORDERS),
    ("repeat_orders", sql.REPEAT_ORDERS),
    ("order_gap_stats", sql.ORDER_GAP_STATS),
    ("order_level_features", sql.ORDER_LEVEL_FEATURES),
    ("basket_time_profile", sql.BASKET_TIME_PROFILE),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, sf, name, query):
    base = os.path.join(data_root, sf)
    n = check(getattr(jobs, name)(spark, base), duck(base), query)
    assert n > 0


def test_profile_covers_every_column(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    prof = jobs.table_profile(spark, base).collect()
    assert len(prof) == 6 + 4 + 4 + 2 + 2
    by = {(r.table_name, r.column_name): r for r in prof}
    con = duck(base)
    n, mean, p25 = con.execute(
        "SELECT count(days_since_prior_order), avg(days_since_prior_order), quantile_cont(days_since_prior_order, 0.25) FROM shop_orders"
    ).fetchall()[0]
    r = by[("shop_orders", "days_since_prior_order")]
    assert r.non_null == n and abs(r.mean - mean) < 1e-9 and abs(r.p25 - p25) < 1e-9
    assert by[("products", "product_name")].mean is None
    assert by[("aisles", "aisle")].data_type == "string"


def test_approx_quantiles_within_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = jobs.approx_basket_quantiles(spark, base).collect()
    sizes = sorted(x[0] for x in duck(base).execute("SELECT count(product_id) FROM order_lines GROUP BY order_id").fetchall())
    n = len(sizes)
    for r in rows:
        assert r.orders == n
        target = -(-int(r.q * n * 1000) // 1000)
        lo = next(i for i, s in enumerate(sizes) if s == r.value) + 1
        hi = max(i for i, s in enumerate(sizes) if s == r.value) + 1
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_unique_products_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    est = {r.user_id: r.unique_products_est for r in jobs.approx_unique_products(spark, base).collect()}
    exact = dict(
        duck(base).execute(
            "SELECT o.user_id, count(DISTINCT l.product_id) FROM order_lines l "
            "JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id) GROUP BY 1"
        ).fetchall()
    )
    assert est.keys() == exact.keys()
    errs = [abs(est[u] - exact[u]) / exact[u] for u in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)
