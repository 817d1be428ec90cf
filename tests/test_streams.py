"""Streaming jobs: arrival in several files, a stop and restart, and the batch result."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.operators import recommend as K
from basketlens.plans import recommend as rjobs
from basketlens.plans import streams
from basketlens.sources.schemas import SCHEMAS
from basketlens.sources.tables import Tables
from basketlens.streaming import carts as cart_stream
from basketlens.streaming import features as feature_stream

from .oracle import rows_match


def _arrive(df, folder, name, order_col, parts):
    """Write the table as ``parts`` single Parquet files in arrival order (one per micro-batch)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_col)))
    os.makedirs(folder, exist_ok=True)
    for p in range(1, parts + 1):
        tmp = tempfile.mkdtemp(prefix="part-")
        ranked.filter(F.col("_part") == p).drop("_part", "_seq").coalesce(1).write.mode("overwrite").parquet(tmp + "/d")
        part = [f for f in os.listdir(tmp + "/d") if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, "d", part), os.path.join(folder, f"{name}-{p:03d}.parquet"))


def test_cart_stream_equals_batch_after_restart(spark, data_root):
    base = os.path.join(data_root, "odd")
    t = Tables(spark, base)
    work = tempfile.mkdtemp(prefix="cart-stream-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    staged = os.path.join(work, "staged")
    _arrive(t.cart_requests.withColumn("_seq", F.monotonically_increasing_id()), staged, "cart_requests",
            ["received_at", "cart_id", "_seq"], 4)
    files = sorted(os.listdir(staged))
    args = (rjobs._rules(t), rjobs.popularity(t), rjobs.name_departments(t))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for i, f in enumerate(files):
        os.rename(os.path.join(staged, f), os.path.join(source, f))
        if i in (1, 3):
            cart_stream.run_cart_stream(spark, source, out, ck, *args, files_per_trigger=1)
    got = cart_stream.read_answers(spark, out)
    want = K.recommend_tiered(K.cart_items(t.cart_requests), *args)
    cols = ["cart_id", "rank", "item", "source"]
    ok, msg = rows_match(got.collect(), [tuple(r) for r in want.select(*cols).collect()], cols)
    assert ok, msg


def test_feature_table_keeps_no_old_rows(spark, scratch_dir):
    lines = [(order, product, 1, 0) for order in range(1, 6) for product in (1, 2)]
    schema = "order_id long, product_id long, add_to_cart_order int, reordered int"
    source = os.path.join(scratch_dir, "source")
    _arrive(spark.createDataFrame(lines, schema), source, "order_lines", ["order_id", "product_id"], 5)
    orders = spark.createDataFrame(
        [(i, 7, i, 0, 0, None if i == 1 else 2.0) for i in range(1, 6)],
        "order_id long, user_id long, order_number int, order_dow int, order_hour_of_day int, days_since_prior_order double",
    )
    prices = spark.createDataFrame([(1, 0.1)], "product_id long, price double")
    out = os.path.join(scratch_dir, "out")
    feature_stream.run_feature_stream(spark, source, out, os.path.join(scratch_dir, "ck"), orders, prices, files_per_trigger=1)
    assert feature_stream.stored_batches(spark, f"{out}/state") == [3, 4]
    assert [tuple(r) for r in feature_stream.read_features(spark, out).collect()] == [(7, 5, 10, 2.0, 0.0, 2, 0.5)]


def test_demand_stream_counts_every_cart_once(spark, data_root):
    """Copies of a cart arrive in the same and in later batches, across a restart."""
    base = os.path.join(data_root, "odd")
    t = Tables(spark, base)
    work = tempfile.mkdtemp(prefix="demand-stream-")
    source, staged = os.path.join(work, "source"), os.path.join(work, "staged")
    os.makedirs(source)
    again = t.cart_requests.limit(50).withColumn("received_at", F.expr("received_at + interval 9 days")).withColumn("cart_text", F.lit("late copy"))
    requests = t.cart_requests.unionByName(again).withColumn("_seq", F.monotonically_increasing_id())
    _arrive(requests, staged, "cart_requests", ["received_at", "cart_id", "_seq"], 4)
    for i, f in enumerate(sorted(os.listdir(staged))):
        os.rename(os.path.join(staged, f), os.path.join(source, f))
        if i in (1, 3):
            cart_stream.run_demand_stream(spark, source, os.path.join(work, "out"), os.path.join(work, "ck"), files_per_trigger=1)
    carts = K.cart_items(t.cart_requests).withColumnRenamed("items", "items_").join(t.cart_requests.select("cart_id", "requested_at").distinct(), "cart_id").toPandas()
    names = {r.product_name.strip().lower() for r in t.products.collect() if r.product_name}
    want = Counter((r.requested_at.floor("h"), item) for r in carts.itertuples() for item in {i.lower() for i in r.items_})
    got = cart_stream.read_demand(spark, os.path.join(work, "out"), t.products).toPandas()
    assert len(got) == len(want) and not any("late copy" in item for item in got["item"])
    assert all(want[r.hour, r.item] == r.carts and r.in_catalogue == (r.item in names) for r in got.itertuples())


def _as_folder(spark, folder, name, rows, schema):
    """Store a table as a folder of two part files, as Spark writes it."""
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_demand_stream_reads_a_table_of_several_files(spark, scratch_dir):
    sent = datetime(2024, 5, 1, 10, 20)
    carts = [(i, 7, sent, sent, "Milk, Figs") for i in range(1, 5)]  # made-up carts
    _as_folder(spark, scratch_dir, "cart_requests", carts, SCHEMAS["cart_requests"])
    _as_folder(spark, scratch_dir, "products", [(1, "milk", 1, 1)], SCHEMAS["products"])
    got = {(r["item"], r["carts"], r["in_catalogue"]) for r in streams.cart_demand_stream(spark, scratch_dir).collect()}
    assert got == {("milk", 4, True), ("figs", 4, False)}


def test_feature_stream_reads_a_table_of_several_files(spark, scratch_dir):
    _as_folder(spark, scratch_dir, "order_lines", [(1, 1, 1, 0), (1, 2, 2, 0), (2, 1, 1, 1)], SCHEMAS["order_lines"])
    _as_folder(spark, scratch_dir, "shop_orders", [(1, 7, 1, 0, 0, None), (2, 7, 2, 0, 0, 3.0)], SCHEMAS["shop_orders"])
    _as_folder(spark, scratch_dir, "shelf_prices", [(1, 0.5), (2, 1.0)], SCHEMAS["shelf_prices"])
    assert [tuple(r) for r in streams.customer_features_stream(spark, scratch_dir).collect()] == [(7, 2, 3, 1.5, 0.0, 2, 2.0)]


def test_cart_stream_reads_a_table_of_several_files(spark, scratch_dir):
    sent = datetime(2024, 5, 1, 10, 20)
    rows = {
        "cart_requests": [(i, 7, sent, sent, "Milk") for i in range(1, 4)],  # made-up carts
        "rule_exports": [("frozenset({'Milk'})", "frozenset({'Figs'})", 0.5, 0.5, 0.4, 0.8, 1.6, 0.1, 1.0, 0.5, 0.5, 2.0, 1.0)],
        "order_lines": [(1, 1, 1, 0), (1, 2, 2, 0), (1, 3, 3, 0)],
        "products": [(1, "Milk", 1, 1), (2, "Figs", 1, 1), (3, "Rice", 1, 1)],
        "aisles": [(1, "all")],
        "departments": [(1, "food")],
    }
    for name, table in rows.items():
        _as_folder(spark, scratch_dir, name, table, SCHEMAS[name])
    cols = ["cart_id", "rank", "item", "source"]
    got, want = (sorted(map(tuple, job(spark, scratch_dir).select(*cols).collect()))
                 for job in (streams.recommend_cart_stream, rjobs.recommend_tiered))
    assert got == want and {r[0] for r in got} == {1, 2, 3}
