"""Streaming jobs run to completion over the tables that have arrived.

Output and streaming checkpoints go to a fresh folder under the session's
shared checkpoint folder unless given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..functions.lineage import ensure_checkpoint_dir
from ..sources.tables import Tables
from ..streaming import carts as cart_stream
from ..streaming import features as feature_stream
from . import recommend as rec


def _work_dir(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def recommend_cart_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every cart request of ``base_dir`` through the streaming recommender."""
    t = Tables(spark, base_dir)
    work = out_dir or _work_dir(spark, "cart-stream")
    cart_stream.run_cart_stream(
        spark, base_dir, f"{work}/out", f"{work}/checkpoint",
        rec._rules(t), rec.popularity(t), rec.name_departments(t),
    )
    return cart_stream.read_answers(spark, f"{work}/out")


def cart_demand_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many carts ask for each item in each hour, and which items the catalogue lacks, from the stream of cart requests."""
    work = out_dir or _work_dir(spark, "demand-stream")
    cart_stream.run_demand_stream(spark, base_dir, f"{work}/out", f"{work}/checkpoint")
    return cart_stream.read_demand(spark, f"{work}/out", Tables(spark, base_dir).products)


def customer_features_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the customer feature table by streaming the order lines of ``base_dir``."""
    t = Tables(spark, base_dir)
    work = out_dir or _work_dir(spark, "feature-stream")
    feature_stream.run_feature_stream(spark, base_dir, f"{work}/out", f"{work}/checkpoint", t.shop_orders, t.shelf_prices)
    return feature_stream.read_features(spark, f"{work}/out")
