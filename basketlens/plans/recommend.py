"""Recommendation jobs for the typed cart requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich as E
from ..operators import fuzzy as Z
from ..operators import recommend as K
from ..sources import rule_text
from ..sources.tables import Tables


def _rules(t: Tables) -> DataFrame:
    return rule_text.import_rules(t.rule_exports)


def popularity(t: Tables) -> DataFrame:
    """Lines per exact product name over all order lines."""
    return E.named_lines(t.order_lines, t.products).groupBy("product_name").agg(F.count(F.lit(1)).alias("popularity"))


def name_departments(t: Tables) -> DataFrame:
    """Every product name with each of its products' departments."""
    return E.products_with_departments(t.products, t.aisles, t.departments).filter(
        F.col("product_name").isNotNull()
    ).select("product_name", "department").distinct()


def parse_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.parse_carts(Tables(spark, base_dir).cart_requests)


def vocabulary(rules: DataFrame) -> DataFrame:
    """Names on either side of the one-to-one, not-similar rules."""
    pairs = K.business_pairs(rules, None, None)
    return pairs.select(F.col("antecedent").alias("name")).union(pairs.select(F.col("consequent").alias("name"))).distinct()


def match_cart_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return Z.match_items(K.parse_carts(t.cart_requests), vocabulary(_rules(t)))


def recommend_tiered(spark: SparkSession, base_dir: str, top_k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return K.recommend_tiered(K.cart_items(t.cart_requests), _rules(t), popularity(t), name_departments(t), top_k)


def recommend_fuzzy(spark: SparkSession, base_dir: str, top_k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    rules = _rules(t).persist()
    carts = K.cart_items(t.cart_requests)
    matches = Z.match_items(K.parse_carts(t.cart_requests), vocabulary(rules)).filter("is_match")
    return K.recommend_fuzzy(carts, matches, rules, top_k)


def recommend_by_antecedent(spark: SparkSession, base_dir: str, top_k: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return K.recommend_by_antecedent(K.cart_items(t.cart_requests), _rules(t), top_k)


def recommend_by_subset(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    t = Tables(spark, base_dir)
    return K.recommend_by_subset(K.cart_items(t.cart_requests), _rules(t), k)
