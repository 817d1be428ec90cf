"""Exploration jobs over the raw tables (see :mod:`basketlens.operators.explore`).

With ``results_dir``, a job reads the fact and the orders that :func:`write_by_order` stored there, and does not shuffle them
by order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lineage import new_folder, stored_files
from ..operators import explore as X
from ..operators import file_profiles as P
from ..operators.enrich import distinct_orders
from ..operators.line_checks import LINE_COLUMNS
from ..sources.buckets import BUCKETS, read_bucketed, save_bucketed
from ..sources.tables import Tables
from .customers import fact

#: The priced fact and the orders, stored in buckets of their order.
FACT, ORDERS = "fact_by_order", "orders_by_order"
PROFILED_TABLES = ("shop_orders", "order_lines", "products", "aisles", "departments")


def write_by_order(spark: SparkSession, base_dir: str, out_dir: str, buckets: int = BUCKETS) -> None:
    """Store the priced fact and the orders in equal buckets of ``order_id``, for all jobs that group or join by order."""
    t = Tables(spark, base_dir)
    save_bucketed(fact(t), f"{out_dir}/{FACT}", "order_id", buckets)
    save_bucketed(distinct_orders(t.shop_orders), f"{out_dir}/{ORDERS}", "order_id", buckets)


def _lines(spark: SparkSession, base_dir: str, results_dir: str | None) -> DataFrame:
    return read_bucketed(spark, f"{results_dir}/{FACT}").select(*LINE_COLUMNS) if results_dir else Tables(spark, base_dir).order_lines


def _orders(spark: SparkSession, base_dir: str, results_dir: str | None) -> DataFrame:
    return read_bucketed(spark, f"{results_dir}/{ORDERS}") if results_dir else Tables(spark, base_dir).shop_orders


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts, non-null counts and numeric summaries of every column of the raw tables."""
    t = Tables(spark, base_dir)
    parts = [X.profile(t.read(name), name) for name in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def update_profile(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Sum up the files of ``tables`` that the stored summaries lack, and return the profile over all files so far.

    Files are known by their paths and must not change.  Old files are not read again.
    """
    path = f"{out_dir}/file_summaries"
    for name, table in tables.items():
        files = table.inputFiles()
        if stored_files(spark, path):
            done = {r.file for r in spark.read.parquet(path).filter(F.col("table_name") == name).select("file").distinct().collect()}
            files = [f for f in files if f not in done]
        if files:
            save = P.summarise_files(spark.read.schema(table.schema).parquet(*files), name)
            save.write.mode("append").parquet(path)
    return P.merge_summaries(spark.read.parquet(path))


def approx_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile of the raw tables from summaries of their files, which later runs in the same folder would extend."""
    t = Tables(spark, base_dir)
    return update_profile(spark, new_folder(spark, "profile"), {name: t.read(name) for name in PROFILED_TABLES})


def basket_size_stats(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return X.basket_size_stats(_lines(spark, base_dir, results_dir))


def basket_size_histogram(spark: SparkSession, base_dir: str, bins: int = 50, results_dir: str | None = None) -> DataFrame:
    return X.basket_size_histogram(_lines(spark, base_dir, results_dir), bins)


def approx_basket_quantiles(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return X.basket_size_quantiles(_lines(spark, base_dir, results_dir))


def top_products(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.top_products(t.order_lines, t.products, n)


def reorder_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.reorder_rate(Tables(spark, base_dir).order_lines)


def orders_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.orders_per_user(Tables(spark, base_dir).shop_orders)


def orders_by_dow(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.orders_by(Tables(spark, base_dir).shop_orders, "order_dow")


def orders_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.orders_by(Tables(spark, base_dir).shop_orders, "order_hour_of_day")


def top_departments(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.top_departments(t.order_lines, t.products, t.departments, n)


def sticky_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.sticky_products(t.order_lines, t.products)


def product_long_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.product_long_tail(t.order_lines, t.products)


def basket_diversity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.basket_diversity(t.order_lines, t.products, t.departments)


def order_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.order_departments(t.order_lines, t.products, t.departments)


def customer_value(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return X.customer_value(_lines(spark, base_dir, results_dir), _orders(spark, base_dir, results_dir))


def basket_variability(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return X.basket_variability(_lines(spark, base_dir, results_dir), _orders(spark, base_dir, results_dir))


def first_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.first_orders(Tables(spark, base_dir).shop_orders)


def repeat_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.repeat_orders(Tables(spark, base_dir).shop_orders)


def order_gap_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.order_gap_stats(Tables(spark, base_dir).shop_orders)


def order_level_features(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return X.order_level_features(_lines(spark, base_dir, results_dir), _orders(spark, base_dir, results_dir))


def approx_unique_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.approx_unique_products(t.order_lines, t.shop_orders)


def basket_time_profile(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    """Orders and mean basket size per weekday and hour, for staffing and promotion timing."""
    return X.basket_time_profile(_lines(spark, base_dir, results_dir), _orders(spark, base_dir, results_dir))
