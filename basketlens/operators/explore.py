"""Exploratory aggregations over orders, lines and the catalogue.

Every statistic is one aggregate (partial on the map side, final after one
shuffle); per-order and per-user steps shuffle on those keys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ordering import global_rank, top_n
from ..functions.stats import describe_exprs, equal_width_histogram, exact_quantiles
from .enrich import distinct_orders

TYPE_NAMES = {T.LongType: "long", T.IntegerType: "int", T.DoubleType: "double", T.StringType: "string"}


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, row count, non-null count and, for numeric columns,
    mean, sample std, min, interpolated quartiles and max.  The quartiles come from counts of distinct values.
    """
    numeric = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType)
    quartiles = exact_quantiles(df, [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)], (0.25, 0.5, 0.75))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        if isinstance(f.dataType, numeric):
            aggs.append(F.struct(*describe_exprs(f.name, "non_null", quartiles[f.name])).alias(f"_s_{f.name}"))
        else:
            aggs.append(F.struct(F.count(f.name).alias("non_null")).alias(f"_s_{f.name}"))
    one = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        s = F.col(f"_s_{f.name}")
        is_num = isinstance(f.dataType, numeric)
        stats = [(s[k] if is_num else F.lit(None).cast("double")).alias(k) for k in ("mean", "std", "min", "p25", "p50", "p75", "max")]
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(TYPE_NAMES.get(type(f.dataType), f.dataType.simpleString())).alias("data_type"),
                F.col("_rows").cast("long").alias("rows"),
                s["non_null"].cast("long").alias("non_null"),
                *stats,
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Per order_id of the lines: its lines with a non-null product_id."""
    return lines.groupBy("order_id").agg(F.count("product_id").alias("size"))


def basket_size_stats(lines: DataFrame) -> DataFrame:
    return basket_sizes(lines).agg(*describe_exprs("size", "orders"))


def basket_size_histogram(lines: DataFrame, bins: int = 50) -> DataFrame:
    return equal_width_histogram(basket_sizes(lines), "size", bins, "orders")


def basket_size_quantiles(lines: DataFrame, qs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate basket-size quantiles in one pass (rank error about n / accuracy)."""
    sizes = basket_sizes(lines)
    one = sizes.agg(
        F.percentile_approx("size", list(qs), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("orders"),
    )
    return one.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("z"), "orders"
    ).select(F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"), "orders")


def named(lines: DataFrame, products: DataFrame) -> DataFrame:
    names = products.filter(F.col("product_name").isNotNull()).select("product_id", "product_name")
    return lines.join(names, "product_id")


def top_products(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    counts = named(lines, products).groupBy("product_name").agg(F.count(F.lit(1)).alias("lines"))
    return top_n(counts, [F.col("lines").desc(), F.col("product_name").asc()], n).select("rank", "product_name", "lines")


def reorder_rate(lines: DataFrame) -> DataFrame:
    return lines.agg(F.avg("reordered").alias("reorder_rate"), F.count("reordered").alias("lines"))


def orders_per_user(orders: DataFrame) -> DataFrame:
    per_user = orders.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders"))
    return per_user.agg(*describe_exprs("orders", "users"))


def orders_by(orders: DataFrame, column: str) -> DataFrame:
    return (
        distinct_orders(orders).groupBy(column).agg(F.count(F.lit(1)).alias("orders")).orderBy(column)
    )


def _departments(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    dept = products.select("product_id", "department_id").join(departments, "department_id")
    return lines.join(dept.select("product_id", "department"), "product_id", "left")


def top_departments(lines: DataFrame, products: DataFrame, departments: DataFrame, n: int = 10) -> DataFrame:
    with_dept = _departments(lines, products, departments).filter(F.col("department").isNotNull())
    counts = with_dept.groupBy("department").agg(F.count(F.lit(1)).alias("lines"))
    return top_n(counts, [F.col("lines").desc(), F.col("department").asc()], n).select("rank", "department", "lines")


def product_stats(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per exact product name: lines and mean non-null ``reordered``."""
    return named(lines, products).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("reordered").alias("reorder_rate")
    )


def sticky_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    stats = product_stats(lines, products)
    ranked = global_rank(stats, [("reorder_rate", False), ("product_name", True)])
    return ranked.select("rank", "product_name", "reorder_rate", "lines")


def product_long_tail(lines: DataFrame, products: DataFrame) -> DataFrame:
    stats = product_stats(lines, products)
    total = stats.agg(F.sum("lines").alias("_all"))
    return stats.crossJoin(F.broadcast(total)).select(
        "product_name", F.col("lines").alias("frequency"), "reorder_rate", (F.col("lines") / F.col("_all")).alias("share")
    )


def order_departments(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    with_dept = _departments(lines, products, departments)
    return with_dept.groupBy("order_id").agg(
        F.array_sort(F.collect_set("department")).alias("departments")
    ).withColumn("n_departments", F.size("departments").cast("int"))


def basket_diversity(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    per_order = _departments(lines, products, departments).groupBy("order_id").agg(
        F.count_distinct("department").alias("diversity")
    )
    return per_order.agg(*describe_exprs("diversity", "orders"))


def user_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with their user; lines of unknown orders are dropped."""
    return lines.join(distinct_orders(orders).select("order_id", "user_id"), "order_id")


def customer_value(lines: DataFrame, orders: DataFrame) -> DataFrame:
    per_user = user_lines(lines, orders).groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines")
    )
    return per_user.withColumn("lines_per_order", F.col("lines") / F.col("orders"))


def basket_variability(lines: DataFrame, orders: DataFrame) -> DataFrame:
    sizes = basket_sizes(lines).join(distinct_orders(orders).select("order_id", "user_id"), "order_id")
    return sizes.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("size").alias("basket_mean"),
        F.stddev_samp("size").alias("basket_std"),
    )


def first_orders(orders: DataFrame) -> DataFrame:
    first = distinct_orders(orders).groupBy("user_id").agg(
        F.min(F.struct("order_number", "order_id")).alias("_f")
    )
    return first.select(
        "user_id", F.col("_f.order_number").alias("first_order_number"), F.col("_f.order_id").alias("first_order_id")
    )


def repeat_orders(orders: DataFrame) -> DataFrame:
    return distinct_orders(orders).filter(F.col("order_number") > 1)


def order_gap_stats(orders: DataFrame) -> DataFrame:
    return distinct_orders(orders).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("days_since_prior_order").alias("gaps"),
        F.avg("days_since_prior_order").alias("mean_gap"),
        F.stddev_samp("days_since_prior_order").alias("std_gap"),
    )


def order_level_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer features from whole orders: empty orders count, gaps are per order."""
    per_user = distinct_orders(orders).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.stddev_samp("days_since_prior_order"), F.lit(0.0)).alias("std_days_between_orders"),
    )
    line_stats = user_lines(lines, orders).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("product_id").alias("unique_products")
    )
    joined = per_user.join(line_stats, "user_id", "left")
    avg_basket = F.col("lines") / F.col("total_orders")
    return joined.select(
        "user_id",
        F.col("total_orders").cast("long").alias("total_orders"),
        avg_basket.alias("avg_basket_size"),
        (F.col("total_orders") * avg_basket).alias("value_proxy"),
        "std_days_between_orders",
        F.coalesce(F.col("unique_products"), F.lit(0)).cast("long").alias("unique_products"),
    )


def approx_unique_products(lines: DataFrame, orders: DataFrame, log_size: int = 13) -> DataFrame:
    """Estimate of distinct products per user, from sketches of up to 2^``log_size`` buckets.

    A sketch of few values lists them, so it stays small for most users, and is exact there.
    """
    sketch = F.hll_sketch_agg("product_id", F.lit(log_size))
    return user_lines(lines, orders).groupBy("user_id").agg(
        F.hll_sketch_estimate(sketch).alias("unique_products_est"), F.count(F.lit(1)).alias("lines")
    )


def basket_time_profile(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (order_dow, order_hour_of_day): orders, and the mean basket size of the
    orders that have lines (orders without lines count as orders, not as baskets)."""
    sizes = basket_sizes(lines)
    o = distinct_orders(orders).select("order_id", "order_dow", "order_hour_of_day")
    return o.join(sizes, "order_id", "left").groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("size").alias("mean_basket_size")
    )


def revenue_breakdown(fact: DataFrame) -> DataFrame:
    """Lines, orders, customers and revenue by department and aisle, with department subtotals and the total.

    A missing name is a group of its own.  ``share`` is the part of the total revenue, null if that is 0.
    """
    groups = fact.rollup("department", "aisle").agg(
        F.grouping_id().alias("folded"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("customers"),
        F.count_if(F.col("price").isNull()).alias("unpriced_lines"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
    )
    # One row for each aisle and department: small enough for a single window.
    total = F.max(F.when(F.col("folded") == 3, F.col("revenue"))).over(Window.partitionBy(F.lit(1)))
    level = F.when(F.col("folded") == 0, "aisle").when(F.col("folded") == 1, "department").otherwise("total")
    return groups.select(
        level.alias("level"), "department", "aisle", "lines", "orders", "customers", "unpriced_lines", "revenue",
        F.when(total != 0, F.try_divide("revenue", total)).alias("share"),
    )
