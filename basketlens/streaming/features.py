"""Keep the per-customer feature table current while order lines stream in.

The table is one Parquet folder for each of the last micro-batches, and every folder holds one row
for each user.  A micro-batch merges its lines into the newest earlier folder: rows of the users it touches are
updated, new users are added, and the others stay.  Folders that no replay can need any more are deleted.
A batch reads only what earlier batches wrote and overwrites its own folders whole, so
a replay after a restart neither loses nor double-counts a line.

Distinct counts stay exact across batches through tables of the (user, order) and (user, product) pairs,
each stored once, by the batch that saw it first; line counts, spend (in exact cents) and the sums behind the
standard deviation of days_since_prior_order are additive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import distinct_orders, lowest_prices
from .carts import earlier_batches, read_stream

#: The additive totals of a user's row.
TOTALS = {
    "lines": "long", "n_days": "long", "sum_days": "double", "sumsq_days": "double", "spent": "decimal(28,2)",
    "orders": "long", "products": "long",
}


def stored_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches whose folder under ``path`` was written to its end, in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*/_SUCCESS")) or []
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in done)


def features_from_stats(state: DataFrame) -> DataFrame:
    """The six customer features from the totals of each user."""
    n = F.col("n_days")
    var = (F.col("sumsq_days") - F.col("sum_days") * F.col("sum_days") / n) / (n - 1)
    return state.select(
        "user_id",
        F.col("orders").alias("total_orders"),
        F.col("lines").alias("total_products"),
        (F.col("lines") / F.col("orders")).alias("avg_basket_size"),
        F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0)).alias("order_gap_std"),
        F.col("products").alias("unique_products"),
        F.col("spent").cast("double").alias("total_spent"),
    )


def update_batch(lines: DataFrame, batch_id: int, out_dir: str, orders: DataFrame, prices: DataFrame) -> None:
    """Merge one micro-batch of order lines into the feature table."""
    spark = lines.sparkSession
    known = lines.join(orders, "order_id").join(prices, "product_id", "left").persist()
    stats = known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("days_since_prior_order").alias("n_days"),
        F.coalesce(F.sum("days_since_prior_order"), F.lit(0.0)).alias("sum_days"),
        F.coalesce(F.sum(F.col("days_since_prior_order") ** 2), F.lit(0.0)).alias("sumsq_days"),
        F.sum(F.coalesce(F.col("price"), F.lit(0.0)).cast("decimal(18,2)")).cast("decimal(28,2)").alias("spent"),
    )
    new_pairs = []
    for kind, col in (("order", "order_id"), ("product", "product_id")):
        pairs = known.select("user_id", F.col(col).cast("long").alias("value")).distinct()
        seen = earlier_batches(spark, f"{out_dir}/pairs_{kind}", batch_id)
        if seen is not None:
            pairs = pairs.join(seen.select("user_id", "value"), ["user_id", "value"], "left_anti")
        pairs.write.mode("overwrite").parquet(f"{out_dir}/pairs_{kind}/batch_id={batch_id}")
        new_pairs.append(
            spark.read.parquet(f"{out_dir}/pairs_{kind}/batch_id={batch_id}")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias(f"new_{kind}s"))
        )
    delta = stats.join(new_pairs[0], "user_id", "left").join(new_pairs[1], "user_id", "left")
    delta = delta.withColumnsRenamed({"new_orders": "orders", "new_products": "products"})
    before = [b for b in stored_batches(spark, f"{out_dir}/state") if b < batch_id]
    if before:
        # Rows of equal columns add up: the user's row so far and what this batch brings.
        delta = delta.unionByName(spark.read.parquet(f"{out_dir}/state/batch_id={before[-1]}"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in TOTALS.items()]
    delta.groupBy("user_id").agg(*sums).write.mode("overwrite").parquet(f"{out_dir}/state/batch_id={batch_id}")
    known.unpersist()


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run_feature_stream(
    spark: SparkSession,
    source_folder: str,
    out_dir: str,
    checkpoint: str,
    shop_orders: DataFrame,
    shelf_prices: DataFrame,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream ``order_lines*.parquet`` from ``source_folder`` into the feature table."""
    orders = distinct_orders(shop_orders).select("order_id", "user_id", "days_since_prior_order").persist()
    prices = lowest_prices(shelf_prices).persist()
    stream = read_stream(spark, source_folder, "order_lines", files_per_trigger)
    written: list[int] = []

    def fold(lines: DataFrame, batch_id: int) -> None:
        update_batch(lines, batch_id, out_dir, orders, prices)
        written.append(batch_id)
        # A replay of this batch starts from the one before it; older folders of this run have no reader left.
        while len(written) > 2:
            _delete(spark, f"{out_dir}/state/batch_id={written.pop(0)}")

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        orders.unpersist()
        prices.unpersist()
    return query


def read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current feature table: one row for each user."""
    newest = stored_batches(spark, f"{out_dir}/state")[-1]
    return features_from_stats(spark.read.parquet(f"{out_dir}/state/batch_id={newest}"))
