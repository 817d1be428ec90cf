"""Cart requests arriving on a stream: the tiered recommender's answers, and live demand for items.

A cart may be sent again, in the same micro-batch or much later.  The engine's keyed state remembers which carts have come, so a
batch looks up its own carts only and never reads what earlier ones wrote, and a cart counts however late it arrives.  Each
batch writes its results to a folder with the batch id, which a replay after a restart overwrites whole: no cart is lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lineage import cut, release
from ..operators import recommend as K
from ..sources.schemas import SCHEMAS
from ..sources.tables import conform


def read_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream what ``folder`` holds as ``<table>*.parquet``, single files or folders of part files, in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return conform(reader.parquet(f"{folder}/{table}*.parquet"), table)


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote under ``path`` (None before the first write)."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") < batch_id)


def first_copies(requests: DataFrame) -> DataFrame:
    """Stream of ``(cart_id, requested_us, cart_text)``: each cart once, by its first received copy.

    The batch time is the same in a replay.  A cart is new if all its copies so far came with one batch.
    """
    first = F.min(F.struct(F.unix_micros("received_at"), "cart_text", F.unix_micros("requested_at").alias("requested_us")))
    carts = requests.withColumn("batch_time", F.current_timestamp()).groupBy("cart_id").agg(
        first.alias("first"), F.min("batch_time").alias("came"), F.max("batch_time").alias("latest")
    )
    return carts.filter("came = latest").select("cart_id", "first.requested_us", "first.cart_text")


def answer_batch(batch: DataFrame, batch_id: int, out_dir: str, rules: DataFrame, popularity: DataFrame,
                 name_departments: DataFrame, top_k: int = 5) -> None:
    """Score one micro-batch of new carts."""
    carts = cut(batch.select("cart_id", K.typed_items(F.col("cart_text")).alias("items")))
    recs = K.recommend_tiered(carts, rules, popularity, name_departments, top_k)
    recs.write.mode("overwrite").parquet(f"{out_dir}/answers/batch_id={batch_id}")
    release(carts)


def _run(stream: DataFrame, checkpoint: str, each, available_now: bool):
    writer = stream.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_cart_stream(
    spark: SparkSession,
    source_folder: str,
    out_dir: str,
    checkpoint: str,
    rules: DataFrame,
    popularity: DataFrame,
    name_departments: DataFrame,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the cart stream; with ``available_now`` it processes what has arrived and stops."""
    rules = rules.persist()
    popularity = popularity.persist()
    name_departments = name_departments.persist()
    stream = first_copies(read_stream(spark, source_folder, "cart_requests", files_per_trigger))
    query = _run(
        stream, checkpoint, lambda df, bid: answer_batch(df, bid, out_dir, rules, popularity, name_departments), available_now
    )
    if available_now:
        rules.unpersist()
        popularity.unpersist()
        name_departments.unpersist()
    return query


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the stream has written: ``(cart_id, rank, item, source)``."""
    return spark.read.parquet(f"{out_dir}/answers").select("cart_id", "rank", "item", "source")


def count_demand(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """How many new carts of one micro-batch ask for each item, by the hour in which they were requested."""
    hour = F.timestamp_seconds(F.floor(F.col("requested_us") / 3_600_000_000) * 3600)
    items = batch.select(hour.alias("hour"), F.explode(F.array_distinct(F.transform(K.typed_items(F.col("cart_text")), F.lower))).alias("item"))
    items.groupBy("hour", "item").agg(F.count(F.lit(1)).alias("carts")).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")


def run_demand_stream(
    spark: SparkSession, source_folder: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True
):
    """Keep the hourly demand table under ``out_dir`` current."""
    stream = first_copies(read_stream(spark, source_folder, "cart_requests", files_per_trigger))
    return _run(stream, checkpoint, lambda df, bid: count_demand(df, bid, out_dir), available_now)


def read_demand(spark: SparkSession, out_dir: str, products: DataFrame) -> DataFrame:
    """``(hour, item, carts, in_catalogue)`` over all batches so far; the catalogue knows an item by its trimmed name in any case."""
    demand = spark.read.parquet(out_dir).groupBy("hour", "item").agg(F.sum("carts").alias("carts"))
    names = products.select(F.lower(K._trimmed(F.col("product_name"))).alias("item")).distinct().withColumn("known", F.lit(True))
    return demand.join(names, "item", "left").select("hour", "item", "carts", F.coalesce("known", F.lit(False)).alias("in_catalogue"))
