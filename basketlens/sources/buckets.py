"""Stored tables in buckets of a key, so that jobs which group or join by that key need no shuffle.

Tables with equal keys and numbers of buckets meet bucket by bucket.  The layout is stored beside the data, and any session can
read it: the table is entered in the session's catalogue when it is read.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

#: Enough for some 10 GB; give more for larger tables, as one task reads a whole bucket.
BUCKETS = 64


def _name(path: str) -> str:
    return f"bucketed_{hashlib.md5(path.encode()).hexdigest()}"


def save_bucketed(df: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    """Overwrite ``path`` with ``df`` in ``buckets`` of ``key``, one sorted file each."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_name(path)}")  # forgets an older layout, and leaves the files
    dealt = df.repartition(buckets, key)
    dealt.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).format("parquet").option("path", path).saveAsTable(_name(path))
    spark.createDataFrame([(key, buckets)], "key string, buckets int").write.mode("overwrite").parquet(f"{path}_layout")


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`save_bucketed` stored at ``path``, with its buckets."""
    layout = spark.read.parquet(f"{path}_layout").first()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"DROP TABLE IF EXISTS {_name(path)}")
    place = path if re.match(r"[a-zA-Z][\w+.-]*:/", path) else os.path.abspath(path)
    spark.sql(
        f"CREATE TABLE {_name(path)} ({columns}) USING parquet CLUSTERED BY (`{layout.key}`) SORTED BY (`{layout.key}`) "
        f"INTO {layout.buckets} BUCKETS LOCATION '{place}'"
    )
    return spark.table(_name(path))
