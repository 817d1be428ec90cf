"""Lineage cuts for iterative jobs.

Iterative miners and clusterers write each level to the shared checkpoint folder
that the cluster names in ``spark.checkpoint.dir``; a lost executor then only
recomputes from the last written level.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's checkpoint folder, taken from ``spark.checkpoint.dir`` when not yet set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of its own, below the shared checkpoint folder, for tables that a job writes."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored_files(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path``."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` below the checkpoint folder as compressed columns and return a DataFrame reading them.

    For tables with a row for each line, order or customer, which take several times the room with :func:`cut`.  Unlike there, the
    rows' partitioning is not kept.
    """
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(df: DataFrame) -> None:
    """Delete the files behind ``df``, which :func:`cut` returned and no later step reads."""
    plan = df._jdf.queryExecution().analyzed()
    written = plan.rdd().getCheckpointFile()
    if written.isDefined():
        delete_folder(df.sparkSession, written.get())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete the folder at ``path``, which the caller made in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
