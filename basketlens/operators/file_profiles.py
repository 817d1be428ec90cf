"""Table profiles that grow with the files of a table: each file is summed up once, and the summaries are merged.

A summary holds counts, moments and a quantile sketch for each column of a file.  Merging them gives the same counts, means and
deviations as a profile of all rows, and quantiles whose rank is off by about 0.3% at most in 99 of 100 cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .explore import TYPE_NAMES

#: Size of a sketch: larger ones are more exact.
K = 1000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarise_files(df: DataFrame, table_name: str, k: int = K) -> DataFrame:
    """One row for each file and column of ``df``, which reads stored files.  Columns that are not numbers have counts only."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for name, kind in types.items():
        number = isinstance(kind, T.NumericType)
        x = F.col(f"`{name}`").cast("double") if number else F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(TYPE_NAMES.get(type(kind), kind.simpleString())).alias("data_type"),
            F.count(F.lit(1)).alias("rows"), F.count(F.col(f"`{name}`")).alias("non_null"),
            F.avg(x).alias("mean"), F.var_pop(x).alias("variance"), F.min(x).alias("min"), F.max(x).alias("max"),
            (F.kll_sketch_agg_double(x, k) if number else F.lit(None).cast("binary")).alias("sketch"),
        ))
    files = df.select("*", F.col("_metadata.file_path").alias("_file")).groupBy("_file").agg(F.array(*rows).alias("_columns"))
    return files.select(F.lit(table_name).alias("table_name"), F.col("_file").alias("file"), F.inline("_columns"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """The profile of each table and column over all files whose summaries are given."""
    n = F.col("non_null")
    merged = summaries.groupBy("table_name", "column_name", "data_type").agg(
        F.sum("rows").alias("rows"), F.sum(n).alias("non_null"), (F.sum(n * F.col("mean")) / F.sum(F.when(F.col("mean").isNotNull(), n))).alias("mean"),
        F.collect_list(F.struct(n, "mean", "variance")).alias("parts"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double(F.when(F.col("mean").isNotNull(), F.col("sketch"))).alias("sketch"),
    )
    # Deviations within each file and between the files' means; sums of squares of large ids would lose digits.
    squares = F.aggregate(
        F.filter("parts", lambda p: p["mean"].isNotNull()), F.lit(0.0),
        lambda total, p: total + p["non_null"] * (p["variance"] + (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean"))),
    )
    known = F.col("mean").isNotNull()
    quantiles = [F.when(known, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.select(
        "table_name", "column_name", "data_type", "rows", "non_null", "mean",
        F.when(known & (F.col("non_null") > 1), F.sqrt(squares / (F.col("non_null") - 1))).alias("std"), "min", *quantiles, "max",
    )
