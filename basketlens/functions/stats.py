"""Summary statistics and equal-width binning as aggregate expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import col
from .lineage import cut, release
from .ordering import running_total

DESCRIBE_FIELDS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Quantiles of each column's non-null values, linearly interpolated at position (n - 1)q.

    They come from the counts of distinct values and a distributed running total, so that no task holds all
    values of a column, as ``F.percentile`` does.  A column without values gives None.
    """
    pairs = [F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)]
    values = df.select(F.explode(F.array(*pairs)).alias("x")).select("x.c", "x.v").filter("v IS NOT NULL")
    counts = cut(values.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")))
    sizes = dict(counts.groupBy("c").agg(F.sum("n")).collect())
    places, before = [], 0
    for i in sorted(sizes):
        for q in probs:
            at = (sizes[i] - 1) * q
            places.append((i, at - math.floor(at), before + math.floor(at), before + math.ceil(at)))
        before += sizes[i]
    out: dict[str, list[float | None]] = {c: [] if i in sizes else [None] * len(probs) for i, c in enumerate(columns)}
    if places:
        upto = running_total(counts, [("c", True), ("v", True)], "upto", weight="n")
        at = lambda i, place: F.min(F.when((F.col("c") == i) & (F.col("upto") > place), F.col("v")))
        found = upto.agg(*[at(i, p).alias(f"p{k}_{side}") for k, (i, _, *ends) in enumerate(places) for side, p in enumerate(ends)]).first()
        for k, (i, part, *_) in enumerate(places):
            low, high = found[2 * k], found[2 * k + 1]
            out[columns[i]].append(low if low == high else (1 - part) * low + part * high)
    release(counts)
    return out


def describe_exprs(c: str | Column, count_name: str = "count", quartiles: Sequence[float | None] | None = None) -> list[Column]:
    """Count, mean, sample std, min, linearly interpolated quartiles and max of non-null values.

    ``F.percentile`` interpolates at position (n - 1)q, unlike ``df.summary()``.
    Its partial aggregate is a value -> frequency map, small for integer sizes.  For columns with many
    distinct values pass the ``quartiles`` that :func:`exact_quantiles` found.
    """
    x = col(c).cast("double")
    at = [F.lit(q).cast("double") for q in quartiles] if quartiles else [F.percentile(x, q) for q in (0.25, 0.5, 0.75)]
    return [
        F.count(x).alias(count_name),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        *[q.alias(name) for q, name in zip(at, ("p25", "p50", "p75"))],
        F.max(x).alias("max"),
    ]


def describe(df: DataFrame, c: str, count_name: str = "count") -> DataFrame:
    """One-row describe of column ``c``."""
    return df.agg(*describe_exprs(c, count_name))


def equal_width_histogram(df: DataFrame, c: str, bins: int, count_name: str = "count") -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the last bin is closed.

    Every bin appears, empty ones with 0.  A constant column puts every row in bin 1
    and gives all bins the edges lo = hi = that value.
    """
    x = F.col(c).cast("double")
    spark = df.sparkSession
    bounds = df.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = (
        df.select(x.alias("_x"))
        .filter(F.col("_x").isNotNull())
        .crossJoin(F.broadcast(bounds))
        .withColumn(
            "bin",
            F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
                F.least(F.floor((F.col("_x") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
            ),
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    frame = (
        spark.range(1, bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .crossJoin(F.broadcast(bounds))
        .withColumn("lo", F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width))
        .withColumn("hi", F.when(F.col("_hi") == F.col("_lo"), F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width))
    )
    return (
        frame.join(binned, "bin", "left")
        .select("bin", "lo", "hi", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))
        .orderBy("bin")
    )


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of x over [lo, hi], the maximum in the last bin, a constant range in bin 1."""
    width = (hi - lo) / bins
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((x - lo) / width).cast("int") + 1, F.lit(bins)))
