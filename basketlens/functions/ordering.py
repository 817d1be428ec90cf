"""Global ranks and running totals that do not funnel all rows into one task.

A window without ``partitionBy`` sorts the whole input in a single task.  Here the
rows are first split into ordered buckets by boundary tuples sampled from the
data (collected once, so every row gets the same bucket on any re-run); each
bucket is ranked by its own window, and an offset per bucket, from a table with
one row per bucket, turns local positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import col

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 256


def _null_default(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return ""
    if isinstance(dtype, T.BooleanType):
        return False
    return 0


def _sort_columns(df: DataFrame, order: Sequence[tuple[str, bool]]) -> list[tuple[str, Column]]:
    """Rewrite (column, ascending) keys, NULLs last, as NULL-free ascending keys."""
    out: list[tuple[str, Column]] = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for i, (name, ascending) in enumerate(order):
        dtype = types[name]
        c = F.col(name)
        if isinstance(dtype, T.BooleanType):
            c = c.cast("int")
            dtype = T.IntegerType()
        out.append((f"_k{i}n", F.when(c.isNull(), 1).otherwise(0)))
        value = F.coalesce(c, F.lit(_null_default(dtype)))
        if not ascending:
            if isinstance(dtype, T.StringType):
                raise ValueError(f"descending order on text column {name!r} is not supported")
            value = -value.cast("double")
        out.append((f"_k{i}v", value))
    return out


def _greater_than(keys: Sequence[str], bound: Sequence) -> Column:
    """Lexicographic keys > bound, for NULL-free keys."""
    expr = F.lit(False)
    for name, value in reversed(list(zip(keys, bound))):
        c, v = F.col(name), F.lit(value)
        expr = (c > v) | ((c == v) & expr)
    return expr


def running_total(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    out: str,
    weight: str | Column | None = None,
    agg: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``out``: the sum (or, with ``agg="max"``, the maximum) of ``weight``
    (1 by default) over all rows up to and including this one in ``order`` (list of
    (column, ascending), NULLs last); with ``inclusive=False``, over the rows before it.

    With a total order and unit weight this is the 1-based row number.
    """
    fn = {"sum": F.sum, "max": F.max}[agg]
    w = F.lit(1).cast("long") if weight is None else col(weight)
    keyed_cols = _sort_columns(df, order)
    keys = [k for k, _ in keyed_cols]
    keyed = df.withColumns({k: c for k, c in keyed_cols}).withColumn("_w", w)

    n = keyed.count()
    buckets = min(MAX_BUCKETS, max(1, -(-n // ROWS_PER_BUCKET)))
    if buckets == 1:
        keyed = keyed.withColumn("_b", F.lit(0))
    else:
        fraction = min(1.0, 50.0 * buckets / max(n, 1))
        sample = sorted(tuple(r) for r in keyed.select(*keys).sample(fraction=fraction, seed=17).collect())
        step = len(sample) / buckets
        bounds = [sample[int(step * i)] for i in range(1, buckets)] if sample else []
        bucket = F.lit(0)
        for b in bounds:
            bucket = bucket + _greater_than(keys, b).cast("int")
        keyed = keyed.withColumn("_b", bucket)

    end = Window.currentRow if inclusive else -1
    local = Window.partitionBy("_b").orderBy(*keys).rowsBetween(Window.unboundedPreceding, end)
    keyed = keyed.withColumn("_local", fn("_w").over(local))
    # One row per bucket: at most MAX_BUCKETS rows, so this small window is cheap.
    totals = keyed.groupBy("_b").agg(fn("_w").alias("_tot"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", fn("_tot").over(before))
    result = keyed.join(F.broadcast(offsets.select("_b", "_off")), "_b")
    if agg == "sum":
        value = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_off"), F.lit(0))
    else:
        value = F.greatest(F.col("_local"), F.col("_off"))
    return result.withColumn(out, value).drop("_b", "_w", "_local", "_off", *keys)


def global_rank(df: DataFrame, order: Sequence[tuple[str, bool]], out: str = "rank") -> DataFrame:
    """Row number 1..n over the whole DataFrame in ``order``; give a total order."""
    return running_total(df, order, out).withColumn(out, F.col(out).cast("int"))


def value_ranks(df: DataFrame, value: str, out: str, descending: bool = True) -> DataFrame:
    """One row per distinct ``value``: its average position when all rows of ``df`` are
    sorted by it (descending by default), so equal values share 1, 2.5, 2.5, 4.
    NULL values rank after all others.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = running_total(counts, [(value, not descending)], "_upto", weight="_ties")
    return ranked.select(value, ((F.col("_upto") - F.col("_ties")) + (F.col("_ties") + 1) / 2.0).alias(out))


def average_rank(df: DataFrame, value: str, out: str, descending: bool = True) -> DataFrame:
    """Add ``out``: the average rank of each row's ``value`` (see :func:`value_ranks`)."""
    ranks = value_ranks(df, value, out, descending).withColumnRenamed(value, "_value")
    return df.join(ranks, df[value].eqNullSafe(ranks["_value"]), "left").drop("_value")


def top_n(df: DataFrame, order: Sequence[Column], n: int, out: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n (a distributed top-k)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, ranked 1..k within the group.

    Spark plans this as a per-partition group limit before the shuffle, so a hot
    group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("int")).filter(F.col(out) <= k)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, bool]], out: str = "rank") -> DataFrame:
    """Row number 1..n within each group in ``order`` (a total order per group), without
    sorting a whole group in one task: a global running count over (group, order)
    minus the rows of the groups before.
    """
    pos = running_total(df, [(g, True) for g in group] + list(order), "_pos")
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
    starts = running_total(sizes, [(g, True) for g in group], "_start", weight="_size", inclusive=False)
    starts = starts.select(*[F.col(g).alias(f"_g_{g}") for g in group], "_start")
    cond = None
    for g in group:
        c = pos[g].eqNullSafe(starts[f"_g_{g}"])
        cond = c if cond is None else cond & c
    joined = pos.join(starts, cond, "left")
    return joined.withColumn(out, (F.col("_pos") - F.coalesce(F.col("_start"), F.lit(0))).cast("int")).drop(
        "_pos", "_start", *[f"_g_{g}" for g in group]
    )
