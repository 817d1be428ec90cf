"""Which stored item sets lie wholly within a cart, a basket or another set.

The stored sets form a tree: each is a path of its items, the rarest first.  A holder (a cart, say) walks the tree once,
level by level, and only along its own items.  An item that is in very many sets comes late in their paths, so a holder meets
it only below the rarer items that it also has, and never all sets with that item.  The work follows the paths that exist,
not the number of subsets that a large holder could have.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import cut, release


def _paths(rows: DataFrame, key: str, items: str, order: DataFrame) -> DataFrame:
    """``(key, path)``: the items that any stored set has, in the common order.  Rows without one are left out."""
    found = rows.select(key, F.explode(F.array_distinct(items)).alias("item")).join(order, "item")
    path = F.array_sort(F.collect_list(F.struct("sets", "item")))
    return found.groupBy(key).agg(path.alias("path")).select(key, F.col("path.item").alias("path"))


def contained_sets(holders: DataFrame, key: str, items: str, sets: DataFrame) -> DataFrame:
    """``(key, contained)``: every set of ``sets`` within the holder's ``items``, itself included if it is one.

    ``sets`` has one array column of distinct items, and ``contained`` holds it as it is there.  Empty sets are not reported.
    ``key`` must tell the holders apart.
    """
    own = sets.columns[0]
    stored = sets.select(F.col(own).alias("contained")).distinct()
    order = cut(stored.select(F.explode("contained").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("sets")))
    ends = cut(_paths(stored, "contained", "contained", order))
    steps = ends.select("path", F.explode(F.sequence(F.lit(1), F.size("path"))).alias("depth"))
    steps = cut(steps.select("depth", F.expr("slice(path, 1, depth - 1)").alias("node"), F.expr("path[depth - 1]").alias("item")).distinct())
    walkers = _paths(holders, key, items, order).select(key, F.array().cast("array<string>").alias("node"), F.col("path").alias("rest"))
    levels, depth = [], 1
    while True:
        ahead = walkers.select(key, "node", "rest", F.posexplode("rest").alias("at", "item"))
        taken = ahead.join(steps.filter(F.col("depth") == depth).drop("depth"), ["node", "item"])
        walkers = cut(taken.select(key, F.concat("node", F.array("item")).alias("node"), F.expr("slice(rest, at + 2, size(rest))").alias("rest")))
        levels.append(walkers)
        if walkers.isEmpty():
            break
        depth += 1
    reached = reduce(DataFrame.unionByName, [level.select(key, F.col("node").alias("path")) for level in levels])
    found = cut(reached.join(ends, "path").select(key, "contained"))
    for written in [order, ends, steps, *levels]:
        release(written)
    return found
