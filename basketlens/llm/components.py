"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import cut, release


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node that an edge links to another; a component's name is its smallest node.

    Alternates two star contractions: each node hands its larger neighbours, then its smaller ones, to the
    smallest node that it knows, until every node points at its component's smallest.  The passes grow with the
    logarithm of the longest chain.  Each pass reads edges from the shared checkpoint folder and replaces
    them, so a lost executor repeats one pass.  Loops, repeated edges and edges with a null end add nothing.
    """
    known = edges.filter(F.col(a) != F.col(b))
    known = cut(known.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while (now := _state(known)) != state:
        state = now
        star = cut(_small_star(_large_star(known)))
        release(known)
        known = star
    own = known.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return known.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(own)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
