"""Rules by customer segment: statistics, insight labels, top rules and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import item_label
from ..functions.ordering import global_rank, top_per_group


def segment_rule_stats(rules: DataFrame) -> DataFrame:
    """Per segment: rule count, mean confidence and mean lift, ranked strongest first."""
    stats = rules.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rules"), F.avg("confidence").alias("mean_confidence"), F.avg("lift").alias("mean_lift")
    )
    ranked = global_rank(stats, [("mean_lift", False), ("mean_confidence", False), ("segment", True)])
    return ranked.select("rank", "segment", "rules", "mean_confidence", "mean_lift")


def segment_insight(rules: DataFrame) -> DataFrame:
    """Label segments with fewer rules than the median segment as sparse."""
    counts = rules.groupBy("segment").agg(F.count(F.lit(1)).alias("rules"))
    med = counts.agg(F.median("rules").alias("median_rules"))
    return counts.crossJoin(F.broadcast(med)).select(
        "segment", "rules", F.col("median_rules").cast("double").alias("median_rules"),
        F.when(F.col("rules") < F.col("median_rules"), "Sparse behavior / diverse baskets")
        .otherwise("Strong co-purchase structure").alias("insight"),
    )


def top_rules_by_segment(rules: DataFrame, n: int = 5) -> DataFrame:
    labelled = rules.withColumns({"antecedents_str": item_label("antecedents"), "consequents_str": item_label("consequents")})
    order = [
        F.col("lift").desc_nulls_last(), F.col("confidence").desc_nulls_last(), F.col("antecedents_str").asc(),
        F.col("consequents_str").asc(), F.col("support").desc_nulls_last(),
    ]
    return top_per_group(labelled, ["segment"], order, n).select(
        "segment", "rank", "antecedents_str", "consequents_str", "support", "confidence", "lift"
    )


def segment_overlap(rules: DataFrame) -> DataFrame:
    """Shared (antecedent, consequent) signatures for each unordered pair of segments.

    The shared count of a pair is found from each signature's own segment list, so
    the work per signature grows with the segments holding it, not with rule pairs.
    """
    sig = rules.select("segment", "antecedents", "consequents").distinct()
    holders = sig.groupBy("antecedents", "consequents").agg(F.array_sort(F.collect_set("segment")).alias("segs"))
    pairs = holders.filter(F.size("segs") >= 2).select(
        F.explode(F.expr(
            "flatten(transform(segs, (a, i) -> transform(slice(segs, i + 2, size(segs)), b -> named_struct('a', a, 'b', b))))"
        )).alias("p")
    ).groupBy(F.col("p.a").alias("segment_a"), F.col("p.b").alias("segment_b")).agg(F.count(F.lit(1)).alias("shared_rules"))
    segs = rules.select("segment").distinct()
    all_pairs = segs.alias("x").join(segs.alias("y"), F.col("x.segment") < F.col("y.segment")).select(
        F.col("x.segment").alias("segment_a"), F.col("y.segment").alias("segment_b")
    )
    return all_pairs.join(pairs, ["segment_a", "segment_b"], "left").select(
        "segment_a", "segment_b", F.coalesce(F.col("shared_rules"), F.lit(0)).cast("long").alias("shared_rules")
    )


def compare_segment_rules(mined: DataFrame, stored: DataFrame) -> DataFrame:
    """Every rule (segment, antecedents, consequents) of either side, with the metrics that each side gives it.

    A rule stored several times shows its row with the highest support, then confidence, then lift.
    """
    keys, values = ["segment", "antecedents", "consequents"], ["support", "confidence", "lift"]
    own = mined.select(*keys, F.lit(True).alias("in_mined"), *[F.col(v).alias(f"mined_{v}") for v in values])
    best = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("stored_rows"), F.max(F.struct(*values)).alias("best"))
    return own.join(best, keys, "full").select(
        *keys, F.coalesce("in_mined", F.lit(False)).alias("in_mined"), F.col("stored_rows").isNotNull().alias("in_stored"),
        *[f"mined_{v}" for v in values], F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        *[F.col(f"best.{v}").alias(f"stored_{v}") for v in values],
    )
