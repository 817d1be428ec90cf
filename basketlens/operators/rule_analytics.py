"""Analytics over a rule table (parsed exports or freshly mined rules).

Input columns: ``antecedents``/``consequents`` (sorted arrays), their labels and
lengths, and the metrics.  Whole-table statistics are single aggregates joined
back as one-row broadcasts; ranks over all rules use the bucketed running totals
of :mod:`basketlens.functions.ordering`; set comparisons (redundancy) look up the
stored rules within a larger one in a tree of item sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import similar_names
from ..functions.ordering import running_total, top_n, top_per_group, value_ranks
from ..functions.stats import describe_exprs, equal_width_bin, exact_quantiles
from .contained_sets import contained_sets

LABELS = ["antecedents_str", "consequents_str"]

TOP_PRESETS: dict[str, tuple[int, list[str]]] = {
    "revenue": (20, ["expected_revenue"]),
    "lift": (10, ["lift", "confidence", "support"]),
    "confidence": (50, ["confidence", "lift", "support"]),
    "lift_conf": (15, ["lift", "confidence"]),
    "conf_lift": (10, ["confidence", "lift"]),
}


def business_rules(rules: DataFrame) -> DataFrame:
    """One-to-one rules whose two names are not similar."""
    one = rules.filter((F.col("antecedent_len") == 1) & (F.col("consequent_len") == 1))
    return one.filter(~similar_names(F.element_at("antecedents", 1), F.element_at("consequents", 1)))


def top_rules(rules: DataFrame, preset: str = "revenue", n: int | None = None) -> DataFrame:
    """Top-N rules under an ordering preset, ranked 1..n."""
    default_n, cols = TOP_PRESETS[preset]
    order = [F.col(c).desc_nulls_last() for c in cols]
    order += [F.col(c).desc_nulls_last() for c in ("support", "confidence", "lift")]
    order += [F.col(c).asc() for c in LABELS]
    return top_n(rules, order, n or default_n).select(
        "rank", *LABELS, "support", "confidence", "lift", "expected_revenue"
    )


def rules_summary(rules: DataFrame) -> DataFrame:
    return rules.agg(
        F.count(F.lit(1)).alias("rules"),
        F.when(F.count(F.lit(1)) > 0, F.count_distinct("antecedents")).alias("distinct_antecedents"),
        F.when(F.count(F.lit(1)) > 0, F.count_distinct("consequents")).alias("distinct_consequents"),
        F.avg("support").alias("mean_support"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg("lift").alias("mean_lift"),
        F.max("lift").alias("max_lift"),
        (F.avg("lift") - 1).alias("lift_gain"),
    )


def rule_metric_stats(rules: DataFrame, metrics=("support", "confidence", "lift", "antecedent_len", "consequent_len")) -> DataFrame:
    quartiles = exact_quantiles(rules, metrics, (0.25, 0.5, 0.75))
    one = rules.agg(*[F.struct(*describe_exprs(m, "count", quartiles[m])).alias(m) for m in metrics])
    return one.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}.*")) for m in metrics])).alias("s")
    ).select("s.*").withColumn("count", F.col("count").cast("long"))


def top_rule_sides(rules: DataFrame, n: int = 10) -> DataFrame:
    sides = []
    for side, arr, label in (("antecedent", "antecedents", "antecedents_str"), ("consequent", "consequents", "consequents_str")):
        sides.append(
            rules.groupBy(arr, label).agg(F.count(F.lit(1)).alias("rules"))
            .select(F.lit(side).alias("side"), F.col(label).alias("label"), "rules")
        )
    both = sides[0].unionByName(sides[1])
    return top_per_group(both, ["side"], [F.col("rules").desc(), F.col("label").asc()], n).select("side", "rank", "label", "rules")


def item_participation(rules: DataFrame, n_side: int = 15, n_both: int = 20) -> DataFrame:
    ant = rules.select(F.explode("antecedents").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("a"))
    con = rules.select(F.explode("consequents").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("c"))
    counts = ant.join(con, "item", "full").select(
        "item", F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("c", F.lit(0)).alias("c")
    )
    long = counts.select(
        "item",
        F.explode(F.array(
            F.struct(F.lit("antecedent").alias("side"), F.col("a").alias("rules")),
            F.struct(F.lit("consequent").alias("side"), F.col("c").alias("rules")),
            F.struct(F.lit("both").alias("side"), (F.col("a") + F.col("c")).alias("rules")),
        )).alias("s"),
    ).select("item", "s.side", F.col("s.rules").cast("long").alias("rules")).filter(F.col("rules") > 0)
    ranked = top_per_group(long, ["side"], [F.col("rules").desc(), F.col("item").asc()], max(n_side, n_both))
    keep = F.when(F.col("side") == "both", F.col("rank") <= n_both).otherwise(F.col("rank") <= n_side)
    return ranked.filter(keep).select("side", "rank", "item", "rules")


def high_impact(rules: DataFrame, min_confidence: float = 0.6, min_lift: float = 2.0) -> DataFrame:
    cond = (F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift)
    return rules.filter(F.coalesce(cond, F.lit(False))).select(*LABELS, "support", "confidence", "lift")


def high_impact_quantile(rules: DataFrame, q: float = 0.90) -> DataFrame:
    cuts = exact_quantiles(rules, ["confidence", "lift"], [q])
    out = rules.withColumns({f"{c}_cut": F.lit(cuts[m][0]).cast("double") for c, m in (("conf", "confidence"), ("lift", "lift"))})
    return out.filter((F.col("confidence") >= F.col("conf_cut")) & (F.col("lift") >= F.col("lift_cut"))).select(
        *LABELS, "support", "confidence", "lift", "conf_cut", "lift_cut"
    )


def strength_class(confidence: Column, lift: Column) -> Column:
    """First match on (confidence, lift): (0.7, 1.8) Very Strong, (0.5, 1.4) Strong,
    (0.3, 1.2) Moderate, else Weak (NULL metrics included)."""
    def at(c, l):
        return F.coalesce((confidence >= c) & (lift >= l), F.lit(False))

    return (
        F.when(at(0.7, 1.8), "Very Strong").when(at(0.5, 1.4), "Strong").when(at(0.3, 1.2), "Moderate").otherwise("Weak")
    )


def rule_strength(rules: DataFrame) -> DataFrame:
    classed = rules.withColumn("strength", strength_class(F.col("confidence"), F.col("lift")))
    counts = classed.groupBy("strength").agg(F.count(F.lit(1)).alias("class_rules"))
    # At most four classes.
    return classed.join(F.broadcast(counts), "strength").select(*LABELS, "confidence", "lift", "strength", "class_rules")


def with_scores(rules: DataFrame) -> DataFrame:
    """Add rule_length and the simple scores: strength, stability, explainability,
    novelty and actionability."""
    length = (F.col("antecedent_len") + F.col("consequent_len")).cast("int")
    return rules.withColumns({
        "rule_length": length,
        "rule_score": F.col("confidence") * F.col("lift"),
        "stability_score": F.col("confidence") * F.col("support"),
        "explainability": F.try_divide(F.lit(1.0), length.cast("double")),
        "novelty": F.col("lift") * (1 - F.col("support")),
        "actionability": F.try_divide(F.col("confidence"), length.cast("double")),
    })


def rule_scores(rules: DataFrame) -> DataFrame:
    return with_scores(rules).select(
        *LABELS, "support", "confidence", "lift", "rule_length", "rule_score", "stability_score",
        "explainability", "novelty", "actionability",
    )


def with_quality_index(rules: DataFrame) -> DataFrame:
    maxima = rules.agg(F.max("lift").alias("_ml"), F.max("support").alias("_ms"))
    return rules.crossJoin(F.broadcast(maxima)).withColumn(
        "quality_index",
        0.4 * F.col("confidence")
        + 0.4 * F.try_divide(F.col("lift"), F.col("_ml"))
        + 0.2 * F.try_divide(F.col("support"), F.col("_ms")),
    ).drop("_ml", "_ms")


def quality_index(rules: DataFrame) -> DataFrame:
    return with_quality_index(rules).select(*LABELS, "support", "confidence", "lift", "quality_index")


CONSENSUS_METRICS = ("confidence", "lift", "conviction", "jaccard", "kulczynski")


def with_consensus(rules: DataFrame) -> DataFrame:
    """Add consensus_score: the mean of the average descending ranks on five metrics.

    A rule's rank on one metric depends only on its value, so each metric becomes a
    small (value -> rank) table joined back on the value.
    """
    out = rules
    for m in CONSENSUS_METRICS:
        ranks = value_ranks(rules.select(m), m, f"_r_{m}").withColumnRenamed(m, "_value")
        out = out.join(ranks, out[m].eqNullSafe(ranks["_value"]), "left").drop("_value")
    score = sum(F.col(f"_r_{m}") for m in CONSENSUS_METRICS) / len(CONSENSUS_METRICS)
    return out.withColumn("consensus_score", score).drop(*[f"_r_{m}" for m in CONSENSUS_METRICS])


def consensus_rank(rules: DataFrame) -> DataFrame:
    return with_consensus(rules).select(*LABELS, *CONSENSUS_METRICS, "consensus_score")


def with_pareto(rules: DataFrame) -> DataFrame:
    """Add is_pareto: no other rule has confidence and lift both at least as high and
    one strictly higher.

    Per distinct confidence, the best lift; a point survives when it has that best
    lift and beats the running maximum lift over all strictly higher confidences.
    """
    best = rules.groupBy("confidence").agg(F.max("lift").alias("_best"))
    run = running_total(best, [("confidence", False)], "_higher", weight="_best", agg="max", inclusive=False)
    front = run.filter(F.col("_higher").isNull() | (F.col("_best") > F.col("_higher"))).select(
        "confidence", F.col("_best").alias("lift"), F.lit(True).alias("is_pareto")
    )
    return rules.join(front, ["confidence", "lift"], "left").withColumn(
        "is_pareto", F.coalesce(F.col("is_pareto"), F.lit(False))
    )


def pareto_rules(rules: DataFrame) -> DataFrame:
    return with_pareto(rules).filter("is_pareto").select(*LABELS, "support", "confidence", "lift")


def with_redundancy(rules: DataFrame) -> DataFrame:
    """Add is_redundant: another rule has the same consequent, a strictly larger
    antecedent that contains this one, and confidence at least as high.

    A rule's consequent joins its antecedent as one more item, so that a larger rule finds exactly the stored rules within it
    that have its consequent.
    """
    whole = F.concat("antecedents", F.array(F.concat(F.lit("\u0000"), F.to_json("consequents"))))
    keyed = rules.filter(F.size("antecedents") > 0).select(whole.alias("whole"), "confidence")
    best = keyed.groupBy("whole").agg(F.max("confidence").alias("_best"))
    within = contained_sets(best, "whole", "whole", best.select("whole")).filter(F.col("whole") != F.col("contained"))
    larger = within.join(best, "whole").groupBy("contained").agg(F.max("_best").alias("_best"))
    joined = rules.withColumn("contained", whole).join(larger, "contained", "left")
    return joined.withColumn(
        "is_redundant", F.coalesce(F.col("_best") >= F.col("confidence"), F.lit(False))
    ).drop("_best", "contained")


def redundant_rules(rules: DataFrame) -> DataFrame:
    return with_redundancy(rules).select(*LABELS, "confidence", "lift", "is_redundant")


def redundancy_counts(flagged: DataFrame) -> DataFrame:
    """Flagged and unflagged rule counts."""
    return flagged.agg(
        F.count_if(F.col("is_redundant")).alias("redundant"), F.count_if(~F.col("is_redundant")).alias("kept")
    )


def rule_density(rules: DataFrame, bins: int = 30) -> DataFrame:
    valid = rules.filter(F.col("support").isNotNull() & F.col("lift").isNotNull())
    bounds = valid.agg(
        F.min("support").alias("_slo"), F.max("support").alias("_shi"), F.min("lift").alias("_llo"), F.max("lift").alias("_lhi")
    )
    binned = valid.crossJoin(F.broadcast(bounds)).select(
        equal_width_bin(F.col("support"), F.col("_slo"), F.col("_shi"), bins).alias("support_bin"),
        equal_width_bin(F.col("lift"), F.col("_llo"), F.col("_lhi"), bins).alias("lift_bin"),
    )
    return binned.groupBy("support_bin", "lift_bin").agg(F.count(F.lit(1)).alias("rules"))


CORRELATED = ("support", "confidence", "lift", "leverage", "conviction", "jaccard")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c != float("inf")) & (c != float("-inf"))


def metric_correlation(rules: DataFrame) -> DataFrame:
    """Pearson correlation per metric pair over rules with both values finite (one pass)."""
    scored = rules.withColumn("rule_length", (F.col("antecedent_len") + F.col("consequent_len")).cast("double"))
    pairs = [(a, b) for i, a in enumerate(CORRELATED) for b in CORRELATED[i + 1:]] + [("rule_length", "confidence")]
    aggs = []
    for a, b in pairs:
        ok = _finite(F.col(a)) & _finite(F.col(b))
        x, y = F.when(ok, F.col(a)), F.when(ok, F.col(b))
        aggs.append(F.struct(
            F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.count(x).alias("n"),
            F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("correlation"),
        ).alias(f"{a}__{b}"))
    one = scored.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(f"{a}__{b}") for a, b in pairs])).alias("s")).select(
        "s.metric_a", "s.metric_b", F.col("s.n").cast("long").alias("n"),
        F.when(F.col("s.n") >= 2, F.col("s.correlation")).alias("correlation"),
    )


def confidence_sensitivity(rules: DataFrame, thresholds=(0.2, 0.3, 0.4, 0.5, 0.6)) -> DataFrame:
    aggs = [
        F.struct(
            F.lit(t).alias("threshold"),
            F.count_if(F.col("confidence") >= t).alias("rules"),
            F.avg(F.when(F.col("confidence") >= t, F.col("lift"))).alias("mean_lift"),
        ).alias(f"t{i}")
        for i, t in enumerate(thresholds)
    ]
    one = rules.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(f"t{i}") for i in range(len(thresholds))])).alias("s")).select(
        "s.threshold", F.col("s.rules").cast("long").alias("rules"), "s.mean_lift"
    )


def quality_by_length(rules: DataFrame) -> DataFrame:
    return (
        rules.withColumn("rule_length", (F.col("antecedent_len") + F.col("consequent_len")).cast("int"))
        .groupBy("rule_length")
        .agg(F.count(F.lit(1)).alias("rules"), F.avg("confidence").alias("mean_confidence"), F.avg("lift").alias("mean_lift"))
    )


def quality_by_support_bin(rules: DataFrame, q: int = 5) -> DataFrame:
    probs = [i / q for i in range(q + 1)]
    edges = F.array(*[F.lit(e).cast("double") for e in exact_quantiles(rules, ["support"], probs)["support"]])
    inner = [F.col("_e")[i] for i in range(1, q)]
    binned = rules.filter(F.col("support").isNotNull()).withColumn("_e", edges).withColumn(
        "bin", (F.lit(1) + sum(F.when(e < F.col("support"), 1).otherwise(0) for e in inner)).cast("int")
    )
    stats = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("rules"), F.avg("confidence").alias("mean_confidence"), F.avg("lift").alias("mean_lift"),
        F.first("_e").alias("_e"),
    )
    return stats.select(
        "bin", F.element_at("_e", F.col("bin")).alias("lo"), F.element_at("_e", F.col("bin") + 1).alias("hi"),
        "rules", "mean_confidence", "mean_lift",
    )


def sweet_spot(rules: DataFrame, n: int = 10) -> DataFrame:
    scored = with_scores(rules)
    cuts = scored.agg(F.median("rule_length").alias("_med"), F.avg("confidence").alias("_mean"))
    kept = scored.crossJoin(F.broadcast(cuts)).filter(
        (F.col("rule_length") <= F.col("_med")) & (F.col("confidence") >= F.col("_mean"))
    )
    order = [F.col("actionability").desc_nulls_last(), F.col("confidence").desc_nulls_last(), *[F.col(c).asc() for c in LABELS]]
    return top_n(kept, order, n).select("rank", *LABELS, "confidence", "rule_length", "actionability")


def explain_rules(rules: DataFrame, template: str = "default") -> DataFrame:
    conf = F.format_string("%.2f", F.round("confidence", 2))
    lift = F.format_string("%.2f", F.round("lift", 2))
    if template == "lift_first":
        text = F.concat(
            F.lit("When customers buy "), F.col("antecedents_str"), F.lit(", they are "), lift,
            F.lit("× more likely to buy "), F.col("consequents_str"), F.lit(" (confidence="), conf, F.lit(")."),
        )
    else:
        text = F.concat(
            F.lit("If a customer buys ["), F.col("antecedents_str"), F.lit("], they are likely to buy ["),
            F.col("consequents_str"), F.lit("] (confidence="), conf, F.lit(", lift="), lift, F.lit(")"),
        )
    return rules.select(*LABELS, "confidence", "lift", text.alias("explanation"))


def top_rules_per_antecedent(rules: DataFrame, k: int = 3) -> DataFrame:
    one = rules.filter((F.col("antecedent_len") == 1) & (F.col("consequent_len") == 1))
    order = [F.col("lift").desc_nulls_last(), F.col("confidence").desc_nulls_last(), F.col("consequents_str").asc(),
             F.col("support").desc_nulls_last()]
    return top_per_group(one, ["antecedents_str"], order, k).select(
        "antecedents_str", "rank", "consequents_str", "support", "confidence", "lift"
    )


def rule_quality_report(rules: DataFrame) -> DataFrame:
    """One scored row per rule: strength, scores, quality index, consensus score and
    the Pareto and redundancy flags, each computed over the whole rule set."""
    out = with_scores(rules).withColumn("strength", strength_class(F.col("confidence"), F.col("lift")))
    out = with_redundancy(with_pareto(with_consensus(with_quality_index(out))))
    return out.select(
        *LABELS, "support", "confidence", "lift", "strength", "rule_score", "actionability", "quality_index",
        "consensus_score", "is_pareto", "is_redundant",
    )
