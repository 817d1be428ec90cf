"""Jobs over stored rule exports: import, analytics, segment comparisons, scenarios.

With ``results_dir``, a job reads the rule table that :func:`write_rule_table` stored there and parses no exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import rule_analytics as RA
from ..operators import scenarios as V
from ..operators import segment_rules as G
from ..sources import rule_text
from ..sources.sinks import save_dataframe
from ..sources.tables import Tables, read_stored


def _rules(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    if results_dir:
        return read_stored(spark, results_dir, "rules")
    return rule_text.import_rules(Tables(spark, base_dir).rule_exports)


def _segment_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return rule_text.import_segment_rules(Tables(spark, base_dir).segment_rule_exports)


def import_rule_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed rule table that the rule analytics read."""
    return _rules(spark, base_dir)


def write_rule_table(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Parse the stored rule exports and write the rule table (Parquet)."""
    rules = _rules(spark, base_dir)
    save_dataframe(rules, f"{out_dir}/rules")
    return rules


def import_segment_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _segment_rules(spark, base_dir)


def top_rules(spark: SparkSession, base_dir: str, preset: str = "revenue", results_dir: str | None = None) -> DataFrame:
    return RA.top_rules(_rules(spark, base_dir, results_dir), preset)


def rules_summary(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.rules_summary(_rules(spark, base_dir, results_dir))


def rule_metric_stats(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.rule_metric_stats(_rules(spark, base_dir, results_dir))


def top_rule_sides(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.top_rule_sides(_rules(spark, base_dir, results_dir))


def item_participation(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.item_participation(_rules(spark, base_dir, results_dir))


def high_impact_rules(spark: SparkSession, base_dir: str, min_confidence: float = 0.6, min_lift: float = 2.0, results_dir: str | None = None) -> DataFrame:
    return RA.high_impact(_rules(spark, base_dir, results_dir), min_confidence, min_lift)


def high_impact_quantile(spark: SparkSession, base_dir: str, q: float = 0.90, results_dir: str | None = None) -> DataFrame:
    return RA.high_impact_quantile(_rules(spark, base_dir, results_dir), q)


def rule_strength(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.rule_strength(_rules(spark, base_dir, results_dir))


def rule_scores(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.rule_scores(_rules(spark, base_dir, results_dir))


def top_rules_per_antecedent(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.top_rules_per_antecedent(_rules(spark, base_dir, results_dir))


def quality_index(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.quality_index(_rules(spark, base_dir, results_dir))


def consensus_rank(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.consensus_rank(_rules(spark, base_dir, results_dir).persist())


def pareto_rules(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.pareto_rules(_rules(spark, base_dir, results_dir))


def redundant_rules(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.redundant_rules(_rules(spark, base_dir, results_dir))


def redundancy_counts(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    """Flagged and unflagged counts of the redundancy test."""
    return RA.redundancy_counts(RA.with_redundancy(_rules(spark, base_dir, results_dir)))


def rule_density(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.rule_density(_rules(spark, base_dir, results_dir))


def metric_correlation(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.metric_correlation(_rules(spark, base_dir, results_dir))


def confidence_sensitivity(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.confidence_sensitivity(_rules(spark, base_dir, results_dir))


def quality_by_length(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.quality_by_length(_rules(spark, base_dir, results_dir))


def quality_by_support_bin(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.quality_by_support_bin(_rules(spark, base_dir, results_dir))


def sweet_spot(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.sweet_spot(_rules(spark, base_dir, results_dir))


def explain_rules(spark: SparkSession, base_dir: str, template: str = "default", results_dir: str | None = None) -> DataFrame:
    return RA.explain_rules(_rules(spark, base_dir, results_dir), template)


def rule_quality_report(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    return RA.rule_quality_report(_rules(spark, base_dir, results_dir).persist())


def segment_rule_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.segment_rule_stats(_segment_rules(spark, base_dir))


def segment_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.segment_insight(_segment_rules(spark, base_dir))


def top_rules_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.top_rules_by_segment(_segment_rules(spark, base_dir))


def segment_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.segment_overlap(_segment_rules(spark, base_dir))


def _business(spark: SparkSession, base_dir: str) -> DataFrame:
    return RA.business_rules(_rules(spark, base_dir))


def rule_lookup(spark: SparkSession, base_dir: str, antecedent: str | None = None, consequent: str | None = None) -> DataFrame:
    return V.rule_lookup(_business(spark, base_dir), antecedent, consequent)


def revenue_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.revenue_impact(_business(spark, base_dir), Tables(spark, base_dir).scenarios)


def promotion_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.promotion_roi(_business(spark, base_dir), Tables(spark, base_dir).scenarios)
