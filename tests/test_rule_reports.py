"""Stored-rule jobs against their reference SQL, on sf0.01 and on the dirty copy."""

from __future__ import annotations

import os

import pytest

from basketlens.plans import rule_reports as jobs
from basketlens.plans import rule_reports_sql as sql

from .oracle import check, duck

CASES = [
    ("import_rule_exports", sql.IMPORT_RULE_EXPORTS),
    ("import_segment_rules", sql.IMPORT_SEGMENT_RULES),
    ("top_rules", sql.TOP_RULES),
    ("rules_summary", sql.RULES_SUMMARY),
    ("rule_metric_stats", sql.RULE_METRIC_STATS),
    ("top_rule_sides", sql.TOP_RULE_SIDES),
    ("item_participation", sql.ITEM_PARTICIPATION),
    ("high_impact_rules", sql.HIGH_IMPACT_RULES),
    ("high_impact_quantile", sql.HIGH_IMPACT_QUANTILE),
    ("rule_strength", sql.RULE_STRENGTH),
    ("rule_scores", sql.RULE_SCORES),
    ("top_rules_per_antecedent", sql.TOP_RULES_PER_ANTECEDENT),
    ("quality_index", sql.QUALITY_INDEX),
    ("consensus_rank", sql.CONSENSUS_RANK),
    ("pareto_rules", sql.PARETO_RULES),
    ("redundant_rules", sql.REDUNDANT_RULES),
    ("rule_density", sql.RULE_DENSITY),
    ("metric_correlation", sql.METRIC_CORRELATION),
    ("confidence_sensitivity", sql.CONFIDENCE_SENSITIVITY),
    ("quality_by_length", sql.QUALITY_BY_LENGTH),
    ("quality_by_support_bin", sql.QUALITY_BY_SUPPORT_BIN),
    ("sweet_spot", sql.SWEET_SPOT),
    ("explain_rules", sql.EXPLAIN_RULES),
    ("segment_rule_stats", sql.SEGMENT_RULE_STATS),
    ("segment_insight", sql.SEGMENT_INSIGHT),
    ("top_rules_by_segment", sql.TOP_RULES_BY_SEGMENT),
    ("segment_overlap", sql.SEGMENT_OVERLAP),
    ("rule_lookup", sql.RULE_LOOKUP),
    ("revenue_impact", sql.REVENUE_IMPACT),
    ("promotion_roi", sql.PROMOTION_ROI),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, sf, name, query):
    base = os.path.join(data_root, sf)
    n = check(getattr(jobs, name)(spark, base), duck(base), query)
    assert n > 0
