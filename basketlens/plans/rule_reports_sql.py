"""Reference SQL (DuckDB dialect) stating what the stored-rule jobs return.

Pareto and redundancy are written here by their quadratic definitions, as a
check on the scalable forms used by the jobs.
"""


def _parse(c: str) -> str:
    return f"""list_sort(list_distinct(list_transform(regexp_extract_all({c}, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2])))"""


_METRICS = (
    "antecedent_support, consequent_support, support, confidence, lift, leverage, conviction, jaccard, "
    "kulczynski, rule_utility, expected_revenue"
)

RULES = f"""rules AS (
  SELECT antecedents, consequents, array_to_string(antecedents, ', ') AS antecedents_str,
    array_to_string(consequents, ', ') AS consequents_str, len(antecedents)::INT AS antecedent_len,
    len(consequents)::INT AS consequent_len, {_METRICS}
  FROM (SELECT DISTINCT {_parse('antecedents')} AS antecedents, {_parse('consequents')} AS consequents, {_METRICS}
        FROM rule_exports))"""

SEGMENT_RULES = f"""seg AS (
  SELECT DISTINCT regexp_extract(file_name, 'rules_segment_(.*)\\.csv', 1) AS segment,
    {_parse('antecedents')} AS antecedents, {_parse('consequents')} AS consequents, support, confidence, lift
  FROM segment_rule_exports)"""

BUSINESS = """business AS (
  SELECT * FROM rules WHERE antecedent_len = 1 AND consequent_len = 1
    AND NOT (contains(lower(antecedents_str), lower(consequents_str)) OR contains(lower(consequents_str), lower(antecedents_str))))"""

IMPORT_RULE_EXPORTS = f"WITH {RULES} SELECT * FROM rules"

IMPORT_SEGMENT_RULES = f"WITH {SEGMENT_RULES} SELECT * FROM seg"

TOP_RULES = f"""WITH {RULES}
SELECT row_number() OVER (ORDER BY expected_revenue DESC NULLS LAST, support DESC, confidence DESC, lift DESC,
    antecedents_str, consequents_str)::INT AS rank,
  antecedents_str, consequents_str, support, confidence, lift, expected_revenue
FROM rules ORDER BY rank LIMIT 20"""

RULES_SUMMARY = f"""WITH {RULES}
SELECT count(*) AS rules, count(DISTINCT antecedents) AS distinct_antecedents,
  count(DISTINCT consequents) AS distinct_consequents, avg(support) AS mean_support,
  avg(confidence) AS mean_confidence, avg(lift) AS mean_lift, max(lift) AS max_lift, avg(lift) - 1 AS lift_gain
FROM rules"""

RULE_METRIC_STATS = f"""WITH {RULES}, m AS (
  SELECT 'support' AS metric, support::DOUBLE AS x FROM rules UNION ALL
  SELECT 'confidence', confidence FROM rules UNION ALL SELECT 'lift', lift FROM rules UNION ALL
  SELECT 'antecedent_len', antecedent_len FROM rules UNION ALL SELECT 'consequent_len', consequent_len FROM rules)
SELECT metric, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM m GROUP BY metric"""

TOP_RULE_SIDES = f"""WITH {RULES}, s AS (
  SELECT 'antecedent' AS side, antecedents_str AS label, count(*) AS rules FROM rules GROUP BY antecedents, antecedents_str
  UNION ALL
  SELECT 'consequent', consequents_str, count(*) FROM rules GROUP BY consequents, consequents_str)
SELECT side, rank, label, rules FROM (
  SELECT *, row_number() OVER (PARTITION BY side ORDER BY rules DESC, label)::INT AS rank FROM s) WHERE rank <= 10"""

ITEM_PARTICIPATION = f"""WITH {RULES},
a AS (SELECT unnest(antecedents) AS item, count(*) AS n FROM rules GROUP BY 1),
c AS (SELECT unnest(consequents) AS item, count(*) AS n FROM rules GROUP BY 1),
b AS (SELECT coalesce(a.item, c.item) AS item, coalesce(a.n, 0) + coalesce(c.n, 0) AS n FROM a FULL JOIN c USING (item)),
s AS (SELECT 'antecedent' AS side, item, n FROM a UNION ALL SELECT 'consequent', item, n FROM c
      UNION ALL SELECT 'both', item, n FROM b)
SELECT side, rank, item, rules FROM (
  SELECT side, item, n AS rules, row_number() OVER (PARTITION BY side ORDER BY n DESC, item)::INT AS rank FROM s)
WHERE rank <= CASE WHEN side = 'both' THEN 20 ELSE 15 END"""

HIGH_IMPACT_RULES = f"""WITH {RULES}
SELECT antecedents_str, consequents_str, support, confidence, lift FROM rules WHERE confidence >= 0.6 AND lift >= 2.0"""

HIGH_IMPACT_QUANTILE = f"""WITH {RULES}, q AS (SELECT quantile_cont(confidence, 0.9) AS conf_cut, quantile_cont(lift, 0.9) AS lift_cut FROM rules)
SELECT antecedents_str, consequents_str, support, confidence, lift, conf_cut, lift_cut
FROM rules, q WHERE confidence >= conf_cut AND lift >= lift_cut"""

_STRENGTH = """CASE WHEN confidence >= 0.7 AND lift >= 1.8 THEN 'Very Strong'
  WHEN confidence >= 0.5 AND lift >= 1.4 THEN 'Strong' WHEN confidence >= 0.3 AND lift >= 1.2 THEN 'Moderate'
  ELSE 'Weak' END"""

RULE_STRENGTH = f"""WITH {RULES}, s AS (SELECT *, {_STRENGTH} AS strength FROM rules)
SELECT antecedents_str, consequents_str, confidence, lift, strength, count(*) OVER (PARTITION BY strength) AS class_rules FROM s"""

RULE_SCORES = f"""WITH {RULES}
SELECT antecedents_str, consequents_str, support, confidence, lift, (antecedent_len + consequent_len)::INT AS rule_length,
  confidence * lift AS rule_score, confidence * support AS stability_score,
  1.0 / (antecedent_len + consequent_len) AS explainability, lift * (1 - support) AS novelty,
  confidence / (antecedent_len + consequent_len) AS actionability
FROM rules"""

TOP_RULES_PER_ANTECEDENT = f"""WITH {RULES}
SELECT antecedents_str, rank, consequents_str, support, confidence, lift FROM (
  SELECT *, row_number() OVER (PARTITION BY antecedents_str
    ORDER BY lift DESC, confidence DESC, consequents_str, support DESC)::INT AS rank
  FROM rules WHERE antecedent_len = 1 AND consequent_len = 1) WHERE rank <= 3"""

QUALITY_INDEX = f"""WITH {RULES}
SELECT antecedents_str, consequents_str, support, confidence, lift,
  0.4 * confidence + 0.4 * lift / nullif(max(lift) OVER (), 0) + 0.2 * support / nullif(max(support) OVER (), 0) AS quality_index
FROM rules"""

CONSENSUS_RANK = f"""WITH {RULES}
SELECT antecedents_str, consequents_str, confidence, lift, conviction, jaccard, kulczynski,
  ((rank() OVER (ORDER BY confidence DESC) + count(*) OVER (PARTITION BY confidence) * 0.5 - 0.5)
 + (rank() OVER (ORDER BY lift DESC) + count(*) OVER (PARTITION BY lift) * 0.5 - 0.5)
 + (rank() OVER (ORDER BY conviction DESC) + count(*) OVER (PARTITION BY conviction) * 0.5 - 0.5)
 + (rank() OVER (ORDER BY jaccard DESC) + count(*) OVER (PARTITION BY jaccard) * 0.5 - 0.5)
 + (rank() OVER (ORDER BY kulczynski DESC) + count(*) OVER (PARTITION BY kulczynski) * 0.5 - 0.5)) / 5 AS consensus_score
FROM rules"""

PARETO_RULES = f"""WITH {RULES}
SELECT antecedents_str, consequents_str, support, confidence, lift FROM rules r
WHERE NOT EXISTS (SELECT 1 FROM rules o WHERE o.confidence >= r.confidence AND o.lift >= r.lift
  AND (o.confidence > r.confidence OR o.lift > r.lift))"""

REDUNDANT_RULES = f"""WITH {RULES}
SELECT antecedents_str, consequents_str, confidence, lift,
  EXISTS (SELECT 1 FROM rules o WHERE o.consequents = r.consequents AND len(o.antecedents) > len(r.antecedents)
    AND list_has_all(o.antecedents, r.antecedents) AND o.confidence >= r.confidence) AS is_redundant
FROM rules r"""

RULE_DENSITY = f"""WITH {RULES}, v AS (SELECT * FROM rules WHERE support IS NOT NULL AND lift IS NOT NULL),
b AS (SELECT min(support) AS slo, max(support) AS shi, min(lift) AS llo, max(lift) AS lhi FROM v)
SELECT CASE WHEN shi = slo THEN 1 ELSE least(floor((support - slo) / ((shi - slo) / 30))::INT + 1, 30) END AS support_bin,
  CASE WHEN lhi = llo THEN 1 ELSE least(floor((lift - llo) / ((lhi - llo) / 30))::INT + 1, 30) END AS lift_bin,
  count(*) AS rules
FROM v, b GROUP BY ALL"""

_PAIRS = [(a, b) for i, a in enumerate(("support", "confidence", "lift", "leverage", "conviction", "jaccard"))
          for b in ("support", "confidence", "lift", "leverage", "conviction", "jaccard")[i + 1:]] + [("rule_length", "confidence")]


def _corr(a: str, b: str) -> str:
    ok = f"isfinite({a}) AND isfinite({b})"
    return f"""SELECT '{a}' AS metric_a, '{b}' AS metric_b, count(*) FILTER (WHERE {ok}) AS n,
  CASE WHEN count(*) FILTER (WHERE {ok}) >= 2 THEN
    covar_samp({a}, {b}) FILTER (WHERE {ok}) / nullif(stddev_samp({a}) FILTER (WHERE {ok}) * stddev_samp({b}) FILTER (WHERE {ok}), 0)
  END AS correlation FROM r2"""


METRIC_CORRELATION = f"""WITH {RULES}, r2 AS (SELECT *, (antecedent_len + consequent_len)::DOUBLE AS rule_length FROM rules)
""" + "\nUNION ALL\n".join(_corr(a, b) for a, b in _PAIRS)

CONFIDENCE_SENSITIVITY = f"""WITH {RULES}, t AS (SELECT unnest([0.2, 0.3, 0.4, 0.5, 0.6]::DOUBLE[]) AS threshold)
SELECT threshold, count(*) FILTER (WHERE confidence >= threshold) AS rules,
  avg(lift) FILTER (WHERE confidence >= threshold) AS mean_lift
FROM t LEFT JOIN rules ON TRUE GROUP BY threshold"""

QUALITY_BY_LENGTH = f"""WITH {RULES}
SELECT (antecedent_len + consequent_len)::INT AS rule_length, count(*) AS rules, avg(confidence) AS mean_confidence,
  avg(lift) AS mean_lift FROM rules GROUP BY 1"""

QUALITY_BY_SUPPORT_BIN = f"""WITH {RULES}, e AS (SELECT quantile_cont(support, [0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS e FROM rules),
b AS (SELECT r.*, e.e, (1 + (e.e[2] < support)::INT + (e.e[3] < support)::INT + (e.e[4] < support)::INT
  + (e.e[5] < support)::INT)::INT AS bin FROM rules r, e WHERE support IS NOT NULL)
SELECT bin, any_value(e)[bin] AS lo, any_value(e)[bin + 1] AS hi, count(*) AS rules, avg(confidence) AS mean_confidence,
  avg(lift) AS mean_lift FROM b GROUP BY bin"""

SWEET_SPOT = f"""WITH {RULES}, s AS (SELECT *, (antecedent_len + consequent_len)::INT AS rule_length,
  confidence / (antecedent_len + consequent_len) AS actionability FROM rules),
c AS (SELECT median(rule_length) AS med, avg(confidence) AS mc FROM s)
SELECT row_number() OVER (ORDER BY actionability DESC, confidence DESC, antecedents_str, consequents_str)::INT AS rank,
  antecedents_str, consequents_str, confidence, rule_length, actionability
FROM s, c WHERE rule_length <= med AND confidence >= mc ORDER BY rank LIMIT 10"""

EXPLAIN_RULES = f"""WITH {RULES}
SELECT antecedents_str, consequents_str, confidence, lift,
  'If a customer buys [' || antecedents_str || '], they are likely to buy [' || consequents_str || '] (confidence='
  || printf('%.2f', round(confidence, 2)) || ', lift=' || printf('%.2f', round(lift, 2)) || ')' AS explanation
FROM rules"""

SEGMENT_RULE_STATS = f"""WITH {SEGMENT_RULES}, s AS (SELECT segment, count(*) AS rules, avg(confidence) AS mean_confidence,
  avg(lift) AS mean_lift FROM seg GROUP BY segment)
SELECT row_number() OVER (ORDER BY mean_lift DESC NULLS LAST, mean_confidence DESC, segment)::INT AS rank,
  segment, rules, mean_confidence, mean_lift FROM s"""

SEGMENT_INSIGHT = f"""WITH {SEGMENT_RULES}, s AS (SELECT segment, count(*) AS rules FROM seg GROUP BY segment),
m AS (SELECT median(rules)::DOUBLE AS median_rules FROM s)
SELECT segment, rules, median_rules,
  CASE WHEN rules < median_rules THEN 'Sparse behavior / diverse baskets' ELSE 'Strong co-purchase structure' END AS insight
FROM s, m"""

TOP_RULES_BY_SEGMENT = f"""WITH {SEGMENT_RULES}, l AS (SELECT *, array_to_string(antecedents, ', ') AS antecedents_str,
  array_to_string(consequents, ', ') AS consequents_str FROM seg)
SELECT segment, rank, antecedents_str, consequents_str, support, confidence, lift FROM (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY lift DESC NULLS LAST, confidence DESC, antecedents_str,
    consequents_str, support DESC)::INT AS rank FROM l) WHERE rank <= 5"""

SEGMENT_OVERLAP = f"""WITH {SEGMENT_RULES}, sig AS (SELECT DISTINCT segment, antecedents, consequents FROM seg),
segs AS (SELECT DISTINCT segment FROM seg)
SELECT a.segment AS segment_a, b.segment AS segment_b,
  (SELECT count(*) FROM sig x JOIN sig y ON x.antecedents = y.antecedents AND x.consequents = y.consequents
   WHERE x.segment = a.segment AND y.segment = b.segment) AS shared_rules
FROM segs a JOIN segs b ON a.segment < b.segment"""

RULE_LOOKUP = f"""WITH {RULES}, {BUSINESS}
SELECT DISTINCT antecedents_str, NULL::VARCHAR AS consequents_str, NULL::DOUBLE AS support, NULL::DOUBLE AS confidence,
  NULL::DOUBLE AS lift, NULL::DOUBLE AS rule_utility, NULL::DOUBLE AS expected_revenue FROM business"""

REVENUE_IMPACT = f"""WITH {RULES}, {BUSINESS}
SELECT scenario_id, antecedents_str, consequents_str, expected_revenue, monthly_orders * adoption_rate AS effective_orders,
  monthly_orders * adoption_rate * expected_revenue AS estimated_monthly_gain
FROM business CROSS JOIN scenarios"""

PROMOTION_ROI = f"""WITH {RULES}, {BUSINESS}
SELECT scenario_id, antecedents_str, consequents_str, rule_utility,
  targeted_customers * rule_utility * (1 - discount) AS targeted_revenue,
  targeted_customers * rule_utility * (1 - discount) - targeted_customers * rule_utility AS targeted_roi,
  untargeted_customers * rule_utility * (1 - discount) AS untargeted_revenue,
  untargeted_customers * rule_utility * (1 - discount) - untargeted_customers * rule_utility AS untargeted_roi
FROM business CROSS JOIN scenarios"""
