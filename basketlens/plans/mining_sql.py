"""Reference SQL (DuckDB dialect) for the mining jobs whose result SQL can state.

Pairs are counted here by a self-join of distinct (order, name) rows, the
brute-force definition; the jobs count them by level-wise extension.
"""

_NAMED = """named AS (SELECT l.order_id, p.product_name AS item FROM order_lines l JOIN products p USING (product_id)
  WHERE p.product_name IS NOT NULL)"""

NAME_PRICE_MAP = """
WITH priced AS (
  SELECT p.product_id, p.product_name, min(s.price) AS price
  FROM products p JOIN shelf_prices s USING (product_id)
  WHERE p.product_name IS NOT NULL AND p.product_id IN (SELECT product_id FROM order_lines)
  GROUP BY 1, 2 HAVING min(s.price) IS NOT NULL)
SELECT product_name, min(product_id) AS product_id, arg_min(price, product_id) AS price FROM priced GROUP BY 1"""

ITEM_SUPPORT = f"""WITH {_NAMED}, b AS (SELECT DISTINCT order_id, item FROM named)
SELECT item, count(*) AS baskets, count(*) / (SELECT count(DISTINCT order_id) FROM b) AS support FROM b GROUP BY item"""

BASKET_MATRIX = f"""WITH {_NAMED}, b AS (SELECT DISTINCT order_id, item FROM named)
SELECT x.item AS item_a, y.item AS item_b, count(*) AS baskets
FROM b x JOIN b y ON x.order_id = y.order_id AND x.item <= y.item GROUP BY ALL"""


def _revenue_rules(top_n: int = 500, min_support: str = "0.002", min_conf: str = "0.1") -> str:
    return f"""WITH {_NAMED},
top AS (SELECT item FROM named GROUP BY item ORDER BY count(*) DESC, item LIMIT {top_n}),
b AS (SELECT DISTINCT order_id, item FROM named WHERE item IN (SELECT item FROM top)),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c1 AS (SELECT item, count(*) AS c FROM b GROUP BY item),
pairs AS (SELECT x.item AS a, y.item AS c, count(*) AS nac FROM b x JOIN b y ON x.order_id = y.order_id AND x.item <> y.item
  GROUP BY 1, 2),
price AS ({NAME_PRICE_MAP}),
r AS (
  SELECT p.a AS antecedents_str, p.c AS consequents_str, p.nac / n.n AS support, p.nac / ca.c AS confidence,
    p.nac * n.n / (ca.c * cc.c) AS lift,
    (coalesce(pa.price, 0)::DECIMAL(18,2) + coalesce(pc.price, 0)::DECIMAL(18,2))::DOUBLE AS rule_utility
  FROM pairs p, n, c1 ca, c1 cc, (SELECT 1) one
  LEFT JOIN price pa ON pa.product_name = p.a LEFT JOIN price pc ON pc.product_name = p.c
  WHERE ca.item = p.a AND cc.item = p.c
    AND p.nac >= {min_support} * n.n AND p.nac >= {min_conf} * ca.c AND p.nac * n.n >= ca.c * cc.c
    AND NOT (contains(lower(p.a), lower(p.c)) OR contains(lower(p.c), lower(p.a))))
SELECT row_number() OVER (ORDER BY support * rule_utility DESC, lift DESC, confidence DESC, antecedents_str,
    consequents_str)::INT AS rank,
  antecedents_str, consequents_str, support, confidence, lift, rule_utility, support * rule_utility AS expected_revenue
FROM r"""


MINE_REVENUE_RULES = _revenue_rules()

TOP_REVENUE_PAIRS = f"SELECT * FROM ({MINE_REVENUE_RULES}) WHERE rank <= 20"
