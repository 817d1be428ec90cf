"""Reference SQL (DuckDB dialect) for line checks, the revenue breakdown and what customers buy next."""

from .customers_sql import FACT

QUARANTINE_ORDER_LINES = """
WITH numbered AS (
  SELECT l.*, l.order_id NOT IN (SELECT order_id FROM shop_orders) AS no_order,
    l.product_id NOT IN (SELECT product_id FROM products) AS no_product,
    row_number() OVER (PARTITION BY order_id, product_id, add_to_cart_order, reordered) AS copy
  FROM order_lines l),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id, copy > 1
    ORDER BY add_to_cart_order NULLS LAST, reordered NULLS LAST) AS place FROM numbered),
judged AS (
  SELECT *, CASE WHEN no_order THEN 'unknown_order' WHEN no_product THEN 'unknown_product' WHEN copy > 1 THEN 'exact_repeat'
    WHEN place > 1 THEN 'repeated_product' END AS reason FROM placed)
SELECT order_id, product_id, add_to_cart_order, reordered, reason, count(*) AS lines
FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""

REVENUE_BREAKDOWN = f"""
WITH {FACT}, g AS (
  SELECT CASE GROUPING(department, aisle) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department' ELSE 'total' END AS level,
    department, aisle, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers,
    count(*) FILTER (price IS NULL) AS unpriced_lines, coalesce(sum(price), 0) AS revenue
  FROM fact GROUP BY ROLLUP (department, aisle))
SELECT *, revenue / nullif((SELECT revenue FROM g WHERE level = 'total'), 0) AS share FROM g"""

_ITEMS = """items AS (
  SELECT DISTINCT o.user_id, o.order_number, o.order_id, p.product_name AS item
  FROM order_lines l JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id) JOIN products p USING (product_id)
  WHERE p.product_name IS NOT NULL)"""

NEXT_ORDER_RULES = f"""
WITH {_ITEMS}, steps AS (
  SELECT order_id, lead(order_id) OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS next_id
  FROM (SELECT DISTINCT user_id, order_number, order_id FROM items)),
s AS (SELECT * FROM steps WHERE next_id IS NOT NULL),
t AS (SELECT count(*) AS t FROM s),
a AS (SELECT item AS antecedent, count(*) AS n_a FROM s JOIN items USING (order_id) GROUP BY 1),
b AS (SELECT item AS consequent, count(*) AS n_b FROM s JOIN items i ON i.order_id = s.next_id GROUP BY 1),
ab AS (SELECT x.item AS antecedent, y.item AS consequent, count(*) AS n FROM s JOIN items x ON x.order_id = s.order_id
  JOIN items y ON y.order_id = s.next_id WHERE x.item <> y.item GROUP BY 1, 2)
SELECT antecedent, consequent, n AS steps, n / t AS support, n / n_a AS confidence, n * t / (n_a * n_b) AS lift
FROM ab JOIN a USING (antecedent) JOIN b USING (consequent), t
WHERE n * 1000 >= 2 * t AND n * 10 >= n_a AND n * t >= n_a * n_b"""

CUSTOMER_RETENTION = f"""WITH {FACT},
placed AS (SELECT DISTINCT * FROM shop_orders),
kept AS (SELECT p.order_number, count(DISTINCT user_id) AS customers, count(DISTINCT CASE WHEN EXISTS
    (SELECT 1 FROM placed l WHERE l.user_id = p.user_id AND l.order_number > p.order_number) THEN user_id END) AS returned,
  avg(days_since_prior_order) AS avg_gap FROM placed p GROUP BY 1),
held AS (SELECT order_number, count(*) AS lines, count(DISTINCT order_id) AS baskets, avg(reordered) AS reorder_rate,
  sum(coalesce(price, 0)) AS revenue FROM fact WHERE order_number IS NOT NULL GROUP BY 1)
SELECT order_number, customers, returned, returned / customers AS return_rate, avg_gap, lines / baskets AS avg_basket_size,
  reorder_rate, revenue / baskets AS revenue_per_order FROM kept LEFT JOIN held USING (order_number)"""

REPLENISHMENT_PLAN = """WITH dated AS (
  SELECT order_id, user_id, sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS day
  FROM (SELECT DISTINCT * FROM shop_orders)),
bought AS (SELECT DISTINCT d.*, p.product_name FROM dated d JOIN order_lines USING (order_id) JOIN products p USING (product_id)
  WHERE p.product_name IS NOT NULL),
times AS (SELECT user_id, product_name, count(*) AS orders, (max(day) - min(day)) / (count(*) - 1) AS interval_days,
  (SELECT max(day) FROM dated d WHERE d.user_id = b.user_id) - max(day) AS days_since FROM bought b GROUP BY 1, 2 HAVING count(*) > 1)
SELECT *, CASE WHEN interval_days > 0 THEN days_since / interval_days END AS due_ratio FROM times"""
