"""Reference SQL (DuckDB dialect) for the enrichment, catalogue and customer-feature jobs."""

_ORDERS = "(SELECT DISTINCT * FROM shop_orders)"
_PRICES = "(SELECT product_id, min(price) AS price FROM shelf_prices GROUP BY product_id)"

FACT = f"""fact AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.order_number, o.order_dow,
    o.order_hour_of_day, o.days_since_prior_order, p.product_name, p.aisle_id, p.department_id, a.aisle,
    d.department, pr.price
  FROM order_lines l LEFT JOIN {_ORDERS} o USING (order_id) LEFT JOIN products p USING (product_id)
  LEFT JOIN aisles a ON p.aisle_id = a.aisle_id LEFT JOIN departments d ON p.department_id = d.department_id
  LEFT JOIN {_PRICES} pr ON pr.product_id = l.product_id)"""

ENRICH_ORDER_LINES = f"WITH {FACT} SELECT * FROM fact"

PRICE_CATALOGUE = """
WITH f AS (SELECT p.*, coalesce(c.n, 0) AS frequency FROM products p
  LEFT JOIN (SELECT product_id, count(*) AS n FROM order_lines GROUP BY 1) c USING (product_id)),
n AS (SELECT *, frequency / CASE WHEN coalesce(max(frequency) OVER (), 0) = 0 THEN 1 ELSE max(frequency) OVER () END AS freq_norm,
  lower(d.department) AS dl,
  ('0x' || substr(md5('42:' || product_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u
  FROM f LEFT JOIN departments d USING (department_id)),
b AS (SELECT *,
  CASE WHEN contains(dl, 'produce') THEN 1.0 WHEN contains(dl, 'dairy') THEN 1.0
       WHEN contains(dl, 'meat') OR contains(dl, 'seafood') THEN 4.0 WHEN contains(dl, 'bakery') THEN 1.5
       WHEN contains(dl, 'beverages') THEN 1.0 WHEN contains(dl, 'snacks') THEN 1.0
       WHEN contains(dl, 'canned') OR contains(dl, 'dry goods') OR contains(dl, 'pantry') THEN 1.0
       WHEN contains(dl, 'frozen') THEN 2.0 WHEN contains(dl, 'personal care') OR contains(dl, 'household') THEN 2.0
       ELSE 1.0 END AS lo,
  CASE WHEN contains(dl, 'produce') THEN 4.0 WHEN contains(dl, 'dairy') THEN 4.0
       WHEN contains(dl, 'meat') OR contains(dl, 'seafood') THEN 15.0 WHEN contains(dl, 'bakery') THEN 6.0
       WHEN contains(dl, 'beverages') THEN 6.0 WHEN contains(dl, 'snacks') THEN 5.0
       WHEN contains(dl, 'canned') OR contains(dl, 'dry goods') OR contains(dl, 'pantry') THEN 4.0
       WHEN contains(dl, 'frozen') THEN 8.0 WHEN contains(dl, 'personal care') OR contains(dl, 'household') THEN 10.0
       ELSE 5.0 END AS hi FROM n)
SELECT product_id, product_name, aisle_id, department_id, round((lo + u * (hi - lo)) * (1 - 0.2 * freq_norm), 2) AS price
FROM b"""

PRODUCT_META = f"""WITH {FACT}, named AS (SELECT * FROM fact WHERE product_name IS NOT NULL)
SELECT t.product_name, t.department, t.aisle, p.popularity
FROM (SELECT DISTINCT product_name, department, aisle FROM named) t
JOIN (SELECT product_name, count(*) AS popularity FROM named GROUP BY 1) p USING (product_name)"""

PRODUCT_SEARCH = f"""WITH {FACT}
SELECT DISTINCT product_name, aisle, department FROM fact
WHERE product_name IS NOT NULL AND contains(lower(product_name), 'milk')
ORDER BY product_name NULLS LAST, aisle NULLS LAST, department NULLS LAST LIMIT 20"""

_POPULARITY = """pop AS (SELECT product_name, count(*) AS popularity FROM order_lines JOIN products USING (product_id)
  WHERE product_name IS NOT NULL GROUP BY 1)"""

GLOBAL_POPULAR = f"""WITH {_POPULARITY}
SELECT row_number() OVER (ORDER BY popularity DESC, product_name)::INT AS rank, product_name, popularity FROM pop"""

DEPARTMENT_POPULAR = f"""WITH {_POPULARITY},
nd AS (SELECT DISTINCT p.product_name, d.department FROM products p LEFT JOIN departments d USING (department_id)
  WHERE p.product_name IS NOT NULL AND p.product_id IN (SELECT product_id FROM order_lines))
SELECT department, row_number() OVER (PARTITION BY department ORDER BY popularity DESC, product_name)::INT AS rank,
  product_name, popularity FROM nd JOIN pop USING (product_name)"""

CUSTOMER_FEATURES = f"""WITH {FACT}
SELECT user_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_products,
  count(*) / count(DISTINCT order_id) AS avg_basket_size,
  coalesce(stddev_samp(days_since_prior_order), 0) AS order_gap_std, count(DISTINCT product_id) AS unique_products,
  sum(coalesce(price, 0)::DECIMAL(18,2))::DOUBLE AS total_spent
FROM fact WHERE user_id IS NOT NULL GROUP BY user_id"""

BUYER_TYPE = f"""WITH f AS ({CUSTOMER_FEATURES})
SELECT CASE WHEN total_orders >= 50 THEN 'Frequent Buyer' ELSE 'Irregular Buyer' END AS buyer_type,
  count(*) AS customers, count(*) / sum(count(*)) OVER () AS share FROM f GROUP BY 1"""

CUSTOMER_KPIS = f"""WITH f AS ({CUSTOMER_FEATURES})
SELECT round(avg(avg_basket_size), 2) AS avg_basket_size, round(avg(total_orders), 2) AS avg_total_orders,
  round(avg(order_gap_std), 2) AS avg_order_gap_std FROM f"""
