"""Reference SQL (DuckDB dialect) stating what the exploration jobs return.

Each constant reads the raw tables as views under their own names; the tests
run it next to the Spark job and compare the rows.
"""

_DESCRIBE = """count(x) AS {n}, avg(x) AS mean, stddev_samp(x) AS std, min(x)::DOUBLE AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x)::DOUBLE AS max"""

BASKET_SIZE_STATS = f"""
WITH s AS (SELECT order_id, count(product_id)::DOUBLE AS x FROM order_lines GROUP BY order_id)
SELECT {_DESCRIBE.format(n='orders')} FROM s
"""

BASKET_SIZE_HISTOGRAM = """
WITH s AS (SELECT order_id, count(product_id)::DOUBLE AS x FROM order_lines GROUP BY order_id),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM s),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE least(floor((x - b.lo) / ((b.hi - b.lo) / 50))::INT + 1, 50) END AS bin,
         count(*) AS orders
  FROM s, b GROUP BY 1)
SELECT r.bin,
  CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (r.bin - 1) * ((b.hi - b.lo) / 50) END AS lo,
  CASE WHEN b.hi = b.lo THEN b.hi ELSE b.lo + r.bin * ((b.hi - b.lo) / 50) END AS hi,
  coalesce(binned.orders, 0) AS orders
FROM (SELECT range::INT AS bin FROM range(1, 51)) r CROSS JOIN b LEFT JOIN binned USING (bin)
ORDER BY bin
"""

TOP_PRODUCTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product_name) AS rank, product_name, count(*) AS lines
FROM order_lines JOIN products USING (product_id)
WHERE product_name IS NOT NULL GROUP BY product_name
ORDER BY rank LIMIT 10
"""

REORDER_RATE = "SELECT avg(reordered) AS reorder_rate, count(reordered) AS lines FROM order_lines"

ORDERS_PER_USER = f"""
WITH u AS (SELECT user_id, count(DISTINCT order_id)::DOUBLE AS x FROM shop_orders GROUP BY user_id)
SELECT {_DESCRIBE.format(n='users')} FROM u
"""

ORDERS_BY_DOW = """
SELECT order_dow, count(DISTINCT order_id) AS orders FROM shop_orders GROUP BY order_dow ORDER BY order_dow
"""

ORDERS_BY_HOUR = """
SELECT order_hour_of_day, count(DISTINCT order_id) AS orders FROM shop_orders
GROUP BY order_hour_of_day ORDER BY order_hour_of_day
"""

TOP_DEPARTMENTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, department) AS rank, department, count(*) AS lines
FROM order_lines JOIN products USING (product_id) JOIN departments USING (department_id)
WHERE department IS NOT NULL GROUP BY department ORDER BY rank LIMIT 10
"""

STICKY_PRODUCTS = """
SELECT row_number() OVER (ORDER BY avg(reordered) DESC NULLS LAST, product_name) AS rank,
  product_name, avg(reordered) AS reorder_rate, count(*) AS lines
FROM order_lines JOIN products USING (product_id)
WHERE product_name IS NOT NULL GROUP BY product_name
"""

PRODUCT_LONG_TAIL = """
WITH s AS (SELECT product_name, count(*) AS frequency, avg(reordered) AS reorder_rate
  FROM order_lines JOIN products USING (product_id) WHERE product_name IS NOT NULL GROUP BY product_name)
SELECT product_name, frequency, reorder_rate, frequency / sum(frequency) OVER () AS share FROM s
"""

BASKET_DIVERSITY = f"""
WITH d AS (
  SELECT l.order_id, count(DISTINCT d.department)::DOUBLE AS x
  FROM order_lines l LEFT JOIN products p USING (product_id) LEFT JOIN departments d ON p.department_id = d.department_id
  GROUP BY l.order_id)
SELECT {_DESCRIBE.format(n='orders')} FROM d
"""

ORDER_DEPARTMENTS = """
SELECT l.order_id,
  list_sort(coalesce(list(DISTINCT d.department) FILTER (WHERE d.department IS NOT NULL), [])) AS departments,
  count(DISTINCT d.department)::INT AS n_departments
FROM order_lines l LEFT JOIN products p USING (product_id) LEFT JOIN departments d ON p.department_id = d.department_id
GROUP BY l.order_id
"""

_ORDERS = "(SELECT DISTINCT * FROM shop_orders)"

CUSTOMER_VALUE = f"""
SELECT o.user_id, count(DISTINCT l.order_id) AS orders, count(*) AS lines,
  count(*) / count(DISTINCT l.order_id) AS lines_per_order
FROM order_lines l JOIN {_ORDERS} o USING (order_id) GROUP BY o.user_id
"""

BASKET_VARIABILITY = f"""
WITH s AS (SELECT order_id, count(product_id) AS size FROM order_lines GROUP BY order_id)
SELECT o.user_id, count(*) AS orders, avg(size) AS basket_mean, stddev_samp(size) AS basket_std
FROM s JOIN {_ORDERS} o USING (order_id) GROUP BY o.user_id
"""

FIRST_ORDERS = f"""
SELECT user_id, min(order_number) AS first_order_number,
  min(order_id) FILTER (WHERE order_number = mn) AS first_order_id
FROM (SELECT *, min(order_number) OVER (PARTITION BY user_id) AS mn FROM {_ORDERS}) GROUP BY user_id
"""

REPEAT_ORDERS = f"SELECT * FROM {_ORDERS} WHERE order_number > 1"

ORDER_GAP_STATS = f"""
SELECT user_id, count(DISTINCT order_id) AS orders, count(days_since_prior_order) AS gaps,
  avg(days_since_prior_order) AS mean_gap, stddev_samp(days_since_prior_order) AS std_gap
FROM {_ORDERS} GROUP BY user_id
"""

ORDER_LEVEL_FEATURES = f"""
WITH o AS (SELECT user_id, count(DISTINCT order_id) AS total_orders,
    coalesce(stddev_samp(days_since_prior_order), 0) AS std_days_between_orders
  FROM {_ORDERS} GROUP BY user_id),
l AS (SELECT o.user_id, count(*) AS lines, count(DISTINCT l.product_id) AS unique_products
  FROM order_lines l JOIN {_ORDERS} o USING (order_id) GROUP BY o.user_id)
SELECT o.user_id, o.total_orders, l.lines / o.total_orders AS avg_basket_size,
  o.total_orders * (l.lines / o.total_orders) AS value_proxy, o.std_days_between_orders,
  coalesce(l.unique_products, 0) AS unique_products
FROM o LEFT JOIN l USING (user_id)
"""

BASKET_TIME_PROFILE = f"""
WITH s AS (SELECT order_id, count(product_id) AS size FROM order_lines GROUP BY order_id)
SELECT o.order_dow, o.order_hour_of_day, count(*) AS orders, avg(s.size) AS mean_basket_size
FROM {_ORDERS} o LEFT JOIN s USING (order_id) GROUP BY 1, 2
"""
