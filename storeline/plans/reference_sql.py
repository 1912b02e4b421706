"""Reference SQL for the batch jobs, in DuckDB's dialect.

Each constant is one self-contained query over the landed tables
(``raw_customers``, ``raw_products``, ``raw_orders``, ``raw_order_lines``,
``landing_files``) registered under those names. It states what the matching
Spark job returns, row for row, and the tests compare the two. The shared
part, the warehouse tables themselves, is ``star_schema.sql`` beside this
module.
"""

from __future__ import annotations

from importlib.resources import files

from storeline.plans.gold import FACT_COLUMNS

STAR_SCHEMA_SQL = files("storeline.plans").joinpath("star_schema.sql").read_text(encoding="utf-8")


def _over_star(select: str) -> str:
    return STAR_SCHEMA_SQL + "\n" + select


DIM_CUSTOMER_SQL = _over_star("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _over_star("SELECT * FROM dim_product")
DIM_DATE_SQL = _over_star("SELECT * FROM dim_date")
FACT_SALES_SQL = _over_star("SELECT * FROM fact_sales")

REPORT_KPIS_SQL = _over_star("""
SELECT CAST(sum(net_amount) AS DECIMAL(28,2)) AS sales, count(DISTINCT order_id) AS orders,
  CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(net_amount) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_ticket,
  count(DISTINCT customer_key) AS customers, count(DISTINCT product_key) AS products
FROM fact_sales""")

REPORT_DAILY_TREND_SQL = _over_star("""
SELECT f.date_key, d.calendar_date, CAST(sum(net_amount) AS DECIMAL(28,2)) AS sales,
  count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(net_amount) AS DOUBLE) / count(DISTINCT order_id) AS avg_ticket
FROM fact_sales f JOIN dim_date d USING (date_key)
GROUP BY f.date_key, d.calendar_date""")

REPORT_BY_CATEGORY_SQL = _over_star("""
SELECT category, sales, orders, units, CAST(sales AS DOUBLE) / orders AS avg_ticket,
  CAST(sales AS DOUBLE) / nullif(CAST(sum(sales) OVER () AS DOUBLE), 0) AS sales_share
FROM (SELECT p.category, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS sales,
        count(DISTINCT f.order_id) AS orders, CAST(sum(f.quantity) AS BIGINT) AS units
      FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY p.category)""")

REPORT_BY_CHANNEL_SQL = _over_star("""
SELECT channel, sales, orders, units, CAST(sales AS DOUBLE) / orders AS avg_ticket,
  CAST(sales AS DOUBLE) / nullif(CAST(sum(sales) OVER () AS DOUBLE), 0) AS sales_share
FROM (SELECT channel, CAST(sum(net_amount) AS DECIMAL(28,2)) AS sales,
        count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units
      FROM fact_sales GROUP BY channel)""")

REPORT_BY_SEGMENT_SQL = _over_star("""
SELECT c.segment, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS sales,
  count(DISTINCT f.order_id) AS orders, CAST(sum(f.quantity) AS BIGINT) AS units,
  CAST(sum(f.net_amount) AS DOUBLE) / count(DISTINCT f.order_id) AS avg_ticket,
  count(DISTINCT f.customer_key) AS customers
FROM fact_sales f JOIN dim_customer c USING (customer_key) GROUP BY c.segment""")

REPORT_BY_COUNTRY_SQL = _over_star("""
SELECT c.country, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS sales,
  count(DISTINCT f.order_id) AS orders, CAST(sum(f.quantity) AS BIGINT) AS units,
  CAST(sum(f.net_amount) AS DOUBLE) / count(DISTINCT f.order_id) AS avg_ticket,
  count(DISTINCT f.customer_key) AS customers
FROM fact_sales f JOIN dim_customer c USING (customer_key) GROUP BY c.country""")

REPORT_TOP_CUSTOMERS_SQL = _over_star("""
SELECT CAST(row_number() OVER (ORDER BY sales DESC, customer_key) AS INTEGER) AS rank,
  customer_key, full_name, segment, country, sales, orders, units
FROM (SELECT f.customer_key, c.full_name, c.segment, c.country,
        CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS sales, count(DISTINCT f.order_id) AS orders,
        CAST(sum(f.quantity) AS BIGINT) AS units
      FROM fact_sales f JOIN dim_customer c USING (customer_key)
      GROUP BY f.customer_key, c.full_name, c.segment, c.country)
ORDER BY sales DESC, customer_key LIMIT 10""")

REPORT_BY_CITY_SQL = _over_star("""
SELECT c.country, c.city, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS sales,
  count(DISTINCT f.order_id) AS orders, CAST(sum(f.quantity) AS BIGINT) AS units,
  count(DISTINCT f.customer_key) AS customers,
  CAST(sum(f.net_amount) AS DOUBLE) / count(DISTINCT f.customer_key) AS sales_per_customer
FROM fact_sales f JOIN dim_customer c USING (customer_key) GROUP BY c.country, c.city""")

REPORT_PRODUCT_RANKING_SQL = _over_star("""
SELECT CAST(row_number() OVER (ORDER BY sales DESC, product_key) AS INTEGER) AS rank,
  product_key, product_name, category, subcategory, sales, units, orders
FROM (SELECT f.product_key, p.product_name, p.category, p.subcategory,
        CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS sales, CAST(sum(f.quantity) AS BIGINT) AS units,
        count(DISTINCT f.order_id) AS orders
      FROM fact_sales f JOIN dim_product p USING (product_key)
      GROUP BY f.product_key, p.product_name, p.category, p.subcategory)
ORDER BY sales DESC, product_key LIMIT 20""")

REPORT_SUBCATEGORY_RANKING_SQL = _over_star("""
SELECT category, subcategory, sales, units,
  CAST(rank() OVER (ORDER BY sales DESC) AS INTEGER) AS rank_overall,
  CAST(rank() OVER (PARTITION BY category ORDER BY sales DESC) AS INTEGER) AS rank_in_category
FROM (SELECT p.category, p.subcategory, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS sales,
        CAST(sum(f.quantity) AS BIGINT) AS units
      FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY p.category, p.subcategory)""")

REPORT_INVENTORY_SQL = _over_star("""
SELECT p.product_key, p.product_name, p.category, p.subcategory, p.stock,
  CAST(coalesce(s.sales, 0) AS DECIMAL(28,2)) AS sales, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
  CAST(coalesce(s.units, 0) AS DOUBLE) / nullif(p.stock, 0) AS turnover,
  CAST(p.stock AS DOUBLE) * (SELECT date_diff('day', min(order_date), max(order_date)) + 1 FROM fact_sales)
    / nullif(coalesce(s.units, 0), 0) AS days_of_cover
FROM dim_product p LEFT JOIN (
  SELECT product_key, sum(net_amount) AS sales, sum(quantity) AS units FROM fact_sales GROUP BY 1) s
USING (product_key)""")

REPORT_BY_STATUS_SQL = _over_star("""
SELECT status, sales, orders, units, CAST(sales AS DOUBLE) / orders AS avg_ticket,
  CAST(orders AS DOUBLE) / (SELECT count(DISTINCT order_id) FROM fact_sales) AS order_share
FROM (SELECT status, CAST(sum(net_amount) AS DECIMAL(28,2)) AS sales,
        count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units
      FROM fact_sales GROUP BY status)""")

REPORT_DISCOUNT_IMPACT_SQL = _over_star("""
SELECT discount, lines, units, gross, net, CAST(gross - net AS DECIMAL(38,2)) AS discount_amount
FROM (SELECT discount, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
        CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(38,2)) AS gross,
        CAST(sum(net_amount) AS DECIMAL(28,2)) AS net
      FROM fact_sales GROUP BY discount)""")

REPORT_RECONCILIATION_SQL = _over_star("""
SELECT order_id, order_total, lines_total,
  CAST(order_total - lines_total AS DECIMAL(29,2)) AS difference,
  coalesce(abs(order_total - lines_total) <= 0.01, false) AS reconciled, lines
FROM (SELECT order_id, max(order_total) AS order_total,
        CAST(sum(net_amount) AS DECIMAL(28,2)) AS lines_total, count(*) AS lines
      FROM fact_sales GROUP BY order_id)""")

REPORT_STAR_COVERAGE_SQL = _over_star("""
SELECT dimension, members, used, CAST(used AS DOUBLE) / nullif(members, 0) AS usage_ratio, orphan_fact_rows
FROM (
  SELECT 1 AS pos, 'customer' AS dimension, (SELECT count(*) FROM dim_customer) AS members,
    (SELECT count(*) FROM dim_customer WHERE customer_key IN (SELECT customer_key FROM fact_sales)) AS used,
    (SELECT count(*) FROM fact_sales WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer)) AS orphan_fact_rows
  UNION ALL
  SELECT 2, 'product', (SELECT count(*) FROM dim_product),
    (SELECT count(*) FROM dim_product WHERE product_key IN (SELECT product_key FROM fact_sales)),
    (SELECT count(*) FROM fact_sales WHERE product_key NOT IN (SELECT product_key FROM dim_product))
  UNION ALL
  SELECT 3, 'date', (SELECT count(*) FROM dim_date),
    (SELECT count(*) FROM dim_date WHERE date_key IN (SELECT date_key FROM fact_sales)),
    (SELECT count(*) FROM fact_sales WHERE date_key NOT IN (SELECT date_key FROM dim_date)))
ORDER BY pos""")

REPORT_MONTHLY_TREND_SQL = _over_star("""
SELECT year, month, sales, orders, units, CAST(sales AS DOUBLE) / orders AS avg_ticket,
  prev_sales, CAST(sales - prev_sales AS DOUBLE) / nullif(CAST(prev_sales AS DOUBLE), 0) AS growth
FROM (SELECT m.*, p.sales AS prev_sales
      FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
              CAST(sum(net_amount) AS DECIMAL(28,2)) AS sales, count(DISTINCT order_id) AS orders,
              CAST(sum(quantity) AS BIGINT) AS units
            FROM fact_sales GROUP BY 1, 2) m
      LEFT JOIN (SELECT year(order_date) * 12 + month(order_date) AS idx,
                   CAST(sum(net_amount) AS DECIMAL(28,2)) AS sales FROM fact_sales GROUP BY 1) p
      ON p.idx = m.year * 12 + m.month - 1)""")

REPORT_WEEKLY_TREND_SQL = _over_star("""
SELECT CAST(yearweek(order_date) // 100 AS INTEGER) AS iso_year,
  CAST(weekofyear(order_date) AS INTEGER) AS iso_week,
  CAST(date_trunc('week', order_date) AS DATE) AS week_start,
  CAST(sum(net_amount) AS DECIMAL(28,2)) AS sales, count(DISTINCT order_id) AS orders,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net_amount) AS DOUBLE) / count(DISTINCT order_id) AS avg_ticket
FROM fact_sales GROUP BY 1, 2, 3""")

REPORT_CHANNEL_BY_MONTH_SQL = _over_star("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, channel,
  CAST(sum(net_amount) AS DECIMAL(28,2)) AS sales, count(DISTINCT order_id) AS orders,
  CAST(sum(quantity) AS BIGINT) AS units
FROM fact_sales GROUP BY 1, 2, 3""")

REPORT_COUNTRY_CATEGORY_ROLLUP_SQL = _over_star("""
SELECT CASE grouping(c.country, p.category) WHEN 0 THEN 'country_category' WHEN 1 THEN 'country' ELSE 'total' END AS level,
  c.country, p.category, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS sales,
  CAST(sum(f.quantity) AS BIGINT) AS units, count(DISTINCT f.order_id) AS orders
FROM fact_sales f JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
GROUP BY ROLLUP (c.country, p.category)""")

RECONCILIATION_BY_MONTH_SQL = _over_star("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  count(*) AS orders, count(*) FILTER (WHERE reconciled) AS reconciled_orders,
  count(*) FILTER (WHERE NOT reconciled) AS unreconciled_orders,
  CAST(sum(order_total) AS DECIMAL(28,2)) AS declared_total,
  CAST(sum(lines_total) AS DECIMAL(38,2)) AS lines_total,
  CAST(sum(abs(order_total - lines_total)) AS DECIMAL(38,2)) AS abs_difference
FROM (SELECT order_id, max(order_date) AS order_date, max(order_total) AS order_total,
        CAST(sum(net_amount) AS DECIMAL(28,2)) AS lines_total,
        coalesce(abs(max(order_total) - sum(net_amount)) <= 0.01, false) AS reconciled
      FROM fact_sales GROUP BY order_id)
GROUP BY 1, 2""")

STATUS_BY_CHANNEL_SQL = _over_star("""
SELECT channel, status, orders, sales,
  CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY channel) AS order_share
FROM (SELECT channel, status, count(DISTINCT order_id) AS orders,
        CAST(sum(net_amount) AS DECIMAL(28,2)) AS sales FROM fact_sales GROUP BY 1, 2)""")

DAY_OF_WEEK_PROFILE_SQL = _over_star("""
SELECT d.day_of_week, d.day_name, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS sales,
  count(DISTINCT f.order_id) AS orders, count(DISTINCT f.order_date) AS sale_days,
  CAST(sum(f.net_amount) AS DOUBLE) / count(DISTINCT f.order_date) AS avg_daily_sales
FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY 1, 2""")

DISCOUNT_BY_CATEGORY_SQL = _over_star("""
SELECT category, lines, discounted_lines, CAST(discounted_lines AS DOUBLE) / lines AS discounted_share,
  gross, net, CAST(gross - net AS DECIMAL(38,2)) AS discount_amount
FROM (SELECT p.category, count(*) AS lines, count(*) FILTER (WHERE f.discount > 0) AS discounted_lines,
        CAST(sum(CAST(f.quantity AS DECIMAL(10,0)) * f.unit_price) AS DECIMAL(38,2)) AS gross,
        CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS net
      FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY 1)""")

ORDER_SIZE_DISTRIBUTION_SQL = _over_star("""
SELECT lines_in_order, count(*) AS orders, CAST(sum(sales) AS DECIMAL(28,2)) AS sales,
  CAST(sum(sales) AS DOUBLE) / count(*) AS avg_ticket
FROM (SELECT order_id, count(*) AS lines_in_order, sum(net_amount) AS sales FROM fact_sales GROUP BY 1)
GROUP BY 1""")

CUSTOMER_RFM_SQL = _over_star("""
SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM fact_sales)) AS INTEGER) AS recency_days,
  count(DISTINCT order_id) AS frequency, CAST(sum(net_amount) AS DECIMAL(28,2)) AS monetary,
  CAST(sum(quantity) AS BIGINT) AS units
FROM fact_sales GROUP BY customer_key""")

REPEAT_PURCHASE_RATE_SQL = _over_star("""
SELECT segment, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
  CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM (SELECT f.customer_key, c.segment, count(DISTINCT f.order_id) AS orders
      FROM fact_sales f JOIN dim_customer c USING (customer_key) GROUP BY 1, 2)
GROUP BY segment""")

TOP_CUSTOMERS_PER_COUNTRY_SQL = _over_star("""
SELECT country, rank, customer_key, full_name, sales, orders FROM (
  SELECT c.country, CAST(row_number() OVER (PARTITION BY c.country ORDER BY sum(f.net_amount) DESC, f.customer_key) AS INTEGER) AS rank,
    f.customer_key, c.full_name, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS sales,
    count(DISTINCT f.order_id) AS orders
  FROM fact_sales f JOIN dim_customer c USING (customer_key)
  GROUP BY c.country, f.customer_key, c.full_name)
WHERE rank <= 3""")

INACTIVE_CUSTOMERS_SQL = _over_star("""
SELECT c.customer_key, c.full_name, c.email, c.segment, c.signup_date,
  c.customer_key IN (SELECT customer_id FROM silver_orders WHERE customer_id IS NOT NULL) AS has_orders
FROM dim_customer c WHERE c.customer_key NOT IN (SELECT customer_key FROM fact_sales)""")

CATEGORY_SHARE_BY_SEGMENT_SQL = _over_star("""
SELECT segment, category, sales, units,
  CAST(sales AS DOUBLE) / nullif(CAST(sum(sales) OVER (PARTITION BY segment) AS DOUBLE), 0) AS share_in_segment
FROM (SELECT c.segment, p.category, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS sales,
        CAST(sum(f.quantity) AS BIGINT) AS units
      FROM fact_sales f JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
      GROUP BY 1, 2)""")

CUSTOMER_COHORT_RETENTION_SQL = _over_star("""
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_customers,
  CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM (SELECT c.cohort_month,
        CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
        count(*) AS active_customers
      FROM (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales) m
      JOIN (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
            FROM fact_sales GROUP BY 1) c USING (customer_key)
      GROUP BY 1, 2) a
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
        SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
        FROM fact_sales GROUP BY 1) GROUP BY 1) s USING (cohort_month)""")

NEW_VS_RETURNING_CUSTOMERS_SQL = _over_star("""
SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month,
  count(*) FILTER (WHERE month = cohort_month) AS new_customers,
  count(*) FILTER (WHERE month > cohort_month) AS returning_customers,
  CAST(coalesce(sum(sales) FILTER (WHERE month = cohort_month), 0) AS DECIMAL(28,2)) AS new_sales,
  CAST(coalesce(sum(sales) FILTER (WHERE month > cohort_month), 0) AS DECIMAL(28,2)) AS returning_sales
FROM (SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net_amount) AS sales
      FROM fact_sales GROUP BY 1, 2) m
JOIN (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
      FROM fact_sales GROUP BY 1) c USING (customer_key)
GROUP BY 1, 2""")

PRODUCT_ABC_CLASSES_SQL = _over_star("""
SELECT product_key, position, sales, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
  CASE WHEN cum - sales < total * 0.80 THEN 'A' WHEN cum - sales < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT product_key, sales,
        CAST(row_number() OVER (ORDER BY sales DESC, product_key) AS INTEGER) AS position,
        sum(sales) OVER (ORDER BY sales DESC, product_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(sales) OVER () AS total
      FROM (SELECT product_key, CAST(sum(net_amount) AS DECIMAL(28,2)) AS sales FROM fact_sales GROUP BY 1))""")

BASKET_PAIRS_SQL = _over_star("""
SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders_together,
  CAST(count(*) AS DOUBLE) / any_value(t.total) AS support,
  CAST(count(*) AS DOUBLE) / any_value(na.n) AS confidence_a_to_b,
  CAST(count(*) AS DOUBLE) / any_value(nb.n) AS confidence_b_to_a,
  CAST(count(*) AS DOUBLE) * any_value(t.total) / (CAST(any_value(na.n) AS DOUBLE) * any_value(nb.n)) AS lift
FROM (SELECT DISTINCT order_id, product_key FROM fact_sales) x
JOIN (SELECT DISTINCT order_id, product_key FROM fact_sales) y
  ON x.order_id = y.order_id AND x.product_key < y.product_key
JOIN (SELECT product_key, count(DISTINCT order_id) AS n FROM fact_sales GROUP BY 1) na ON na.product_key = x.product_key
JOIN (SELECT product_key, count(DISTINCT order_id) AS n FROM fact_sales GROUP BY 1) nb ON nb.product_key = y.product_key
CROSS JOIN (SELECT count(DISTINCT order_id) AS total FROM fact_sales) t
GROUP BY 1, 2 HAVING count(*) >= 2""")

PRODUCT_RUNNING_TOTAL_SQL = _over_star("""
SELECT product_key, order_date, daily_sales, daily_units,
  CAST(sum(daily_sales) OVER (PARTITION BY product_key ORDER BY order_date) AS DECIMAL(28,2)) AS cumulative_sales,
  CAST(sum(daily_units) OVER (PARTITION BY product_key ORDER BY order_date) AS BIGINT) AS cumulative_units
FROM (SELECT product_key, order_date, CAST(sum(net_amount) AS DECIMAL(28,2)) AS daily_sales,
        CAST(sum(quantity) AS BIGINT) AS daily_units FROM fact_sales GROUP BY 1, 2)""")

DAILY_MOVING_AVERAGE_SQL = _over_star("""
SELECT calendar_date, sales, orders,
  avg(CAST(sales AS DOUBLE)) OVER (ORDER BY calendar_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7
FROM (SELECT CAST(g.d AS DATE) AS calendar_date, CAST(coalesce(s.sales, 0) AS DECIMAL(28,2)) AS sales,
        coalesce(s.orders, 0) AS orders
      FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d FROM fact_sales) g
      LEFT JOIN (SELECT order_date, sum(net_amount) AS sales, count(DISTINCT order_id) AS orders
                 FROM fact_sales GROUP BY 1) s ON s.order_date = CAST(g.d AS DATE))""")

PRICE_DEVIATION_SQL = _over_star("""
SELECT f.product_key, any_value(p.list_price) AS list_price, count(*) AS lines,
  count(*) FILTER (WHERE f.unit_price < p.list_price) AS below_list_lines,
  count(*) FILTER (WHERE f.unit_price > p.list_price) AS above_list_lines,
  avg(CAST(f.unit_price AS DOUBLE) / CAST(p.list_price AS DOUBLE)) AS avg_price_ratio,
  min(f.unit_price) AS min_unit_price, max(f.unit_price) AS max_unit_price
FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY f.product_key""")

SUPPLIER_PERFORMANCE_SQL = _over_star("""
SELECT p.supplier, count(DISTINCT p.product_key) AS products,
  count(DISTINCT f.product_key) AS products_sold,
  CAST(coalesce(sum(f.net_amount), 0) AS DECIMAL(28,2)) AS sales,
  CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
  count(DISTINCT f.order_id) AS orders
FROM dim_product p LEFT JOIN fact_sales f USING (product_key) GROUP BY p.supplier""")

ORDERS_WITHOUT_LINES_SQL = _over_star("""
SELECT order_id, customer_id, order_date, channel, status, order_total FROM silver_orders
WHERE order_id NOT IN (SELECT order_id FROM silver_order_lines)""")

AUDIT_ORPHAN_KEYS_SQL = _over_star("""
SELECT 'order_lines_to_orders' AS relationship, order_item_id AS child_key, order_id AS parent_key
FROM silver_order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM silver_orders)
UNION ALL
SELECT 'order_lines_to_products', order_item_id, product_id
FROM silver_order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM silver_products)
UNION ALL
SELECT 'orders_to_customers', order_id, customer_id
FROM silver_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM silver_customers)""")

AUDIT_LATE_ARRIVALS_SQL = _over_star("""
SELECT l.order_item_id, l.order_id, CAST(l.source_modified_at AS TIMESTAMP) AS line_arrived_at,
  CAST(o.source_modified_at AS TIMESTAMP) AS order_arrived_at,
  CAST(floor((epoch_us(o.source_modified_at) - epoch_us(l.source_modified_at)) / 1000000) AS BIGINT) AS lag_seconds,
  o.order_date
FROM silver_order_lines l JOIN silver_orders o ON l.order_id = o.order_id
WHERE l.source_modified_at < o.source_modified_at""")

AUDIT_LATE_ORDERS_SQL = _over_star("""
SELECT order_id, order_date, CAST(source_modified_at AS TIMESTAMP) AS arrived_at,
  CAST(date_diff('day', order_date, CAST(CAST(source_modified_at AS TIMESTAMP) AS DATE)) AS INTEGER) AS lag_days,
  status, source_file
FROM silver_orders
WHERE order_date IS NOT NULL
  AND date_diff('day', order_date, CAST(CAST(source_modified_at AS TIMESTAMP) AS DATE)) > 3""")

AUDIT_ROW_COUNTS_SQL = """
WITH v AS (
  SELECT 'customers' AS entity, source_file, source_modified_at, count(*) AS rows,
    count(DISTINCT source_row) AS file_rows FROM raw_customers GROUP BY 1, 2, 3
  UNION ALL SELECT 'products', source_file, source_modified_at, count(*), count(DISTINCT source_row)
    FROM raw_products GROUP BY 1, 2, 3
  UNION ALL SELECT 'orders', source_file, source_modified_at, count(*), count(DISTINCT source_row)
    FROM raw_orders GROUP BY 1, 2, 3
  UNION ALL SELECT 'order_lines', source_file, source_modified_at, count(*), count(DISTINCT source_row)
    FROM raw_order_lines GROUP BY 1, 2, 3)
SELECT entity, source_file, CAST(source_modified_at AS TIMESTAMP) AS source_modified_at, rows, file_rows,
  rows - file_rows AS repeats,
  source_modified_at > min(source_modified_at) OVER (PARTITION BY entity, source_file) AS ignored
FROM v"""

# The 26 rules in DuckDB's dialect: (dataset, rule, severity, predicate, rows it sees).
_RULE_CHECKS = (
    ("silver_customers", "customer_id_no_nulo", "fail", "customer_id IS NOT NULL", "dedup_customers"),
    ("silver_customers", "segmento_permitido", "drop", "segment IN ('Retail', 'Premium')", "dedup_customers"),
    ("silver_customers", "email_formato_valido", "warn",
     "regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')", "dedup_customers"),
    ("silver_products", "product_id_no_nulo", "fail", "product_id IS NOT NULL", "dedup_products"),
    ("silver_products", "precio_unitario_positivo", "drop", "unit_price > 0", "dedup_products"),
    ("silver_products", "stock_no_negativo", "warn", "stock >= 0", "dedup_products"),
    ("silver_orders", "order_id_no_nulo", "fail", "order_id IS NOT NULL", "dedup_orders"),
    ("silver_orders", "estado_pedido_permitido", "drop",
     "status IN ('completado', 'en_proceso', 'cancelado')", "dedup_orders"),
    ("silver_orders", "total_pedido_no_negativo", "warn", "order_total >= 0", "dedup_orders"),
    ("silver_order_lines", "order_item_id_no_nulo", "fail", "order_item_id IS NOT NULL", "dedup_lines"),
    ("silver_order_lines", "cantidad_positiva", "drop", "quantity > 0", "dedup_lines"),
    ("silver_order_lines", "order_id_no_nulo", "drop", "order_id IS NOT NULL", "dedup_lines"),
    ("silver_order_lines", "product_id_no_nulo", "drop", "product_id IS NOT NULL", "dedup_lines"),
    ("silver_order_lines", "descuento_en_rango", "warn", "discount BETWEEN 0 AND 1", "dedup_lines"),
    ("dim_customer", "customer_key_no_nulo", "fail", "customer_key IS NOT NULL", "dim_customer"),
    ("dim_customer", "segmento_dimension_valido", "warn", "segment IN ('Retail', 'Premium')", "dim_customer"),
    ("dim_product", "product_key_no_nulo", "fail", "product_key IS NOT NULL", "dim_product"),
    ("dim_product", "precio_lista_positivo", "warn", "list_price > 0", "dim_product"),
    ("dim_date", "date_key_no_nulo", "fail", "date_key IS NOT NULL", "dim_date"),
    ("dim_date", "anio_valido", "warn", "year >= 2020", "dim_date"),
    ("fact_sales", "llaves_dimensionales_presentes", "fail",
     "customer_key IS NOT NULL AND product_key IS NOT NULL AND date_key IS NOT NULL", "fact_joined"),
    ("fact_sales", "cantidad_fact_positiva", "drop", "quantity > 0", "fact_joined"),
    ("fact_sales", "precio_fact_positivo", "drop", "unit_price > 0", "fact_joined"),
    ("fact_sales", "descuento_fact_en_rango", "drop", "discount >= 0 AND discount <= 1", "fact_joined"),
    ("fact_sales", "monto_total_no_negativo", "drop", "net_amount >= 0", "fact_joined"),
    ("fact_sales", "total_cabecera_no_negativo", "warn", "order_total >= 0", "fact_joined"),
)

EXPECT_METRICS_SQL = _over_star("\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, '{r}' AS rule, '{sev}' AS severity, "
    f"count(*) FILTER (WHERE coalesce({p}, false)) AS passed, "
    f"count(*) FILTER (WHERE NOT coalesce({p}, false)) AS failed FROM {t}"
    for d, r, sev, p, t in _RULE_CHECKS))

# Typing rules of the eight typed source columns, over bronze rows.
_TYPED_CHECKS = (
    ("customers", "signup_date", "bronze_customers",
     "CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(signup_date AS DATE) END"),
    ("products", "unit_price", "bronze_products",
     "CASE WHEN regexp_full_match(trim(unit_price, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+([.][0-9]+)?') "
     "THEN try_cast(trim(unit_price, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(18,2)) END"),
    ("products", "stock", "bronze_products",
     "CASE WHEN regexp_full_match(trim(stock, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') "
     "THEN try_cast(trim(stock, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END"),
    ("orders", "order_date", "bronze_orders",
     "CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(order_date AS DATE) END"),
    ("orders", "order_total", "bronze_orders",
     "CASE WHEN regexp_full_match(trim(order_total, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+([.][0-9]+)?') "
     "THEN try_cast(trim(order_total, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(18,2)) END"),
    ("order_lines", "quantity", "bronze_order_lines",
     "CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') "
     "THEN try_cast(trim(quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END"),
    ("order_lines", "unit_price", "bronze_order_lines",
     "CASE WHEN regexp_full_match(trim(unit_price, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+([.][0-9]+)?') "
     "THEN try_cast(trim(unit_price, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(18,2)) END"),
    ("order_lines", "discount", "bronze_order_lines",
     "CASE WHEN regexp_full_match(trim(discount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+([.][0-9]+)?') "
     "THEN try_cast(trim(discount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(9,4)) END"),
)

UNPARSEABLE_VALUES_SQL = _over_star("\nUNION ALL\n".join(
    f"SELECT '{e}' AS entity, '{c}' AS column_name, count({c}) AS non_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({typed}) IS NULL) AS failed, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND ({typed}) IS NULL) AS failed_distinct "
    f"FROM {t}"
    for e, c, t, typed in _TYPED_CHECKS))

# Name of each batch job -> its reference SQL.
# The warehouse rebuilt from every file as it now stands.
REFRESHED_STAR_SQL = STAR_SCHEMA_SQL.replace("min(source_modified_at)", "max(source_modified_at)")
# The warehouse of the last copy of every key, from all versions of all files.
CORRECTED_STAR_SQL = STAR_SCHEMA_SQL.replace(
    "SELECT source_file, min(source_modified_at) AS source_modified_at", "SELECT source_file, source_modified_at").replace(
    "GROUP BY 1)", "GROUP BY ALL)").replace(
    "ORDER BY source_modified_at, source_file, source_row)",
    "ORDER BY source_modified_at DESC, source_file DESC, source_row DESC)")

APPLY_CORRECTIONS_SQL = CORRECTED_STAR_SQL + "\nSELECT * FROM fact_sales"

FULL_REFRESH_IMPACT_SQL = f"""
WITH old AS ({STAR_SCHEMA_SQL} SELECT * FROM fact_sales),
now AS ({REFRESHED_STAR_SQL} SELECT * FROM fact_sales),
compared AS (
  SELECT coalesce(o.sales_key, n.sales_key) AS sales_key,
    CASE WHEN o.sales_key IS NULL THEN 'added' WHEN n.sales_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([{", ".join(
        f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in FACT_COLUMNS[1:])}],
      lambda c: c IS NOT NULL) AS differing,
    o.net_amount AS net_before, n.net_amount AS net_after
  FROM old o FULL JOIN now n ON o.sales_key = n.sales_key)
SELECT sales_key, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns,
  net_before, net_after
FROM compared WHERE len(differing) > 0"""

MISSING_SALES_LINES_SQL = _over_star("""
SELECT l.order_item_id, l.order_id, l.product_id,
  CASE
    WHEN l.order_item_id NOT IN (SELECT order_item_id FROM silver_order_lines) THEN 'line_rejected'
    WHEN NOT EXISTS (FROM bronze_orders b WHERE b.order_id = l.order_id) THEN 'order_missing'
    WHEN o.order_id IS NULL THEN 'order_rejected'
    WHEN o.order_date IS NULL THEN 'order_undated'
    WHEN NOT EXISTS (FROM bronze_customers b WHERE b.customer_id = o.customer_id) THEN 'customer_missing'
    WHEN NOT EXISTS (FROM silver_customers s WHERE s.customer_id = o.customer_id) THEN 'customer_rejected'
    WHEN NOT EXISTS (FROM bronze_products b WHERE b.product_id = l.product_id) THEN 'product_missing'
    WHEN NOT EXISTS (FROM silver_products s WHERE s.product_id = l.product_id) THEN 'product_rejected'
    ELSE 'fact_rejected' END AS reason,
  CAST(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * CAST(1 - l.discount AS DECIMAL(10,4)) AS DECIMAL(18,2)) AS lost_amount
FROM dedup_lines l LEFT JOIN silver_orders o USING (order_id)
WHERE l.order_item_id NOT IN (SELECT sales_key FROM fact_sales)""")

DIM_CUSTOMER_HISTORY_SQL = _over_star("""
, copies AS (
  SELECT *, row(first_name, last_name, email, city, country, signup_date, segment)::VARCHAR AS attributes
  FROM typed_customers WHERE customer_id IS NOT NULL AND segment IN ('Retail', 'Premium')
  QUALIFY row_number() OVER (PARTITION BY customer_id, source_modified_at ORDER BY source_file DESC, source_row DESC) = 1),
starts AS (
  SELECT * FROM copies
  QUALIFY lag(attributes) OVER (PARTITION BY customer_id ORDER BY source_modified_at) IS DISTINCT FROM attributes)
SELECT customer_id AS customer_key, source_modified_at AS valid_from,
  lead(source_modified_at) OVER (PARTITION BY customer_id ORDER BY source_modified_at) AS valid_to,
  lead(source_modified_at) OVER (PARTITION BY customer_id ORDER BY source_modified_at) IS NULL AS is_current,
  first_name, last_name, email, city, country, signup_date, segment
FROM starts""")

LIST_PRICE_AT_SALE_SQL = _over_star("""
, copies AS (
  SELECT product_id, unit_price AS price, CAST(source_modified_at AT TIME ZONE 'UTC' AS DATE) AS day,
    row_number() OVER (PARTITION BY product_id ORDER BY source_modified_at, source_file, source_row) AS place
  FROM typed_products WHERE unit_price > 0)
SELECT *, 1 - CAST(unit_price AS DOUBLE) / CAST(list_price_then AS DOUBLE) AS reduction
FROM (
  SELECT f.sales_key, f.product_key, f.order_date, f.unit_price,
    coalesce(arg_max(c.price, c.place) FILTER (c.day <= f.order_date), arg_min(c.price, c.place)) AS list_price_then,
    arg_max(c.price, c.place) AS list_price_now
  FROM fact_sales f JOIN copies c ON c.product_id = f.product_key
  GROUP BY f.sales_key, f.product_key, f.order_date, f.unit_price)""")

DAILY_SALES_RESTATEMENT_SQL = _over_star("""
, known AS (
  SELECT f.order_date, f.net_amount,
    greatest(l.source_modified_at, o.source_modified_at, c.source_modified_at, p.source_modified_at) AS known_at
  FROM fact_sales f JOIN silver_order_lines l ON l.order_item_id = f.sales_key
    JOIN silver_orders o ON o.order_id = f.order_id JOIN silver_customers c ON c.customer_id = f.customer_key
    JOIN silver_products p ON p.product_id = f.product_key),
days AS (
  SELECT order_date,
    coalesce(sum(net_amount) FILTER (CAST(known_at AT TIME ZONE 'UTC' AS DATE) - order_date <= 3), 0) AS sales_at_close,
    count(*) FILTER (CAST(known_at AT TIME ZONE 'UTC' AS DATE) - order_date <= 3) AS lines_at_close,
    sum(net_amount) AS sales_final, count(*) AS lines_final, max(known_at) AS last_change_at
  FROM known GROUP BY order_date)
SELECT order_date, sales_at_close, lines_at_close, sales_final, lines_final,
  sales_final - sales_at_close AS restated,
  CAST(sales_final - sales_at_close AS DOUBLE) / nullif(CAST(sales_final AS DOUBLE), 0) AS restated_share,
  last_change_at
FROM days""")

CUSTOMER_LIFETIME_VALUE_SQL = _over_star("""
, active AS (SELECT DISTINCT customer_key, year(order_date) * 12 + month(order_date) AS m FROM fact_sales),
span AS (SELECT max(m) AS latest FROM active),
states AS (
  SELECT customer_key, moment, moment - max(m) AS idle, count(*) > 1 AS again
  FROM (SELECT customer_key, unnest(range(first_month, latest + 1)) AS moment
        FROM (SELECT customer_key, min(m) AS first_month FROM active GROUP BY 1), span)
    JOIN active USING (customer_key)
  WHERE m <= moment GROUP BY customer_key, moment),
retention AS (
  SELECT idle, again, h, avg(CASE WHEN a.m IS NULL THEN 0.0 ELSE 1.0 END) AS chance
  FROM states s CROSS JOIN range(1, 13) AS ahead(h)
    LEFT JOIN active a ON a.customer_key = s.customer_key AND a.m = s.moment + h
  WHERE s.moment + h <= (SELECT latest FROM span) GROUP BY ALL),
expected AS (SELECT idle, again, sum(chance) AS months FROM retention GROUP BY ALL),
bought AS (
  SELECT customer_key, count(DISTINCT year(order_date) * 12 + month(order_date)) AS active_months,
    CAST(sum(net_amount) AS DOUBLE) AS sales FROM fact_sales GROUP BY 1)
SELECT customer_key, CAST(s.idle AS INTEGER) AS idle_months, s.again AS repeat_buyer, active_months,
  sales / active_months AS monthly_value, coalesce(e.months, 0) AS expected_months,
  sales / active_months * coalesce(e.months, 0) AS expected_sales
FROM bought JOIN states s USING (customer_key) LEFT JOIN expected e ON e.idle = s.idle AND e.again = s.again
WHERE s.moment = (SELECT latest FROM span)""")

PRODUCT_AFFINITY_BY_SEGMENT_SQL = _over_star("""
, baskets AS (
  SELECT DISTINCT f.order_id, f.product_key, c.segment FROM fact_sales f JOIN dim_customer c USING (customer_key)),
both_segments AS (SELECT * FROM baskets UNION ALL SELECT order_id, product_key, 'all' FROM baskets),
orders AS (SELECT segment, count(DISTINCT order_id) AS n FROM both_segments GROUP BY 1),
items AS (SELECT segment, product_key, count(*) AS n FROM both_segments GROUP BY ALL),
pairs AS (
  SELECT a.segment, a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
  FROM both_segments a JOIN both_segments b USING (order_id, segment) WHERE a.product_key < b.product_key GROUP BY ALL),
lifts AS (
  SELECT p.*, CAST(orders_together AS DOUBLE) * o.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
  FROM pairs p JOIN orders o USING (segment)
    JOIN items a ON a.segment = p.segment AND a.product_key = product_a
    JOIN items b ON b.segment = p.segment AND b.product_key = product_b)
SELECT s.segment, s.product_a, s.product_b, s.orders_together, s.lift AS segment_lift, w.lift AS overall_lift,
  s.lift / w.lift AS lift_ratio
FROM lifts s JOIN lifts w ON w.segment = 'all' AND w.product_a = s.product_a AND w.product_b = s.product_b
WHERE s.segment <> 'all' AND s.orders_together >= 2""")

REFERENCE_SQL = {
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_sales": FACT_SALES_SQL,
    "report_kpis": REPORT_KPIS_SQL,
    "report_daily_trend": REPORT_DAILY_TREND_SQL,
    "report_by_category": REPORT_BY_CATEGORY_SQL,
    "report_by_channel": REPORT_BY_CHANNEL_SQL,
    "report_by_segment": REPORT_BY_SEGMENT_SQL,
    "report_by_country": REPORT_BY_COUNTRY_SQL,
    "report_top_customers": REPORT_TOP_CUSTOMERS_SQL,
    "report_by_city": REPORT_BY_CITY_SQL,
    "report_product_ranking": REPORT_PRODUCT_RANKING_SQL,
    "report_subcategory_ranking": REPORT_SUBCATEGORY_RANKING_SQL,
    "report_inventory": REPORT_INVENTORY_SQL,
    "report_by_status": REPORT_BY_STATUS_SQL,
    "report_discount_impact": REPORT_DISCOUNT_IMPACT_SQL,
    "report_reconciliation": REPORT_RECONCILIATION_SQL,
    "report_star_coverage": REPORT_STAR_COVERAGE_SQL,
    "report_monthly_trend": REPORT_MONTHLY_TREND_SQL,
    "report_weekly_trend": REPORT_WEEKLY_TREND_SQL,
    "report_channel_by_month": REPORT_CHANNEL_BY_MONTH_SQL,
    "report_country_category_rollup": REPORT_COUNTRY_CATEGORY_ROLLUP_SQL,
    "reconciliation_by_month": RECONCILIATION_BY_MONTH_SQL,
    "status_by_channel": STATUS_BY_CHANNEL_SQL,
    "day_of_week_profile": DAY_OF_WEEK_PROFILE_SQL,
    "discount_by_category": DISCOUNT_BY_CATEGORY_SQL,
    "order_size_distribution": ORDER_SIZE_DISTRIBUTION_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "new_vs_returning_customers": NEW_VS_RETURNING_CUSTOMERS_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "top_customers_per_country": TOP_CUSTOMERS_PER_COUNTRY_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "category_share_by_segment": CATEGORY_SHARE_BY_SEGMENT_SQL,
    "product_abc_classes": PRODUCT_ABC_CLASSES_SQL,
    "basket_pairs": BASKET_PAIRS_SQL,
    "product_running_total": PRODUCT_RUNNING_TOTAL_SQL,
    "daily_moving_average": DAILY_MOVING_AVERAGE_SQL,
    "price_deviation": PRICE_DEVIATION_SQL,
    "supplier_performance": SUPPLIER_PERFORMANCE_SQL,
    "orders_without_lines": ORDERS_WITHOUT_LINES_SQL,
    "audit_orphan_keys": AUDIT_ORPHAN_KEYS_SQL,
    "audit_late_arrivals": AUDIT_LATE_ARRIVALS_SQL,
    "audit_late_orders": AUDIT_LATE_ORDERS_SQL,
    "audit_row_counts": AUDIT_ROW_COUNTS_SQL,
    "expect_metrics": EXPECT_METRICS_SQL,
    "unparseable_values": UNPARSEABLE_VALUES_SQL,
    "full_refresh_impact": FULL_REFRESH_IMPACT_SQL,
    "missing_sales_lines": MISSING_SALES_LINES_SQL,
    "list_price_at_sale": LIST_PRICE_AT_SALE_SQL,
    "daily_sales_restatement": DAILY_SALES_RESTATEMENT_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "product_affinity_by_segment": PRODUCT_AFFINITY_BY_SEGMENT_SQL,
}
