-- The warehouse tables (bronze, silver, gold) as DuckDB common table
-- expressions over the landed tables raw_customers, raw_products,
-- raw_orders and raw_order_lines. It states what the Spark plans compute,
-- in plain SQL, so tests can compare the two. A report query follows it.
WITH
first_customers AS (
  SELECT source_file, min(source_modified_at) AS source_modified_at FROM raw_customers GROUP BY 1),
bronze_customers AS (
  SELECT DISTINCT r.customer_id, r.first_name, r.last_name, r.email, r.city, r.country,
         r.signup_date, r.segment, r.source_file, r.source_modified_at, r.source_row
  FROM raw_customers r JOIN first_customers f USING (source_file, source_modified_at)),
first_products AS (
  SELECT source_file, min(source_modified_at) AS source_modified_at FROM raw_products GROUP BY 1),
bronze_products AS (
  SELECT DISTINCT r.product_id, r.product_name, r.category, r.subcategory, r.unit_price,
         r.supplier, r.stock, r.source_file, r.source_modified_at, r.source_row
  FROM raw_products r JOIN first_products f USING (source_file, source_modified_at)),
first_orders AS (
  SELECT source_file, min(source_modified_at) AS source_modified_at FROM raw_orders GROUP BY 1),
bronze_orders AS (
  SELECT DISTINCT r.order_id, r.customer_id, r.order_date, r.channel, r.status, r.order_total,
         r.source_file, r.source_modified_at, r.source_row
  FROM raw_orders r JOIN first_orders f USING (source_file, source_modified_at)),
first_lines AS (
  SELECT source_file, min(source_modified_at) AS source_modified_at FROM raw_order_lines GROUP BY 1),
bronze_order_lines AS (
  SELECT DISTINCT r.order_item_id, r.order_id, r.product_id, r.quantity, r.unit_price, r.discount,
         r.source_file, r.source_modified_at, r.source_row
  FROM raw_order_lines r JOIN first_lines f USING (source_file, source_modified_at)),
typed_customers AS (
  SELECT customer_id,
    array_to_string(list_transform(string_split(lower(trim(first_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name,
    array_to_string(list_transform(string_split(lower(trim(last_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
    lower(trim(email, ' ')) AS email,
    array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city,
    array_to_string(list_transform(string_split(lower(trim(country, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS country,
    CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(signup_date AS DATE) END AS signup_date,
    trim(segment, ' ') AS segment,
    source_file, source_modified_at, source_row
  FROM bronze_customers),
dedup_customers AS (
  SELECT * FROM typed_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_modified_at, source_file, source_row) = 1),
silver_customers AS (
  SELECT * EXCLUDE (source_row) FROM dedup_customers WHERE coalesce(segment IN ('Retail', 'Premium'), false)),
clean_products AS (
  SELECT *,
    regexp_replace(unit_price, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS price_text,
    regexp_replace(stock, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS stock_text
  FROM bronze_products),
typed_products AS (
  SELECT product_id,
    trim(product_name, ' ') AS product_name,
    array_to_string(list_transform(string_split(lower(trim(category, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS category,
    array_to_string(list_transform(string_split(lower(trim(subcategory, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS subcategory,
    CASE WHEN regexp_full_match(price_text, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price_text AS DECIMAL(18,2)) END AS unit_price,
    trim(supplier, ' ') AS supplier,
    CASE WHEN regexp_full_match(stock_text, '[+-]?[0-9]+') THEN try_cast(stock_text AS INTEGER) END AS stock,
    source_file, source_modified_at, source_row
  FROM clean_products),
dedup_products AS (
  SELECT * FROM typed_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_modified_at, source_file, source_row) = 1),
silver_products AS (
  SELECT * EXCLUDE (source_row) FROM dedup_products WHERE coalesce(unit_price > 0, false)),
clean_orders AS (
  SELECT *, regexp_replace(order_total, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS total_text
  FROM bronze_orders),
typed_orders AS (
  SELECT order_id, customer_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(order_date AS DATE) END AS order_date,
    lower(trim(channel, ' ')) AS channel,
    lower(trim(status, ' ')) AS status,
    CASE WHEN regexp_full_match(total_text, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(total_text AS DECIMAL(18,2)) END AS order_total,
    source_file, source_modified_at, source_row
  FROM clean_orders),
dedup_orders AS (
  SELECT * FROM typed_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_modified_at, source_file, source_row) = 1),
silver_orders AS (
  SELECT * EXCLUDE (source_row) FROM dedup_orders
  WHERE coalesce(status IN ('completado', 'en_proceso', 'cancelado'), false)),
clean_lines AS (
  SELECT *,
    regexp_replace(quantity, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS qty_text,
    regexp_replace(unit_price, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS price_text,
    regexp_replace(discount, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS discount_text
  FROM bronze_order_lines),
typed_lines AS (
  SELECT order_item_id, order_id, product_id,
    CASE WHEN regexp_full_match(qty_text, '[+-]?[0-9]+') THEN try_cast(qty_text AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(price_text, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price_text AS DECIMAL(18,2)) END AS unit_price,
    CASE WHEN regexp_full_match(discount_text, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(discount_text AS DECIMAL(9,4)) END AS discount,
    source_file, source_modified_at, source_row
  FROM clean_lines),
dedup_lines AS (
  SELECT * FROM typed_lines
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY source_modified_at, source_file, source_row) = 1),
silver_order_lines AS (
  SELECT * EXCLUDE (source_row) FROM dedup_lines
  WHERE coalesce(quantity > 0, false) AND order_id IS NOT NULL AND product_id IS NOT NULL),
dim_customer AS (
  SELECT customer_id AS customer_key, customer_id, first_name, last_name,
    concat_ws(' ', first_name, last_name) AS full_name,
    email, city, country, signup_date, segment
  FROM silver_customers),
dim_product AS (
  SELECT product_id AS product_key, product_id, product_name, category, subcategory,
    unit_price AS list_price, supplier, stock
  FROM silver_products),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
    d AS calendar_date,
    CAST(year(d) AS INTEGER) AS year,
    CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month,
    monthname(d) AS month_name,
    CAST(day(d) AS INTEGER) AS day_of_month,
    CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
    dayname(d) AS day_name,
    CAST(weekofyear(d) AS INTEGER) AS week_of_year
  FROM (SELECT DISTINCT order_date AS d FROM silver_orders WHERE order_date IS NOT NULL)),
fact_joined AS (
  SELECT l.order_item_id AS sales_key, l.order_item_id, l.order_id,
    o.customer_id AS customer_key, l.product_id AS product_key,
    CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_key,
    o.order_date, o.channel, o.status, l.quantity, l.unit_price, l.discount,
    CAST(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * CAST(1 - l.discount AS DECIMAL(10,4)) AS DECIMAL(18,2)) AS net_amount,
    o.order_total
  FROM silver_order_lines l JOIN silver_orders o ON l.order_id = o.order_id
  WHERE o.customer_id IN (SELECT customer_key FROM dim_customer)
    AND l.product_id IN (SELECT product_key FROM dim_product)
    AND o.order_date IN (SELECT calendar_date FROM dim_date)),
fact_sales AS (
  SELECT * FROM fact_joined
  WHERE coalesce(quantity > 0, false) AND coalesce(unit_price > 0, false)
    AND coalesce(discount >= 0 AND discount <= 1, false) AND coalesce(net_amount >= 0, false))
