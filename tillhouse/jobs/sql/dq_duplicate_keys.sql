SELECT 'raw_customers' AS table_name, ingestion_date, customer_id AS key_value, count(*) AS row_count,
    count(DISTINCT (customer_name, tax_id, email, city, state_code, signup_date, segment)) AS variants
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_products' AS table_name, ingestion_date, product_id AS key_value, count(*) AS row_count,
    count(DISTINCT (product_name, category, list_price, active)) AS variants
FROM raw_products WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_orders' AS table_name, ingestion_date, order_id AS key_value, count(*) AS row_count,
    count(DISTINCT (customer_id, product_id, quantity, unit_price, status, order_ts, updated_at)) AS variants
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_order_items' AS table_name, ingestion_date, item_id AS key_value, count(*) AS row_count,
    count(DISTINCT (order_id, customer_id, product_id, item_ts, quantity, unit_price)) AS variants
FROM raw_order_items WHERE item_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
