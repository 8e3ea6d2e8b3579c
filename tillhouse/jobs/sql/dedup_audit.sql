SELECT table_name, ingestion_date, count(*) AS row_count, count(*) - count(key_value) AS null_key_rows,
    count(key_value) FILTER (place_overall = 1) AS kept_rows,
    count(key_value) FILTER (place_overall IS DISTINCT FROM 1) AS superseded_rows,
    count(key_value) FILTER (place_overall = 1 AND rivals > 1) AS contested_keys
FROM (
    SELECT 'raw_customers' AS table_name, ingestion_date, customer_id AS key_value, place_overall,
        count(DISTINCT (raw.customer_name, raw.tax_id, raw.email,
                        raw.city, raw.state_code, raw.signup_date, raw.segment))
            OVER (PARTITION BY customer_id, ingestion_date, raw.signup_date) AS rivals
    FROM typed_customers
    UNION ALL
    SELECT 'raw_products' AS table_name, ingestion_date, product_id AS key_value, place_overall,
        count(DISTINCT (raw.product_name, raw.category, raw.list_price,
                        raw.active))
            OVER (PARTITION BY product_id, ingestion_date) AS rivals
    FROM typed_products
    UNION ALL
    SELECT 'raw_orders' AS table_name, ingestion_date, order_id AS key_value, place_overall,
        count(DISTINCT (raw.customer_id, raw.product_id, raw.quantity,
                        raw.unit_price, raw.status, raw.order_ts, raw.updated_at))
            OVER (PARTITION BY order_id, ingestion_date, raw.updated_at) AS rivals
    FROM typed_orders
    UNION ALL
    SELECT 'raw_order_items' AS table_name, ingestion_date, item_id AS key_value, place_overall,
        count(DISTINCT (raw.order_id, raw.customer_id, raw.product_id,
                        raw.item_ts, raw.quantity, raw.unit_price))
            OVER (PARTITION BY item_id, ingestion_date) AS rivals
    FROM typed_items
)
GROUP BY ALL
