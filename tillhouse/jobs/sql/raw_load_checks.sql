WITH loads AS (
    SELECT ingestion_date, 'customers_not_empty' AS check_name, 0 AS null_keys FROM raw_customers
    UNION ALL SELECT ingestion_date, 'products_not_empty', 0 FROM raw_products
    UNION ALL SELECT ingestion_date, 'items_volume', 0 FROM raw_order_items
    UNION ALL SELECT ingestion_date, 'prices_min_rows', 0 FROM raw_competitor_prices
    UNION ALL SELECT ingestion_date, 'orders_null_rate', (customer_id IS NULL)::INT + (product_id IS NULL)::INT
    FROM raw_orders
), counted AS (
    SELECT ingestion_date, check_name, severity, count(null_keys) AS row_count, sum(null_keys) AS nulls
    FROM (SELECT DISTINCT ingestion_date FROM loads)
    CROSS JOIN (VALUES ('customers_not_empty', 'error'), ('products_not_empty', 'error'),
        ('items_volume', 'error'), ('prices_min_rows', 'warn'), ('orders_null_rate', 'warn')
    ) checks (check_name, severity)
    LEFT JOIN loads USING (ingestion_date, check_name)
    GROUP BY ALL
)
SELECT ingestion_date, check_name, severity, row_count,
    CASE WHEN check_name = 'orders_null_rate' THEN
        coalesce((10000 * nulls + row_count) // nullif(2 * row_count, 0) * 0.0001, 1)::DECIMAL(5, 4)
    END AS null_rate,
    CASE check_name
        WHEN 'prices_min_rows' THEN row_count >= 5
        WHEN 'items_volume' THEN 1000 * row_count >= 999 * (SELECT count(*) FROM src_order_items)
        WHEN 'orders_null_rate' THEN coalesce(10 * nulls <= 6 * row_count, false)
        ELSE row_count > 0 END AS passed
FROM counted
