WITH dates AS (
    SELECT ingestion_date AS d FROM raw_customers
    UNION SELECT ingestion_date FROM raw_products
    UNION SELECT ingestion_date FROM raw_order_items
    UNION SELECT ingestion_date FROM raw_orders
    UNION SELECT ingestion_date FROM raw_competitor_prices
), sizes (table_name, ingestion_date, row_count) AS (
    SELECT 'raw_customers', d,
        (SELECT count(*) FROM raw_customers WHERE ingestion_date = d) FROM dates
    UNION ALL SELECT 'raw_products', d,
        (SELECT count(*) FROM raw_products WHERE ingestion_date = d) FROM dates
    UNION ALL SELECT 'raw_order_items', d,
        (SELECT count(*) FROM raw_order_items WHERE ingestion_date = d) FROM dates
    UNION ALL SELECT 'raw_orders', d,
        (SELECT count(*) FROM raw_orders WHERE ingestion_date = d) FROM dates
    UNION ALL SELECT 'raw_competitor_prices', d,
        (SELECT count(*) FROM raw_competitor_prices WHERE ingestion_date = d) FROM dates
)
SELECT sizes.*, earlier.row_count AS previous_rows,
    CASE WHEN sizes.row_count = 0 THEN 'missing'
         WHEN earlier.row_count IS NULL THEN 'first'
         WHEN 4 * sizes.row_count < 3 * earlier.row_count THEN 'short'
         WHEN 4 * sizes.row_count > 5 * earlier.row_count THEN 'surge'
         ELSE 'steady' END AS verdict
FROM sizes
ASOF LEFT JOIN (SELECT * FROM sizes WHERE row_count > 0) earlier
    ON sizes.table_name = earlier.table_name AND sizes.ingestion_date > earlier.ingestion_date
