WITH models (model_name, row_count, ancestors) AS (VALUES
    ('stg_customers', (SELECT count(*) FROM stg_customers), []::VARCHAR[]),
    ('stg_products', (SELECT count(*) FROM stg_products), []::VARCHAR[]),
    ('stg_orders', (SELECT count(*) FROM stg_orders), []::VARCHAR[]),
    ('stg_order_items', (SELECT count(*) FROM stg_order_items), []::VARCHAR[]),
    ('stg_competitor_prices', (SELECT count(*) FROM stg_competitor_prices), []::VARCHAR[]),
    ('customer_history', (SELECT count(*) FROM customer_history), ['stg_customers']),
    ('dim_customers', (SELECT count(*) FROM dim_customers), ['customer_history', 'stg_customers']),
    ('dim_products', (SELECT count(*) FROM dim_products), ['stg_products']),
    ('fct_daily_sales', (SELECT count(*) FROM fct_daily_sales),
        ['stg_order_items', 'dim_products', 'stg_products', 'dim_customers', 'stg_customers']),
    ('mart_order_status_daily', (SELECT count(*) FROM mart_order_status_daily), ['stg_orders']),
    ('mart_price_gap', (SELECT count(*) FROM mart_price_gap),
        ['dim_products', 'stg_products', 'stg_competitor_prices'])
), failing AS (
    SELECT split_part(target, '.', 1) AS model, severity FROM model_test_report WHERE failures > 0
), judged AS (
    SELECT model_name, row_count,
        (SELECT count(*) FROM failing WHERE model = model_name) AS failing_tests,
        CASE WHEN EXISTS (FROM failing WHERE severity = 'error' AND list_contains(ancestors, model)) THEN 'skipped'
             WHEN EXISTS (FROM failing WHERE severity = 'error' AND model = model_name) THEN 'failed'
             WHEN EXISTS (FROM failing WHERE model = model_name) THEN 'warned'
             ELSE 'ok' END AS status
    FROM models
)
SELECT model_name, status, if(status = 'skipped', NULL, row_count) AS row_count,
    if(status = 'skipped', NULL, failing_tests) AS failing_tests
FROM judged
