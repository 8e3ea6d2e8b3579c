SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (VALUES
    ('unique', 'stg_customers.customer_id', 'error',
        (SELECT count(customer_id) FROM (SELECT customer_id FROM stg_customers GROUP BY 1 HAVING count(*) > 1))),
    ('not_null', 'stg_customers.customer_id', 'error',
        (SELECT count(*) - count(customer_id) FROM stg_customers)),
    ('unique', 'stg_products.product_id', 'error',
        (SELECT count(product_id) FROM (SELECT product_id FROM stg_products GROUP BY 1 HAVING count(*) > 1))),
    ('not_null', 'stg_products.product_id', 'error',
        (SELECT count(*) - count(product_id) FROM stg_products)),
    ('unique', 'stg_orders.order_id', 'error',
        (SELECT count(order_id) FROM (SELECT order_id FROM stg_orders GROUP BY 1 HAVING count(*) > 1))),
    ('not_null', 'stg_orders.order_id', 'error',
        (SELECT count(*) - count(order_id) FROM stg_orders)),
    ('unique', 'stg_order_items.item_id', 'error',
        (SELECT count(item_id) FROM (SELECT item_id FROM stg_order_items GROUP BY 1 HAVING count(*) > 1))),
    ('not_null', 'stg_order_items.item_id', 'error',
        (SELECT count(*) - count(item_id) FROM stg_order_items)),
    ('unique', 'dim_customers.customer_id', 'error',
        (SELECT count(customer_id) FROM (SELECT customer_id FROM dim_customers GROUP BY 1 HAVING count(*) > 1))),
    ('not_null', 'dim_customers.customer_id', 'error',
        (SELECT count(*) - count(customer_id) FROM dim_customers)),
    ('unique', 'dim_products.product_id', 'error',
        (SELECT count(product_id) FROM (SELECT product_id FROM dim_products GROUP BY 1 HAVING count(*) > 1))),
    ('not_null', 'dim_products.product_id', 'error',
        (SELECT count(*) - count(product_id) FROM dim_products)),
    ('not_null', 'stg_products.list_price', 'error',
        (SELECT count(*) - count(list_price) FROM stg_products)),
    ('not_null', 'stg_competitor_prices.price', 'error',
        (SELECT count(*) - count(price) FROM stg_competitor_prices)),
    ('not_null', 'fct_daily_sales.sale_date', 'error',
        (SELECT count(*) - count(sale_date) FROM fct_daily_sales)),
    ('not_null', 'fct_daily_sales.revenue', 'error',
        (SELECT count(*) - count(revenue) FROM fct_daily_sales)),
    ('not_null', 'mart_order_status_daily.order_date', 'error',
        (SELECT count(*) - count(order_date) FROM mart_order_status_daily)),
    ('not_null', 'mart_price_gap.category', 'error',
        (SELECT count(*) - count(category) FROM mart_price_gap)),
    ('non_negative', 'stg_order_items', 'error',
        (SELECT count(*) FROM dq_negative_items)),
    ('accepted_values', 'stg_orders.status', 'warn',
        (SELECT count(*) FROM dq_unknown_statuses)),
    ('relationships', 'stg_order_items.product_id', 'warn',
        (SELECT count(*) FROM dq_orphan_items WHERE column_name = 'product_id')),
    ('relationships', 'stg_order_items.customer_id', 'warn',
        (SELECT count(*) FROM dq_orphan_items WHERE column_name = 'customer_id')),
    ('shared_tax_id', 'stg_customers.tax_id', 'warn',
        (SELECT count(*) FROM dq_shared_tax_ids))
) tests (test_name, target, severity, failures)
