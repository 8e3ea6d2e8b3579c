SELECT ingestion_date, count(*) AS row_count,
    count(*) - count(customer_id) AS null_customers, count(*) - count(product_id) AS null_products,
    ((10000 * (null_customers + null_products) + row_count) // (2 * row_count) * 0.0001)::DECIMAL(5, 4) AS null_rate,
    10 * (null_customers + null_products) <= 6 * row_count AS passed
FROM raw_orders
GROUP BY ingestion_date
