SELECT CASE WHEN item_id IS NULL THEN 'no_key'
            WHEN place_overall IS DISTINCT FROM 1 THEN 'superseded'
            WHEN item_ts IS NULL THEN 'undated'
            WHEN quantity IS NULL OR unit_price IS NULL THEN 'unpriced'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            ELSE 'clean' END AS bucket,
    count(*) AS row_count, sum(quantity)::BIGINT AS units,
    round(sum(quantity::DECIMAL(20, 0) * unit_price), 2)::DECIMAL(38, 2) AS revenue
FROM typed_items i
LEFT JOIN dim_products p ON i.product_id = p.product_id
LEFT JOIN dim_customers c ON i.customer_id = c.customer_id
GROUP BY bucket
