SELECT item_id, 'product_id' AS column_name, product_id AS missing_id
FROM stg_order_items ANTI JOIN stg_products USING (product_id) WHERE product_id IS NOT NULL
UNION ALL
SELECT item_id, 'customer_id', customer_id
FROM stg_order_items ANTI JOIN stg_customers USING (customer_id) WHERE customer_id IS NOT NULL
