-- Staged items with their category, segment, day, month and exact amount.
SELECT i.*, item_ts::DATE AS sale_date, date_trunc('month', item_ts)::DATE AS sale_month,
    coalesce(p.category, 'sem_categoria') AS category, coalesce(c.segment, 'nao_informado') AS segment,
    quantity::DECIMAL(20, 0) * unit_price AS amount
FROM stg_order_items i
LEFT JOIN dim_products p ON i.product_id = p.product_id
LEFT JOIN dim_customers c ON i.customer_id = c.customer_id
