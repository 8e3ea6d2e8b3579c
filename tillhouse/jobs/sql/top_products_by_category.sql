SELECT sale_month, i.category,
    (row_number() OVER (PARTITION BY sale_month, i.category ORDER BY sum(amount) DESC, product_id))::INT
        AS revenue_rank,
    product_id, product_name, sum(quantity)::BIGINT AS units_sold,
    round(sum(amount), 2)::DECIMAL(38, 2) AS revenue
FROM labelled_items i
LEFT JOIN dim_products USING (product_id)
WHERE item_ts IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
GROUP BY sale_month, i.category, product_id, product_name
QUALIFY revenue_rank <= 10
