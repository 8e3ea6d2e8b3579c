SELECT date_trunc('month', item_ts)::DATE AS sale_month, coalesce(category, 'sem_categoria') AS category,
    count(*) AS items_sold, count(*) FILTER (unit_price < list_price) AS discounted_items,
    round(sum(quantity::DECIMAL(20, 0) * unit_price), 2)::DECIMAL(38, 2) AS paid_revenue,
    round(sum(quantity::DECIMAL(20, 0) * list_price), 2)::DECIMAL(38, 2) AS list_revenue,
    sum(quantity::DECIMAL(20, 0) * unit_price) / sum(quantity::DECIMAL(20, 0) * list_price) AS paid_share
FROM stg_order_items i
JOIN (SELECT *, min(valid_from) OVER (PARTITION BY product_id) AS first_from FROM product_price_history) v
    ON i.product_id = v.product_id
    AND valid_from <= greatest(item_ts, first_from) AND item_ts < coalesce(valid_to, 'infinity')
WHERE item_ts IS NOT NULL AND quantity > 0 AND unit_price >= 0 AND list_price != 0
GROUP BY 1, 2
