SELECT CASE grouping(sale_month, category, segment)
        WHEN 0 THEN 'segment' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
    sale_month, category, segment, count(*) AS items_sold,
    count(DISTINCT product_id) AS distinct_products, count(DISTINCT customer_id) AS distinct_customers,
    round(sum(amount), 2)::DECIMAL(38, 2) AS revenue
FROM labelled_items
WHERE item_ts IS NOT NULL
GROUP BY ROLLUP (sale_month, category, segment)
HAVING count(*) > 0
