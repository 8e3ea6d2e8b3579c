SELECT coalesce(o.sale_date, n.sale_date) AS sale_date, coalesce(o.category, n.category) AS category,
    coalesce(o.segment, n.segment) AS segment,
    CASE WHEN o.items_sold IS NULL THEN 'insert' WHEN n.items_sold IS NULL THEN 'delete'
         ELSE 'update' END AS change_type,
    o.items_sold AS old_items_sold, o.revenue AS old_revenue,
    n.items_sold AS new_items_sold, n.revenue AS new_revenue
FROM sales_until_may o
FULL JOIN fct_daily_sales n
    ON o.sale_date IS NOT DISTINCT FROM n.sale_date AND o.category = n.category AND o.segment = n.segment
WHERE o IS DISTINCT FROM n
