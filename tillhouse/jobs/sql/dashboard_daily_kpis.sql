SELECT report_date, coalesce(items_sold, 0)::BIGINT AS items_sold, coalesce(day_revenue, 0) AS revenue,
    coalesce(sum(day_revenue) OVER (ORDER BY report_date RANGE INTERVAL 6 DAY PRECEDING), 0) AS revenue_7d,
    coalesce(orders, 0)::BIGINT AS feed_orders, coalesce(paid, 0)::BIGINT AS paid_orders,
    coalesce(lost, 0) / orders AS lost_share
FROM (
    SELECT sale_date AS report_date, sum(items_sold) AS items_sold, sum(revenue) AS day_revenue
    FROM fct_daily_sales WHERE sale_date IS NOT NULL GROUP BY 1
)
FULL JOIN (
    SELECT order_date AS report_date, sum(order_count) AS orders,
        sum(order_count) FILTER (status = 'pago') AS paid,
        sum(order_count) FILTER (status IN ('cancelado', 'reembolsado')) AS lost
    FROM mart_order_status_daily GROUP BY 1
) USING (report_date)
