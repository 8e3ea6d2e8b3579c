WITH months AS (
    SELECT as_of_date, date_trunc('month', item_ts)::DATE AS sale_month, count(*) AS items,
        round(sum(quantity::DECIMAL(20, 0) * unit_price), 2)::DECIMAL(38, 2) AS amount
    FROM items_as_of WHERE item_ts IS NOT NULL GROUP BY ALL
), reported AS (
    SELECT DISTINCT ingestion_date AS as_of_date, sale_month
    FROM (SELECT DISTINCT ingestion_date FROM raw_order_items) JOIN months ON months.as_of_date <= ingestion_date
)
SELECT as_of_date, sale_month, coalesce(items, 0) AS items_sold, coalesce(amount, 0) AS revenue,
    revenue - lag(coalesce(amount, 0)) OVER (PARTITION BY sale_month ORDER BY as_of_date) AS revenue_change
FROM reported LEFT JOIN months USING (as_of_date, sale_month)
