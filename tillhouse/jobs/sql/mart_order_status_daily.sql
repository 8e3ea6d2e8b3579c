SELECT order_ts::DATE AS order_date, status, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    round(sum(quantity::DECIMAL(20, 0) * unit_price), 2)::DECIMAL(38, 2) AS revenue
FROM stg_orders
WHERE order_ts IS NOT NULL
GROUP BY ALL
