SELECT ingestion_date, from_status, status AS to_status, count(*) AS order_count,
    round(sum(quantity::DECIMAL(20, 0) * unit_price), 2)::DECIMAL(38, 2) AS revenue
FROM (
    SELECT *, lag(status) OVER in_time AS from_status, row_number() OVER in_time AS sighting
    FROM typed_orders WHERE order_id IS NOT NULL AND place_in_load = 1
    WINDOW in_time AS (PARTITION BY order_id ORDER BY ingestion_date)
)
WHERE sighting > 1 AND status IS DISTINCT FROM from_status
GROUP BY ALL
