-- The staged items as they stood after each load.
SELECT run.ingestion_date AS as_of_date, item_id, order_id, customer_id, product_id, item_ts, quantity, unit_price
FROM (SELECT DISTINCT ingestion_date FROM raw_order_items) run
JOIN typed_items seen ON seen.ingestion_date <= run.ingestion_date
WHERE item_id IS NOT NULL AND place_in_load = 1
QUALIFY seen.ingestion_date = max(seen.ingestion_date) OVER (PARTITION BY run.ingestion_date, item_id)
