-- The staged items over the loads up to the end of May.
SELECT item_id, order_id, customer_id, product_id, item_ts, quantity, unit_price, ingestion_date
FROM typed_items
WHERE item_id IS NOT NULL AND place_in_load = 1 AND ingestion_date <= DATE '2025-05-31'
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY item_id)
