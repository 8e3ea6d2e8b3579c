SELECT item_id, order_id, customer_id, product_id, item_ts, quantity, unit_price, ingestion_date
FROM typed_items
WHERE item_id IS NOT NULL AND place_overall = 1
