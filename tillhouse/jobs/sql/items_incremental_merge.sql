SELECT now.*,
    CASE WHEN earlier.item_id IS NULL THEN 'inserted'
         WHEN now.ingestion_date = earlier.ingestion_date THEN 'untouched'
         WHEN (now.order_id, now.customer_id, now.product_id, now.item_ts, now.quantity, now.unit_price)
             IS DISTINCT FROM (earlier.order_id, earlier.customer_id, earlier.product_id,
                               earlier.item_ts, earlier.quantity, earlier.unit_price) THEN 'updated'
         ELSE 'refreshed' END AS outcome
FROM stg_order_items now
LEFT JOIN items_until_may earlier USING (item_id)
