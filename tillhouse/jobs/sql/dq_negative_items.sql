SELECT item_id, quantity, unit_price
FROM stg_order_items
WHERE quantity < 0 OR unit_price < 0
