SELECT order_id, customer_id, product_id, quantity, unit_price, status, order_ts, updated_at
FROM typed_orders
WHERE order_id IS NOT NULL AND place_overall = 1
