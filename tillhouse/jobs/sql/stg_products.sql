SELECT product_id, product_name, category, list_price, active
FROM typed_products
WHERE product_id IS NOT NULL AND place_overall = 1
