WITH winners AS (
    SELECT 'stg_customers.signup_date' AS target, raw.signup_date AS text, signup_date IS NOT NULL AS is_typed
    FROM typed_customers WHERE customer_id IS NOT NULL AND place_overall = 1
    UNION ALL
    SELECT 'stg_products.list_price' AS target, raw.list_price AS text, list_price IS NOT NULL AS is_typed
    FROM typed_products WHERE product_id IS NOT NULL AND place_overall = 1
    UNION ALL
    SELECT 'stg_products.active' AS target, raw.active AS text, active IS NOT NULL AS is_typed
    FROM typed_products WHERE product_id IS NOT NULL AND place_overall = 1
    UNION ALL
    SELECT 'stg_orders.unit_price' AS target, raw.unit_price AS text, unit_price IS NOT NULL AS is_typed
    FROM typed_orders WHERE order_id IS NOT NULL AND place_overall = 1
    UNION ALL
    SELECT 'stg_orders.order_ts' AS target, raw.order_ts AS text, order_ts IS NOT NULL AS is_typed
    FROM typed_orders WHERE order_id IS NOT NULL AND place_overall = 1
    UNION ALL
    SELECT 'stg_order_items.item_ts' AS target, raw.item_ts AS text, item_ts IS NOT NULL AS is_typed
    FROM typed_items WHERE item_id IS NOT NULL AND place_overall = 1
    UNION ALL
    SELECT 'stg_order_items.unit_price' AS target, raw.unit_price AS text, unit_price IS NOT NULL AS is_typed
    FROM typed_items WHERE item_id IS NOT NULL AND place_overall = 1
), judged AS (
    SELECT *, coalesce(regexp_full_match(text, '[\s\v\x85\pZ]*'), true) AS is_missing FROM winners
)
SELECT target, count(is_typed) AS row_count, count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (NOT is_missing AND NOT is_typed) AS unreadable, count(*) FILTER (is_typed) AS typed,
    min(text) FILTER (NOT is_missing AND NOT is_typed) AS example
FROM unnest([
    'stg_customers.signup_date', 'stg_products.list_price', 'stg_products.active',
    'stg_orders.unit_price', 'stg_orders.order_ts', 'stg_order_items.item_ts', 'stg_order_items.unit_price'
]) targets (target)
LEFT JOIN judged USING (target)
GROUP BY target
