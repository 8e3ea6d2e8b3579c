SELECT model_name, key_value,
    CASE WHEN contains(raw_text, '-') THEN 'sign_lost'
         WHEN contains(raw_text, ',') AND regexp_full_match(split_part(raw_text, ',', -1), '\d\d?[^\d.]*')
             AND NOT (model_name = 'stg_products' AND regexp_matches(raw_text, ',\d\d$')) THEN 'comma_lost'
    END AS reason,
    raw_text, staged_price
FROM (
    SELECT 'stg_products' AS model_name, product_id AS key_value, raw.list_price AS raw_text,
        list_price AS staged_price
    FROM typed_products WHERE place_overall = 1
    UNION ALL
    SELECT 'stg_orders', order_id, raw.unit_price, unit_price FROM typed_orders WHERE place_overall = 1
)
WHERE key_value IS NOT NULL AND staged_price IS NOT NULL AND reason IS NOT NULL
