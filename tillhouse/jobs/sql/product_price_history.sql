SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT product_id, category, list_price, active,
        as_of_date + INTERVAL 9 HOUR AS valid_from
    FROM products_as_of
    QUALIFY (category, list_price, active) IS DISTINCT FROM
        lag((category, list_price, active)) OVER (PARTITION BY product_id ORDER BY as_of_date)
)
