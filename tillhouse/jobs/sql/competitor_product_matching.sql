WITH names AS (
    SELECT product_name AS offer_name, avg(price) AS competitor_avg_price FROM stg_competitor_prices GROUP BY 1
), offer_tokens AS (
    SELECT offer_name, list_distinct(regexp_extract_all(lower(strip_accents(offer_name)), '[a-z0-9]+')) AS tokens
    FROM names
), product_tokens AS (
    SELECT product_id, list_distinct(regexp_extract_all(lower(strip_accents(product_name)), '[a-z0-9]+')) AS tokens
    FROM dim_products
), pairs AS (
    SELECT offer_name, product_id, count(*) AS shared, offer_size + product_size - count(*) AS either
    FROM (SELECT offer_name, len(tokens) AS offer_size, unnest(tokens) AS token FROM offer_tokens)
    JOIN (SELECT product_id, len(tokens) AS product_size, unnest(tokens) AS token FROM product_tokens) USING (token)
    GROUP BY offer_name, product_id, offer_size, product_size
)
SELECT offer_name, product_id, shared / either AS similarity, list_price, competitor_avg_price
FROM pairs JOIN names USING (offer_name) JOIN dim_products USING (product_id)
WHERE 10 * shared >= 7 * either
QUALIFY row_number() OVER (PARTITION BY offer_name ORDER BY similarity DESC, product_id) = 1
