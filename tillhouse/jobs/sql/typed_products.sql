-- Every raw product row, cleaned and typed.
-- place_in_load and place_overall are 1 for the key's winning row of a load and of all loads.
SELECT
    product_id,
    nullif(regexp_replace(product_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS product_name,
    nullif(regexp_replace(category, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS category,
    try_cast(CASE WHEN regexp_matches(list_price, ',\d\d$')
        THEN replace(regexp_replace(list_price, '[^0-9,]', '', 'g'), ',', '.')
        ELSE regexp_replace(list_price, '[^0-9.]', '', 'g') END AS DECIMAL(18, 6)) AS list_price,
    CASE WHEN flag IN ('1', 's', 'sim', 'true') THEN true
         WHEN flag IN ('0', 'n', 'nao', 'não', 'false') THEN false END AS active,
    ingestion_date,
    raw,
    row_number() OVER (PARTITION BY product_id, ingestion_date ORDER BY
        raw.product_name DESC NULLS LAST, raw.category DESC NULLS LAST, raw.list_price DESC NULLS LAST,
        raw.active DESC NULLS LAST
    ) AS place_in_load,
    CASE WHEN ingestion_date = max(ingestion_date) OVER (PARTITION BY product_id)
        THEN place_in_load END AS place_overall
FROM (
    SELECT *, raw_products AS raw,
        lower(regexp_replace(active, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS flag
    FROM raw_products
)
