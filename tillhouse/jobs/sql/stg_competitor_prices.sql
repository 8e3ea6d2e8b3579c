SELECT * REPLACE (nullif(regexp_replace(category, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS category)
FROM raw_competitor_prices
WHERE isfinite(price)
