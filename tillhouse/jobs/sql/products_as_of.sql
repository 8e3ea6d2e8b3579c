-- The staged products as they stood after each load.
SELECT run.ingestion_date AS as_of_date, product_id, category, list_price, active
FROM (SELECT DISTINCT ingestion_date FROM raw_products) run
JOIN typed_products seen ON seen.ingestion_date <= run.ingestion_date
WHERE product_id IS NOT NULL AND place_in_load = 1
QUALIFY seen.ingestion_date = max(seen.ingestion_date) OVER (PARTITION BY run.ingestion_date, product_id)
