-- The staged customers as they stood after each load.
SELECT run.ingestion_date AS as_of_date, customer_id, customer_name, tax_id, email, city, state_code, signup_date, segment
FROM (SELECT DISTINCT ingestion_date FROM raw_customers) run
JOIN typed_customers seen ON seen.ingestion_date <= run.ingestion_date
WHERE customer_id IS NOT NULL AND place_in_load = 1
QUALIFY seen.ingestion_date = max(seen.ingestion_date) OVER (PARTITION BY run.ingestion_date, customer_id)
