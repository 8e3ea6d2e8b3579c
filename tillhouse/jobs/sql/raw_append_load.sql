SELECT * FROM raw_products
UNION ALL
SELECT *, DATE '2025-07-01' AS ingestion_date, '0a1b2c3d4e5f' AS run_id FROM src_products
