SELECT *, missing_rows = 0 AND extra_rows = 0 AS passed
FROM (
    (WITH latest AS (
        SELECT * EXCLUDE (ingestion_date, run_id) FROM raw_customers
        WHERE ingestion_date = (SELECT max(ingestion_date) FROM raw_customers)
    )
    SELECT 'raw_customers' AS table_name, (SELECT max(ingestion_date) FROM raw_customers) AS ingestion_date,
        (SELECT count(*) FROM src_customers) AS source_rows, (SELECT count(*) FROM latest) AS loaded_rows,
        (SELECT count(*) FROM (FROM src_customers EXCEPT ALL FROM latest)) AS missing_rows,
        (SELECT count(*) FROM (FROM latest EXCEPT ALL FROM src_customers)) AS extra_rows)
    UNION ALL
    (WITH latest AS (
        SELECT * EXCLUDE (ingestion_date, run_id) FROM raw_products
        WHERE ingestion_date = (SELECT max(ingestion_date) FROM raw_products)
    )
    SELECT 'raw_products' AS table_name, (SELECT max(ingestion_date) FROM raw_products) AS ingestion_date,
        (SELECT count(*) FROM src_products) AS source_rows, (SELECT count(*) FROM latest) AS loaded_rows,
        (SELECT count(*) FROM (FROM src_products EXCEPT ALL FROM latest)) AS missing_rows,
        (SELECT count(*) FROM (FROM latest EXCEPT ALL FROM src_products)) AS extra_rows)
    UNION ALL
    (WITH latest AS (
        SELECT * EXCLUDE (ingestion_date, run_id) FROM raw_order_items
        WHERE ingestion_date = (SELECT max(ingestion_date) FROM raw_order_items)
    )
    SELECT 'raw_order_items' AS table_name, (SELECT max(ingestion_date) FROM raw_order_items) AS ingestion_date,
        (SELECT count(*) FROM src_order_items) AS source_rows, (SELECT count(*) FROM latest) AS loaded_rows,
        (SELECT count(*) FROM (FROM src_order_items EXCEPT ALL FROM latest)) AS missing_rows,
        (SELECT count(*) FROM (FROM latest EXCEPT ALL FROM src_order_items)) AS extra_rows)
)
