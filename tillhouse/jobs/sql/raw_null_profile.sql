SELECT table_name, ingestion_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, '[\s\v\x85\pZ]*')) AS blank_count
FROM (
    SELECT 'raw_customers' AS table_name, ingestion_date::DATE AS ingestion_date, column_name, value
    FROM (SELECT COLUMNS(* EXCLUDE (run_id))::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
    UNION ALL
    SELECT 'raw_products' AS table_name, ingestion_date::DATE AS ingestion_date, column_name, value
    FROM (SELECT COLUMNS(* EXCLUDE (run_id))::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
    UNION ALL
    SELECT 'raw_order_items' AS table_name, ingestion_date::DATE AS ingestion_date, column_name, value
    FROM (SELECT COLUMNS(* EXCLUDE (run_id))::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
    UNION ALL
    SELECT 'raw_orders' AS table_name, ingestion_date::DATE AS ingestion_date, column_name, value
    FROM (SELECT COLUMNS(* EXCLUDE (run_id))::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
    UNION ALL
    SELECT 'raw_competitor_prices' AS table_name, ingestion_date::DATE AS ingestion_date, column_name, value
    FROM (SELECT COLUMNS(* EXCLUDE (run_id))::VARCHAR FROM raw_competitor_prices)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
)
GROUP BY ALL
