-- Each load date of the raw items with the one before it.
SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date
FROM (SELECT DISTINCT ingestion_date FROM raw_order_items)
