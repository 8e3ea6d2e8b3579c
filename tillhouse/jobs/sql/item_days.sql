-- What each stored day of the items holds; its number of files is left open.
SELECT item_ts::DATE AS item_day, count(*) AS item_count, count(DISTINCT customer_id) AS customers,
    min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id
FROM stg_order_items
GROUP BY item_day
