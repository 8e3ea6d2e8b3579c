WITH reduced AS (
    SELECT item_id, ingestion_date,
        struct_pack(order_id, customer_id, product_id, item_ts, quantity, unit_price) AS item
    FROM typed_items WHERE item_id IS NOT NULL AND place_in_load = 1
), carried AS (
    SELECT item_id, item_loads.ingestion_date, item AS earlier
    FROM reduced JOIN item_loads ON reduced.ingestion_date = previous_date
)
SELECT item_id, unnest(coalesce(item, earlier)), ingestion_date,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN item IS NULL THEN 'delete' ELSE 'update' END AS change_type
FROM reduced FULL JOIN carried USING (item_id, ingestion_date)
WHERE item IS DISTINCT FROM earlier
