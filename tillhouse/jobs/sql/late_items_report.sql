SELECT ingestion_date, previous_date, count(item_id) AS new_items,
    count(*) FILTER (item_ts::DATE < previous_date) AS late_items,
    (max(previous_date - item_ts::DATE) FILTER (item_ts::DATE < previous_date))::INT AS max_days_late,
    round(coalesce(sum(quantity::DECIMAL(20, 0) * unit_price) FILTER (item_ts::DATE < previous_date), 0), 2)
        ::DECIMAL(38, 2) AS late_revenue
FROM item_loads
LEFT JOIN (
    SELECT * FROM typed_items WHERE item_id IS NOT NULL AND place_in_load = 1
    QUALIFY ingestion_date = min(ingestion_date) OVER (PARTITION BY item_id)
) USING (ingestion_date)
GROUP BY ingestion_date, previous_date
